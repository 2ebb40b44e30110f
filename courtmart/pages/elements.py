"""Select elements of a parsed page by their position in the DOM tree."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtmart.functions.arrays import bind_once, find_last


def elements_by_tag(*tags: str, of_class: str | None = None) -> Column:
    """Filter a page's `elements` to those with one of `tags` and, if given, the CSS class `of_class`."""

    def matches_selector(element: Column) -> Column:
        has_tag = element["tag"].isin(*tags)
        return (
            has_tag & F.array_contains(F.split(element["class"], r"\s+"), of_class)
            if of_class
            else has_tag
        )

    return F.filter("elements", matches_selector)


def nearest_ancestor(element: Column, containers: Column) -> Column:
    """Return the innermost of `containers` that encloses `element`, or null if there is none."""
    node_no = element["node_no"]
    return find_last(
        containers,
        lambda node: (node["node_no"] < node_no) & (node_no <= node["last_node_no"]),
    )


def descendants_of(elements: Column, containers: Column) -> Column:
    """Return the elements that are descendants of any of `containers`."""
    return bind_once(
        containers,
        lambda candidates: F.filter(
            elements, lambda element: nearest_ancestor(element, candidates).isNotNull()
        ),
    )


def children_of(elements: Column, parents: Column) -> Column:
    """Return the elements that are direct children of any of `parents`."""
    return bind_once(
        parents["node_no"],
        lambda parent_nos: F.filter(
            elements, lambda child: F.array_contains(parent_nos, child["parent_no"])
        ),
    )


def with_container_ids(elements: Column, containers: Column) -> Column:
    """Add a `container_id` field to each element, holding the ID of its nearest ancestor in `containers`."""

    def add_container_ids(candidates: Column) -> Column:
        return F.transform(
            elements,
            lambda element: element.withField(
                "container_id", nearest_ancestor(element, candidates)["id"]
            ),
        )

    return bind_once(containers, add_container_ids)


def is_marker(element: Column) -> Column:
    """Return true for a div with a position (`style`) and a tooltip (`tip`)."""
    return (
        (element["tag"] == "div")
        & element["style"].isNotNull()
        & element["tip"].isNotNull()
    )
