"""Array helpers that avoid repeated expression evaluation in Spark."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row.

    Spark otherwise inlines a column referenced in a lambda, even from an earlier step, and evaluates it per element.
    """
    return F.get(F.transform(F.array(value), func), 0)


def find_first(array: Column | str, predicate: Callable[[Column], Column]) -> Column:
    """Return the first element that matches `predicate`, or null."""
    return F.get(F.filter(array, predicate), 0)


def find_last(array: Column | str, predicate: Callable[[Column], Column]) -> Column:
    """Return the last element that matches `predicate`, or null."""
    return F.try_element_at(F.filter(array, predicate), F.lit(-1))


def ensure_list(values: object) -> list:
    """Convert a scalar or a collection to a list. Strings are treated as scalars."""
    return (
        list(values)
        if isinstance(values, Collection) and not isinstance(values, str)
        else [values]
    )
