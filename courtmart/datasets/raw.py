"""Raw extracts of all current pages, for exploring new pages and monitoring crawl health and site layout changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtmart.functions import urls
from courtmart.operators.columns import explode_with_position
from courtmart.operators.joins import join_null_safe
from courtmart.pages.elements import is_marker, elements_by_tag, with_container_ids
from courtmart.pages.fetches import (
    get_current_pages,
    get_current_urls,
    parse,
    is_successful_fetch,
)
from courtmart.pages.markup import ElementParser, TableParser
from courtmart.pages.tables import explode_body_rows, explode_tables
from courtmart.scratch import checkpoint_eagerly


def page_keys(fetches: DataFrame) -> DataFrame:
    """Return one row per current page with the site, kind, team, year, player slug and date parsed from its URL."""
    url = F.col("url")
    pages = get_current_urls(fetches).withColumns(
        {"site": urls.extract_site(url), "kind": urls.classify_url(url)}
    )
    return pages.withColumns(urls.extract_url_keys(url, F.col("kind")))


def table_rows(fetches: DataFrame) -> DataFrame:
    """Extract every table's body rows, normalized to the table's width, with unique headers and row positions.

    A table that exceeds the size limit yields a single row with null `cells`.
    """
    tables = explode_tables(parse(get_current_pages(fetches), tables=TableParser()))
    rows = explode_body_rows(
        tables.withColumn("rows", F.coalesce("rows", F.array(F.lit(None))))
    )
    return rows.select(
        "page_id", "table_no", "row_no", "table_id", "header_groups", "headers", "cells"
    )


def links_headings_and_markers(fetches: DataFrame) -> DataFrame:
    """Extract every link, h1, h2 and tooltip marker with its attributes, text and container id."""
    element_parser = ElementParser(
        "div[id]", "table[id]", with_text=("a[href]", "h1", "h2", "div[style][tip]")
    )
    matching_elements = F.filter(
        "elements",
        lambda element: element["tag"].isin("a", "h1", "h2") | is_marker(element),
    )
    containers = F.filter(
        elements_by_tag("div", "table"), lambda element: element["id"].isNotNull()
    )
    pages = parse(get_current_pages(fetches), elements=element_parser)
    return (
        explode_with_position(
            pages,
            with_container_ids(matching_elements, containers),
            "element_no",
            "element",
        )
        .select("page_id", "element_no", "element.*")
        .selectExpr(
            "page_id",
            "element_no",
            "tag",
            "container_id",
            "href",
            "style",
            "tip",
            "text AS element_text",
        )
    )


def column_layouts(fetches: DataFrame) -> DataFrame:
    """Count the distinct header layouts of each kind of table, to help detect schema drift on the site.

    `share` is the layout's fraction of all tables with the same page `kind` and `table_name`. `table_name` is the
    table id with any team code replaced by TEAM.
    """
    tables = explode_tables(
        parse(get_current_pages(fetches), tables=TableParser()).withColumn(
            "kind", urls.classify_url(F.col("url"))
        )
    )
    table_name = F.regexp_replace("table_id", f"-{urls.TEAM_CODE}-", "-TEAM-").alias(
        "table_name"
    )
    layouts = checkpoint_eagerly(
        tables.groupBy(
            "kind", table_name, F.array_join("headers", " | ").alias("headers")
        ).agg(F.count("*").alias("tables"), F.min("page_id").alias("example_page_id"))
    )
    totals = layouts.groupBy("kind", "table_name").agg(F.sum("tables").alias("total"))
    layouts_with_totals = join_null_safe(
        layouts, totals, ["kind", "table_name"], "inner"
    )
    return layouts_with_totals.withColumn(
        "share", F.col("tables") / F.col("total")
    ).drop("total")


def fetch_health(fetches: DataFrame) -> DataFrame:
    """Count `urls`, `fetches`, `failures` and URLs to retry, per site and page kind.

    A URL is `never_landed` if all its fetches failed, and `stale` if an earlier fetch succeeded but the latest failed.
    """
    fetch_order = F.struct("fetched_at", "page_id")
    url_stats = fetches.groupBy("url").agg(
        F.count("*").alias("fetches"),
        F.count_if(~is_successful_fetch()).alias("failures"),
        F.max_by(is_successful_fetch(), fetch_order).alias("fresh"),
    )
    return url_stats.groupBy(
        urls.extract_site(F.col("url")).alias("site"),
        urls.classify_url(F.col("url")).alias("kind"),
    ).agg(
        F.count("*").alias("urls"),
        F.sum("fetches").alias("fetches"),
        F.sum("failures").alias("failures"),
        F.count_if(F.expr("failures = fetches")).alias("never_landed"),
        F.count_if(F.expr("failures < fetches AND NOT fresh")).alias("stale"),
    )
