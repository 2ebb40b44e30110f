"""Helpers for reshaping parsed HTML tables.

Each table is one Spark row, with its body in the `rows` array. Order-dependent logic, such as finding marker rows
or forward-filling labels, runs within that row, so it needs neither a window nor a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtmart.functions.arrays import find_first, bind_once, find_last
from courtmart.operators.columns import explode_with_position


def table_with_id(table_id: str) -> Column:
    """Return the first of a page's `tables` with the given id, or null if there is none."""
    return find_first("tables", lambda table: table["table_id"] == table_id)


def explode_tables(pages: DataFrame) -> DataFrame:
    """Return one row per table, with the table's fields as columns."""
    return pages.select("*", F.inline_outer("tables")).filter("table_no IS NOT NULL")


def explode_body_rows(tables: DataFrame) -> DataFrame:
    """Return one row per table body row, with its 1-based `row_no` and its `cells`."""
    return explode_with_position(tables, "rows", "row_no", "cells")


def cell(
    header: str, cells: Column | str = "cells", headers: Column | str = "headers"
) -> Column:
    """Return a row's value for `header`, or null if the table has no such column."""
    return F.get(cells, F.array_position(headers, header).cast("int") - 1)


def column_values(table: Column, header: str) -> Column:
    """Return the non-null values in the `header` column of a table struct."""
    position = F.array_position(table["headers"], header).cast("int") - 1
    return F.array_compact(
        bind_once(
            position,
            lambda index: F.transform(table["rows"], lambda cells: F.get(cells, index)),
        )
    )


def first_row_no(
    is_marker: Callable[[Column], Column], rows: Column | str = "rows"
) -> Column:
    """Return the `row_no` of the first row whose cells satisfy `is_marker`, or null if there is none."""
    return F.nullif(
        F.array_position(F.transform(rows, is_marker), True), F.lit(0)
    ).cast("int")


def marker_rows(extract_value: Callable[[Column], Column]) -> Column:
    """Return a (`row_no`, `value`) struct for each table row where `extract_value(cells)` is not null."""

    def build_marker(cells: Column, index: Column) -> Column:
        return F.struct(
            (index + 1).alias("row_no"), extract_value(cells).alias("value")
        )

    return F.filter(
        F.transform("rows", build_marker), lambda row: row["value"].isNotNull()
    )


def forward_fill(markers: str) -> Column:
    """Return the value of the last `marker_rows` entry at or before the current body row."""
    return find_last(markers, lambda marker: marker["row_no"] <= F.col("row_no"))[
        "value"
    ]
