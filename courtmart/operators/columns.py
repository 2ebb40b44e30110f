"""Helpers for conforming to a schema, hashing rows and exploding arrays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, reorder and cast the columns of `df` to fit `schema`, matching names case-insensitively.

    Missing columns are filled with nulls, and columns not in `schema` are dropped.
    """
    source_columns = {name.lower(): _quote_identifier(name) for name in df.columns}
    if len(source_columns) < len(df.columns):
        raise ValueError(f"column names differ only by case: {df.columns}")

    def build_cast_expr(field: StructField) -> str:
        source = source_columns.get(field.name.lower(), "NULL")
        return f"CAST({source} AS {field.dataType.simpleString()}) AS {_quote_identifier(field.name)}"

    return df.selectExpr(*map(build_cast_expr, schema))


def digest_of(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of `columns`. Null indicators are included because `xxhash64` skips nulls."""
    return F.xxhash64(*columns, *map(F.isnull, columns))


def explode_with_position(
    df: DataFrame, array: Column | str, position_col: str, element_col: str
) -> DataFrame:
    """Explode `array` into one row per element, adding `element_col` and a 1-based `position_col`."""
    # For a non-outer explode, Spark adds an empty-array filter that evaluates the array two more times.
    exploded = df.select(
        "*", F.posexplode_outer(array).alias(position_col, element_col)
    )
    return exploded.filter(f"{position_col} IS NOT NULL").withColumn(
        position_col, F.col(position_col) + 1
    )
