"""Shooting measures shared across reports. A shot with an unknown outcome counts as an attempt but not a make."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def attempts() -> Column:
    return F.count("*").alias("attempts")


def makes() -> Column:
    return F.count_if("made").alias("makes")


def points() -> Column:
    return F.coalesce(
        F.sum(F.when(F.col("made"), F.col("shot_value"))), F.lit(0)
    ).alias("points")


def fg_pct() -> Column:
    """Return field goal percentage as a fraction. Requires the `makes` and `attempts` columns."""
    return (F.col("makes") / F.col("attempts")).alias("fg_pct")


def sum_columns(*column_names: str) -> list[Column]:
    """Sum counts from a finer-grained aggregation, preserving their column names."""
    return [F.sum(name).alias(name) for name in column_names]
