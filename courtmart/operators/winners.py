"""Deduplication and top-N selection: keep the first, last or top rows per key.

Spark plans a filter on `row_number` as a group limit on both sides of the shuffle. Each map task emits only its local
top rows, so even a key with a third of all rows reaches its reducer as a few rows per task. This requires a sort in
each map task, which `apply_per_key` avoids when most keys have few rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_TASK_ROWS = 500_000
_MIN_TASK_ROWS = 50_000
_SAMPLED_PER_TASK = 500


def _sort_prefix_hash(keys: Sequence[str], related: Sequence[str] = ()) -> Column:
    """Return a 64-bit hash to sort by before the key, which resolves almost every comparison regardless of key width.

    The upper 32 bits depend only on `related` (by default the first key column). This colocates related rows and
    reduces shuffle size by a quarter.
    """
    return F.shiftleft(F.xxhash64(*related or keys[:1]), 32).bitwiseOR(
        F.shiftrightunsigned(F.xxhash64(*keys), 32)
    )


def apply_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, Sequence[str]], DataFrame],
    *,
    within: Sequence[str] = (),
    related: Sequence[str] = (),
) -> DataFrame:
    """Apply `transform` per key, in partitions of at most about `MAX_TASK_ROWS` rows.

    `transform` is an aggregation or window over the grouping columns passed to it. Rows are clustered by `within`, then
    by `related`, into as few partitions as possible; both must be functionally dependent on the key. Hot keys are also
    transformed before the shuffle, so `transform` must accept its own output. Sampling detects hot keys and determines
    the partition count. It affects only the partitioning, never the result.
    """
    prefix = _sort_prefix_hash(keys, related)
    sample_fraction = min(1.0, _SAMPLED_PER_TASK / MAX_TASK_ROWS)

    def apply_transform(df: DataFrame) -> DataFrame:
        return transform(
            df.withColumn("_prefix", prefix), [*within, "_prefix", *keys]
        ).drop("_prefix")

    key_counts_df = (
        rows.sample(sample_fraction, seed=0)
        .groupBy(prefix.alias("_prefix"))
        .agg((F.count("*") / sample_fraction).alias("rows"))
    )
    # At most two keys per task can exceed this threshold.
    hot_prefix = F.when(F.col("rows") > MAX_TASK_ROWS / 2, F.col("_prefix"))
    estimated_rows, hot_prefixes = key_counts_df.agg(
        F.coalesce(F.sum("rows"), F.lit(1)), F.collect_list(hot_prefix)
    ).first()
    if hot_prefixes:
        is_hot_key = prefix.isin(hot_prefixes)
        rows = rows.filter(~is_hot_key).unionByName(
            apply_transform(rows.filter(is_hot_key)), allowMissingColumns=True
        )
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = math.ceil(
        max(
            estimated_rows / MAX_TASK_ROWS,
            min(parallelism, estimated_rows / _MIN_TASK_ROWS),
            2,
        )
    )
    repartition = rows.repartitionByRange if within or related else rows.repartition
    return apply_transform(repartition(num_partitions, *within, prefix))


def is_first(group_columns: Sequence[str], order: Sequence[str]) -> Column:
    """Return true for the first row of each group, sorted by `order`."""
    return F.row_number().over(Window.partitionBy(*group_columns).orderBy(*order)) == 1


def top_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str | Column], limit: int
) -> DataFrame:
    """Return the first `limit` rows per key by `order`, numbered from 1 in `place`. Null keys are treated as equal."""
    key_window = Window.partitionBy(_sort_prefix_hash(keys), *keys).orderBy(*order)
    return rows.withColumn("place", F.row_number().over(key_window)).filter(
        F.col("place") <= limit
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Return the first row per key. The result is deterministic only if rows that tie on `order` are identical."""
    return top_per_key(rows, keys, order, 1).drop("place")


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key."""
    return first_per_key(rows, keys, [F.desc(name) for name in order])


def first_per_key_with_count(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], count_column: str
) -> DataFrame:
    """Return the first row per key, with the key's row count in `count_column`."""
    other_columns = [name for name in rows.columns if name not in (*keys, *order)]
    first_row = F.min(F.struct(*order, *other_columns)).alias("_first")

    def deduplicate_and_count(df: DataFrame, group_columns: Sequence[str]) -> DataFrame:
        row_count = F.coalesce(F.sum(count_column), F.lit(0)).alias(count_column)
        return (
            df.groupBy(*group_columns)
            .agg(first_row, row_count)
            .select(*group_columns, "_first.*", count_column)
        )

    return apply_per_key(
        rows.withColumn(count_column, F.lit(1)), keys, deduplicate_and_count
    )
