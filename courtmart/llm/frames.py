"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtmart.operators.sequences import SequenceSpec, with_running_sums

SPACE = r"\x20\x09-\x0D"
WORD = f"[^{SPACE}]+"

_MAX_BROADCAST_ROWS = 500_000


def text() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def row_key() -> Column:
    """Build a join key that identifies a document even if its ID is null or shared with a different text."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def row_hash() -> Column:
    """Hash all columns, regardless of type, for use as a final tiebreaker when ordering rows."""
    return F.xxhash64(F.struct("*").cast("string"))


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Hint a broadcast join if the row count is small, else a shuffle hash join. Expects materialized, bounded-width rows."""
    return (
        F.broadcast(materialized_df)
        if materialized_df.count() <= _MAX_BROADCAST_ROWS
        else materialized_df.hint("shuffle_hash")
    )


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` across all shuffle partitions. AQE would otherwise coalesce by size, ignoring compute cost."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def apply_to_tiles(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Group by `keys` and apply `func` to each group. The caller must bound the group size."""
    return (
        repartition_by_keys(df, *keys)
        .groupBy(*keys)
        .applyInArrow(lambda tile: func(tile), schema)
    )


def integer_divide(dividend: Column | str, divisor: Column | int) -> Column:
    """Perform integer division without casting to double."""
    return F.call_function("div", dividend, F.lit(divisor))


def assign_shuffled_positions(
    materialized_df: DataFrame,
    key: str,
    id_cols: Sequence[str],
    size: Column,
    seed: int = 0,
) -> DataFrame:
    """Add `position`, the exclusive running sum of `size` within each non-null `key`, in a seeded random order.

    Rows are ordered by a hash of `id_cols`. Its leading bits split each key into about sqrt(row count) blocks, so
    neither the block size nor the number of block totals per key grows linearly with the table.
    """
    block_bits = materialized_df.count().bit_length() // 2 + 1
    hashed_df = materialized_df.withColumn("_draw", F.xxhash64(F.lit(seed), *id_cols))
    blocked_df = hashed_df.withColumn("_block", F.shiftright("_draw", 64 - block_bits))
    running_sums_df = with_running_sums(
        blocked_df, SequenceSpec([key], "_block", ["_draw", *id_cols]), position=size
    )
    return running_sums_df.withColumn("position", F.col("position") - size).drop(
        "_draw", "_block"
    )
