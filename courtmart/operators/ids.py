"""Distributed surrogate ID generation that is deterministic across task retries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtmart.scratch import checkpoint_eagerly

_ID_BUCKETS = 4096
_MAX_BROADCAST_FILES = 100_000


def _with_row_offsets(
    df: DataFrame, split_column: str, *aggregates: Column
) -> DataFrame:
    """Add `_rows`, the row count of each row's input split, and `_start`, the row count of all preceding splits.

    The session already lists all files, so the splits are few enough for a single-partition window.
    """
    splits_df = df.groupBy(split_column).agg(F.count("*").alias("_rows"), *aggregates)
    offsets_df = checkpoint_eagerly(
        splits_df.withColumn(
            "_start", F.sum("_rows").over(Window.orderBy(split_column)) - F.col("_rows")
        )
    )
    return df.join(
        (
            F.broadcast(offsets_df)
            if len(df.inputFiles()) <= _MAX_BROADCAST_FILES
            else offsets_df
        ),
        split_column,
        "left",
    )


def assign_dense_ids(saved_df: DataFrame, id_column: str, after: int = 0) -> DataFrame:
    """Assign consecutive IDs from `after + 1` to the output of `Scratch.save`, duplicates included, without a shuffle.

    Row positions are fixed once saved, so an ID is the row's index in its file plus the row count of preceding files.
    """
    indexed_df = saved_df.selectExpr(
        "*", "_metadata.file_name AS _file", "_metadata.row_index AS _index"
    )
    row_id = F.col("_start") + F.col("_index") + (after + 1)
    return _with_row_offsets(indexed_df, "_file").select(
        *saved_df.columns, row_id.alias(id_column)
    )


def assign_ids_from_scan(scan_df: DataFrame, id_column: str) -> DataFrame:
    """Assign consecutive IDs from 1 to a file scan with only filters and projections, without materializing it.

    A first pass reads only the filter columns and counts the rows in each file split. If Spark then splits the files
    differently, the job fails instead of producing duplicate IDs.
    """
    split_key = F.concat_ws(
        ":",
        "_metadata.file_path",
        "_metadata.file_block_start",
        "_metadata.file_block_length",
    )
    indexed_df = scan_df.select(
        "*", split_key.alias("_split"), F.monotonically_increasing_id().alias("_place")
    )
    index = F.col("_place") - F.col("_first")
    row_id = F.when(index.between(0, F.col("_rows") - 1), F.col("_start") + index + 1)
    row_id = row_id.otherwise(
        F.raise_error(
            "the input was split differently between two passes; run the load again"
        )
    )
    return _with_row_offsets(
        indexed_df, "_split", F.min("_place").alias("_first")
    ).select(*scan_df.columns, row_id.alias(id_column))


def assign_ids_by_key(
    df: DataFrame, id_column: str, keys: Sequence[str], after: int = 0
) -> DataFrame:
    """Assign unique IDs greater than `after` to rows with distinct keys, in one pass. IDs may have small gaps.

    Keys are hashed into buckets, and each bucket assigns IDs from its own offset with a stride of the bucket count.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_ID_BUCKETS))
    index_in_bucket = (
        F.row_number().over(Window.partitionBy(bucket).orderBy(*keys)).cast("bigint")
        - 1
    )
    return df.withColumn(
        id_column, index_in_bucket * _ID_BUCKETS + bucket + (after + 1)
    )
