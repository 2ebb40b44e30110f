"""Join helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtmart.operators.columns import digest_of
from courtmart.scratch import checkpoint_eagerly

_MAX_BROADCAST_KEYS = 500_000
MAX_BROADCAST_DIGESTS = 2_000_000


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows` to a lookup table just aggregated to one row per key. Spark broadcasts it only if it is small.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a shuffle. A table
    grouped by the join keys would reuse its existing partitioning, so it is rebalanced first.
    """
    return rows.join(lookup_df.hint("rebalance"), list(keys), how)


def join_null_safe(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join. The output key columns come from `rows`."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(other_key))
        for key, other_key in key_aliases.items()
    ]
    return rows.join(other_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def prefilter_by_digest(
    digests_df: DataFrame, digest: Column, *tables: DataFrame
) -> list[DataFrame]:
    """Prefilter each table to rows whose 64-bit `digest` is in the single-column `digests_df`, without a shuffle.

    If there are too many digests to broadcast, the tables are returned unfiltered. Either way, rows that share a digest
    are kept or dropped together.
    """
    filter_df = checkpoint_eagerly(digests_df.toDF("_digest"))
    if filter_df.count() > MAX_BROADCAST_DIGESTS:
        return list(tables)
    return [
        rows.join(F.broadcast(filter_df), digest == F.col("_digest"), "left_semi")
        for rows in tables
    ]


def lookup_id(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], id_column: str
) -> DataFrame:
    """Left join `id_column` from a lookup table on low-cardinality keys, without shuffling `rows`.

    Only the distinct keys are joined, and their IDs are broadcast back by 64-bit key hash. Falls back to a regular join
    if there are too many keys to broadcast or a hash is duplicated.
    """
    digest = digest_of(keys)
    ids_df = lookup_df.select(*keys, id_column)
    mapping_df = rows.select(*keys).distinct().join(ids_df, list(keys), "left")
    mapping_df = checkpoint_eagerly(
        mapping_df.select(digest.alias("_digest"), id_column)
    )
    row_count, digest_count = mapping_df.agg(
        F.count("*"), F.count_distinct("_digest")
    ).first()
    if row_count > MAX_BROADCAST_DIGESTS or digest_count < row_count:
        return rows.join(ids_df, list(keys), "left")
    return rows.join(F.broadcast(mapping_df), digest == F.col("_digest"), "left").drop(
        "_digest"
    )


def salted_join(
    probes_df: DataFrame,
    entries_df: DataFrame,
    key: str,
    tasks: int,
    slice_size: int = 512,
) -> DataFrame:
    """Perform a many-to-many inner join on a hash `key`, salting hot keys across `tasks` partitions.

    A hot key can be small in bytes and still produce most of the output, which AQE cannot detect. Its entries are
    therefore split into salt buckets of about `slice_size` rows, and each probe row is replicated to every bucket.
    """
    salt_counts_df = entries_df.groupBy(key).agg(
        F.ceil(F.count("*") / slice_size).alias("_slices")
    )
    hot_keys_df = checkpoint_eagerly(salt_counts_df.filter("_slices > 1"))
    if hot_keys_df.count() <= _MAX_BROADCAST_KEYS:
        hot_keys_df = F.broadcast(hot_keys_df)
    num_salts = F.coalesce("_slices", F.lit(1))
    salted_df = entries_df.join(hot_keys_df, key, "left").withColumn(
        "_slice", F.pmod(F.xxhash64(*entries_df.columns), num_salts)
    )
    replicated_df = probes_df.join(hot_keys_df, key, "left").withColumn(
        "_slice", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    salted_df, replicated_df = (
        df.drop("_slices").repartition(tasks, key, "_slice")
        for df in (salted_df, replicated_df)
    )
    # Force a sort-merge join: Spark's size estimates ignore rows added by explode, so it could wrongly broadcast.
    return replicated_df.join(salted_df.hint("merge"), [key, "_slice"]).drop("_slice")
