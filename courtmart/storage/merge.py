"""Merge source rows into target tables. Merges are idempotent, so an interrupted job can safely be rerun."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtmart.operators.columns import conform_to_schema, digest_of
from courtmart.operators.constraints import Rule, Unique, enforce
from courtmart.operators.ids import assign_ids_by_key
from courtmart.operators.joins import join_null_safe, prefilter_by_digest
from courtmart.operators.winners import first_per_key, is_first, apply_per_key
from courtmart.scratch import Scratch
from courtmart.storage.tables import Check, Table

# For batches up to this many rows, broadcast the eight-byte key hashes to avoid shuffling the target table.
SMALL_BATCH = 200_000

# Update condition: takes a source row and its matching target row as structs and returns whether to overwrite.
Precedence = Callable[[Column, Column], Column]


def always(offered: Column, stored: Column) -> Column:
    """Always prefer the source row, including its nulls. Identical rows are skipped to avoid a write."""
    return ~offered.eqNullSafe(stored)


def later(*version: str) -> Precedence:
    """Prefer the row with the higher `version` columns, regardless of arrival order."""

    def get_version(row: Column) -> Column:
        return F.struct(*(row[name].alias(name) for name in version))

    return lambda offered, stored: get_version(offered) > get_version(stored)


def same_or_later(*version: str) -> Precedence:
    """Like `later`, but also apply a changed source row that has the same version as the target row."""
    return lambda offered, stored: always(offered, stored) & ~later(*version)(
        stored, offered
    )


def earlier(*version: str) -> Precedence:
    """Prefer the row with the lower `version` columns."""
    return lambda offered, stored: later(*version)(stored, offered)


def insert_if_absent(
    table: Table,
    rows: DataFrame,
    *,
    first_by: Sequence[str] = (),
    rules: Sequence[Rule] | None = None,
) -> int:
    """Insert one row per new key, using null-safe key comparison, and return the number inserted.

    Source rows are deduplicated by key, keeping the first in `first_by` order. `rules` are validated before the
    commit and default to a unique constraint on the table's key.
    """
    key = table.spec.key
    check = _build_constraint_check(table, rules)
    rows, target = _get_merge_candidates(table, rows)
    # Existing keys sort first, so one shuffle removes both duplicates within the batch and keys already in the table.
    shuffle_cols = dict.fromkeys([*key, *table.spec.bucket_by, "_partition"])
    existing_keys = _with_partition(table, target).select(
        *shuffle_cols, F.lit(False).alias("_new")
    )
    candidates = (
        _with_partition(table, rows)
        .withColumn("_new", F.lit(True))
        .unionByName(existing_keys, allowMissingColumns=True)
    )
    deduplicated, is_prepartitioned = _deduplicate_by_key(
        table, candidates, ["_new", *first_by]
    )
    new_rows = _with_ids(table, deduplicated.filter("_new"))
    num_inserted = table.append(
        new_rows,
        check=lambda written: check(written.unionByName(target)),
        arranged=is_prepartitioned,
    )
    table.compact()
    return num_inserted


def upsert(
    table: Table,
    rows: DataFrame,
    wins: Precedence = always,
    *,
    first_by: Sequence[str] = (),
    keep: Sequence[str] = (),
    rules: Sequence[Rule] | None = None,
) -> int:
    """Insert new keys, update matched rows where `wins` is true, and return the number inserted.

    Updated rows retain their id and `keep` columns, and nothing is deleted. Only partitions with updated rows are
    rewritten. `rows` must satisfy `rules`, which by default reject duplicate keys. If `first_by` is given, `rows`
    is deduplicated beforehand, keeping the first row per key in that order.
    """
    rows, is_prepartitioned = (
        _deduplicate_by_key(table, _with_partition(table, rows), first_by)
        if first_by
        else (rows, False)
    )
    rows = _with_ids(table, rows)
    check = _build_constraint_check(table, rules)
    if table.is_empty:
        num_inserted = table.append(rows, check=check, arranged=is_prepartitioned)
    else:
        num_inserted = _merge(table, rows, wins, keep, check)
    table.compact()
    return num_inserted


def _merge(
    table: Table, rows: DataFrame, wins: Precedence, keep: Sequence[str], check: Check
) -> int:
    key = table.spec.key
    target_row = F.col("_stored")
    is_matched = F.col("_stored").isNotNull()
    preserved_cols = filter(None, (table.spec.id_column, *keep))
    preserved_exprs = {
        name: F.when(is_matched, target_row[name]).otherwise(F.col(name))
        for name in preserved_cols
    }
    with Scratch(table.spark) as scratch:
        source = scratch.save(conform_to_schema(rows, table.schema))
        check(source)
        candidates, _ = _read_candidate_target_rows(table, source)
        target = candidates.select(*key, F.struct("*").alias("_stored"))
        joined = join_null_safe(source, target, key, "left").withColumns(
            preserved_exprs
        )
        upserts = joined.filter(
            ~is_matched | wins(F.struct(*source.columns), target_row)
        )
        changes = scratch.save(
            upserts.select(*source.columns, is_matched.alias("_known"))
        )
        num_inserted, updated_partitions = changes.agg(
            F.count_if(~F.col("_known")),
            F.collect_set(F.when(F.col("_known"), table.partition())),
        ).first()
        if num_inserted or updated_partitions:
            unchanged_rows = join_null_safe(
                table.read(updated_partitions), changes.select(*key), key, "left_anti"
            )
            table.append(
                unchanged_rows.unionByName(changes.drop("_known")),
                replacing=updated_partitions,
            )
    return num_inserted


def _with_partition(table: Table, rows: DataFrame) -> DataFrame:
    """Add the `_partition` column, first casting to the table schema because hashes depend on data types."""
    source_names = {name.lower(): name for name in rows.columns}
    cast_exprs = {}
    for field in table.schema:
        if name := source_names.get(field.name.lower()):
            cast_exprs[name] = F.col(name).cast(field.dataType)
        elif field.name != table.spec.id_column:
            cast_exprs[field.name] = F.lit(None).cast(field.dataType)
    return rows.withColumns(cast_exprs).withColumn("_partition", table.partition())


def _deduplicate_by_key(
    table: Table, df: DataFrame, order: Sequence[str]
) -> tuple[DataFrame, bool]:
    """Return the first row per key, and whether the deduplication shuffle also partitions the result for writing."""
    spec = table.spec
    if spec.period is None or _lacks_ids(table, df):
        return first_per_key(df, spec.key, order), False

    def keep_first(candidates: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        return (
            candidates.withColumn("_first", is_first(group_cols, order))
            .filter("_first")
            .drop("_first")
        )

    return (
        apply_per_key(
            df, spec.key, keep_first, within=["_partition"], related=spec.bucket_by
        ),
        True,
    )


def _get_merge_candidates(table: Table, rows: DataFrame) -> Sequence[DataFrame]:
    """Return the source and target rows that need a key-level comparison.

    A `bucket_by` group, such as a game, is pruned from both sides if it is absent from the source or has the same
    keys in both. Groups are compared by the count and checksum of their eight-byte key hashes, so only source hashes
    are shuffled.
    """
    spec, (target, is_large_batch) = table.spec, _read_candidate_target_rows(
        table, rows
    )
    if not (is_large_batch and spec.bucket_by):
        return rows, target
    group_hash = F.xxhash64(
        *(F.col(name).cast(table.schema[name].dataType) for name in spec.bucket_by)
    )
    projection = (*spec.bucket_by, digest_of(spec.key).alias("_key"))
    source_stats, target_stats = (
        keys.groupBy(*spec.bucket_by).agg(
            F.count("*").alias("_keys"), F.bit_xor("_key").alias("_checksum")
        )
        for keys in (
            conform_to_schema(rows, table.schema).select(*projection).distinct(),
            target.select(*projection),
        )
    )
    return prefilter_by_digest(
        join_null_safe(
            source_stats, target_stats, source_stats.columns, "left_anti"
        ).select(group_hash),
        group_hash,
        rows,
        target,
    )


def _read_candidate_target_rows(
    table: Table, rows: DataFrame
) -> tuple[DataFrame, bool]:
    """Return a superset of the target rows matching `rows` by key, and whether a large batch required full partitions."""
    if table.is_empty or table.spec.period is None:
        return table.read(), False
    rows = conform_to_schema(rows, table.schema)
    row_count, partitions = rows.agg(
        F.count("*"), F.collect_set(table.partition())
    ).first()
    target = table.read(partitions)
    if row_count > SMALL_BATCH:
        return target, True
    key_hash = F.xxhash64(*table.spec.key)
    source_hashes = rows.select(key_hash.alias("_digest"))
    return (
        target.join(
            F.broadcast(source_hashes), key_hash == F.col("_digest"), "left_semi"
        ),
        False,
    )


def _lacks_ids(table: Table, rows: DataFrame) -> bool:
    return table.spec.id_column not in (None, *rows.columns)


def _with_ids(table: Table, rows: DataFrame) -> DataFrame:
    if not _lacks_ids(table, rows):
        return rows
    return assign_ids_by_key(
        rows, table.spec.id_column, table.spec.key, after=table.last_id
    )


def _build_constraint_check(table: Table, rules: Sequence[Rule] | None) -> Check:
    return partial(
        enforce,
        rules=(
            [Unique(f"{table.spec.name}_unique", table.spec.key)]
            if rules is None
            else rules
        ),
    )
