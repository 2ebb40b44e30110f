"""Tests that table writes and merges are atomic and that merges are idempotent."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from courtmart.operators.constraints import (
    ConstraintError,
    ForeignKey,
    MaxLength,
    NotNull,
    Unique,
    find_violations,
)
from courtmart.plans.schema import by_month
from courtmart.plans.transform import refresh_from_sql
from courtmart.scratch import Scratch, get_checkpoint_dir
from courtmart.storage import merge
from courtmart.storage.merge import earlier, insert_if_absent, later, upsert
from courtmart.storage.tables import TableSpec
from tests.support import assert_same_rows, make_df

JANUARY = date(2025, 1, 9)
MARCH = date(2025, 3, 9)
UNPARTITIONED_SPEC = TableSpec("plain", "name string, size bigint")
PARTITIONED_SPEC = TableSpec(
    "dated",
    "day date, name string, id bigint, note string, version int",
    ("day", "name"),
    "id",
    by_month("day"),
)


@pytest.fixture
def dated(spark):
    return lambda *rows: make_df(
        spark, "day date, name string, note string, version int", rows
    )


@pytest.fixture(params=[0, 100], ids=["large batch", "small batch"])
def any_batch_size(request, monkeypatch):
    monkeypatch.setattr(merge, "SMALL_BATCH", request.param)


def ids(table) -> dict:
    return {(row.day, row.name): row.id for row in table.read().collect()}


def test_empty_input_creates_table_but_preserves_existing_rows(spark, area):
    empty_df = make_df(spark, UNPARTITIONED_SPEC.columns, [])
    with pytest.raises(FileNotFoundError):
        area.read("plain")
    assert area.table(UNPARTITIONED_SPEC).replace(empty_df) == 0
    assert area.read("plain").dtypes == empty_df.dtypes and area.table_names() == [
        "plain"
    ]

    assert (
        area.table(UNPARTITIONED_SPEC).replace(
            make_df(spark, UNPARTITIONED_SPEC.columns, [("a", 1), ("a", 1)])
        )
        == 2
    )
    area.table(UNPARTITIONED_SPEC).replace(empty_df)
    assert_same_rows(area.read("plain"), [("a", 1), ("a", 1)])
    area.table(UNPARTITIONED_SPEC).replace(empty_df, even_if_empty=True)
    assert area.read("plain").isEmpty()


def test_replacing_table_from_itself_preserves_reader_snapshots(spark, area):
    table = area.table(UNPARTITIONED_SPEC)
    table.replace(make_df(spark, UNPARTITIONED_SPEC.columns, [("a", 1)]))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("size", F.col("size") + 1))
    assert_same_rows(snapshot_df.union(table.read()), [("a", 1), ("a", 2)])
    (superseded_dir,) = table.superseded_folders()
    assert all(superseded_dir in file for file in snapshot_df.inputFiles())


def test_write_from_stale_snapshot_is_rejected(spark, area):
    first_writer = area.table(UNPARTITIONED_SPEC)
    stale_writer = area.table(UNPARTITIONED_SPEC)
    first_writer.append(make_df(spark, UNPARTITIONED_SPEC.columns, [("a", 1)]))
    with pytest.raises(FileExistsError):
        stale_writer.append(make_df(spark, UNPARTITIONED_SPEC.columns, [("b", 2)]))
    assert_same_rows(area.read("plain"), [("a", 1)])


def test_sql_refresh_matches_columns_by_name_and_preserves_rows_on_failure(spark, area):
    table = area.table(UNPARTITIONED_SPEC)
    numbers_df = spark.range(3)
    query = "SELECT int(id) AS SIZE, :label AS Name FROM numbers WHERE '12:' RLIKE '^[0-9]{2}:'"
    refresh_from_sql(table, query, {"label": "n"}, numbers=numbers_df)
    with pytest.raises(PySparkException):
        refresh_from_sql(
            table,
            "SELECT 'x' AS name, 1 DIV (id - 2) AS size FROM numbers",
            numbers=numbers_df,
        )
    with pytest.raises(ValueError, match="colour"):
        refresh_from_sql(table, "SELECT 'x' AS name, 1 AS colour")
    assert_same_rows(area.read("plain"), [("n", 0), ("n", 1), ("n", 2)])


def test_insert_preserves_existing_rows_and_keeps_first_row_per_new_key(
    area, dated, any_batch_size
):
    table = area.table(PARTITIONED_SPEC)
    insert_if_absent(table, dated((JANUARY, "a", "old", 5)))
    ids_before = ids(table)
    batch_df = dated(
        (JANUARY, "a", "new", 1),
        (MARCH, "b", "second", 2),
        (MARCH, "b", "first", 1),
        (None, None, "null", 1),
    )
    assert [
        insert_if_absent(area.table(PARTITIONED_SPEC), batch_df, first_by=["version"])
        for _ in range(2)
    ] == [2, 0]
    assert_same_rows(
        area.read("dated").select("note"), [("old",), ("first",), ("null",)]
    )
    ids_after = ids(area.table(PARTITIONED_SPEC))
    assert ids_before.items() <= ids_after.items()
    assert (
        min(ids_after.values()) == ids_before[JANUARY, "a"]
        and len({*ids_after.values()}) == 3
    )


def test_upsert_overwrites_with_nulls_keeps_ids_and_rewrites_only_changed_partitions(
    area, dated, any_batch_size
):
    table = area.table(PARTITIONED_SPEC)
    upsert(
        table,
        dated(
            (JANUARY, "a", "old", 1),
            (JANUARY, "b", "stays", 1),
            (MARCH, "c", "same", 1),
            (None, "d", "old", 1),
        ),
    )
    ids_before = ids(table)
    march_files = set(table.read([202503]).inputFiles())
    batch_df = dated(
        (JANUARY, "a", None, 2),
        (MARCH, "c", "same", 2),
        (MARCH, "e", "new", 2),
        (None, "d", "new", 2),
    )
    assert upsert(table, batch_df, keep=["version"]) == 1
    assert_same_rows(
        table.read().select("name", "note", "version"),
        [
            ("a", None, 1),
            ("b", "stays", 1),
            ("c", "same", 1),
            ("d", "new", 1),
            ("e", "new", 2),
        ],
    )
    assert ids_before.items() <= ids(table).items() and ids(table)[MARCH, "e"] > max(
        ids_before.values()
    )
    assert march_files < set(table.read([202503]).inputFiles())

    files_before_replay = set(table.read().inputFiles())
    assert (
        upsert(table, batch_df, keep=["version"]) == 0
        and set(table.read().inputFiles()) == files_before_replay
    )


@pytest.mark.parametrize("wins, version", [(later, 3), (earlier, 1)])
def test_versioned_upsert_is_independent_of_arrival_order(area, dated, wins, version):
    for incoming_version in (2, 3, 1):
        upsert(
            area.table(PARTITIONED_SPEC),
            dated((JANUARY, "a", f"v{incoming_version}", incoming_version)),
            wins("version"),
            rules=(),
        )
    assert_same_rows(area.read("dated").select("note"), [(f"v{version}",)])


def test_compaction_rewrites_only_fragmented_partitions_and_preserves_rows(area, dated):
    table = area.table(PARTITIONED_SPEC)
    for day, name in [(JANUARY, "a"), (JANUARY, "b"), (MARCH, "c")]:
        table.append(dated((day, name, None, 1)))
    snapshot_df = table.read()
    march_files = table.read([202503]).inputFiles()
    table.compact(max_folders=1)
    assert_same_rows(table.read(), snapshot_df)
    assert (
        len(table.read([202501]).inputFiles()) == 1
        and table.read([202503]).inputFiles() == march_files
    )


def test_upsert_rejects_duplicate_keys_and_leaves_table_unchanged(area, dated):
    table = area.table(PARTITIONED_SPEC)
    duplicates_df = dated(
        (JANUARY, "a", "x", 1), (JANUARY, "a", "x", 1), (MARCH, "b", "x", 1)
    )
    with pytest.raises(ConstraintError, match="dated_unique"):
        upsert(table, duplicates_df)
    assert table.is_empty and not table.superseded_folders()
    upsert(table, dated((JANUARY, "a", "x", 1)))
    with pytest.raises(ConstraintError, match="dated_unique"):
        upsert(table, duplicates_df)
    assert area.read("dated").count() == 1


def test_constraint_violations_are_reported_and_block_commit(spark, area, dated):
    df = dated(
        (JANUARY, "a", "né", 1),
        (JANUARY, "a", "long", 2),
        (None, None, "none", 3),
        (None, "z", None, 4),
    )
    constraints = [
        Unique("once", ["day"], order="version"),
        Unique("once_if_known", ["day"], nulls_equal=False),
        NotNull("filled", ["name", "note"]),
        MaxLength("short", "note", 2, exempt=["none"]),
        ForeignKey("known", ["name"], make_df(spark, "code string", [("a",), (None,)])),
        MaxLength("satisfied", "name", 1),
    ]
    violations_df = find_violations(df, constraints).select(
        "rule_name", F.get_json_object("record", "$.version").cast("int")
    )
    expected = {
        "once": [2, 4],
        "once_if_known": [1, 2],
        "filled": [3, 4],
        "short": [2],
        "known": [4],
    }
    assert_same_rows(
        violations_df,
        [
            (name, version)
            for name, versions in expected.items()
            for version in versions
        ],
    )
    with pytest.raises(ConstraintError, match="broken rules: filled, known, once$"):
        insert_if_absent(
            area.table(PARTITIONED_SPEC), df, first_by=["version"], rules=constraints
        )
    assert area.table(PARTITIONED_SPEC).is_empty


def test_scratch_uses_checkpoint_dir_and_removes_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    with Scratch(spark) as scratch:
        assert all(
            str(checkpoint_dir) in file
            for file in scratch.save(spark.range(3)).inputFiles()
        )
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_cluster_requires_configured_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
