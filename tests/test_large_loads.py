"""Tests for shuffles, writes and per-task row counts in large loads. All rows are synthetic."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from courtmart.operators import constraints, joins, winners
from courtmart.plans.schema import by_month
from courtmart.plans.transform import clean_schedule, clean_shots
from courtmart.storage import merge
from courtmart.storage.tables import TableSpec
from courtmart.streaming.shots import WeeklyShooting
from tests.builders import game, shot
from tests.support import assert_same_rows, get_final_plan, make_df

JANUARY = date(2025, 1, 9)
MARCH = date(2025, 3, 9)
SHOT_LOCATIONS_SPEC = TableSpec(
    "spots",
    "day date, game bigint, x int, y int, at int",
    ("game", "x", "y"),
    None,
    by_month("day"),
    ("game",),
)


@pytest.fixture
def planned(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written or checkpointed during the test."""
    df_class, plans = type(spark.range(0)), []

    def capture_plan(action):
        def wrapper(df):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return action(df)

        return wrapper

    monkeypatch.setattr(df_class, "checkpoint", capture_plan(df_class.checkpoint))
    monkeypatch.setattr(df_class, "write", property(capture_plan(df_class.write.fget)))
    return plans


def test_insert_deduplicates_and_partitions_in_one_shuffle(spark, area, planned):
    rows = [
        (JANUARY, 1, 1, 1, 1),
        (MARCH, 2, 1, 1, 2),
        (None, None, None, None, 3),
        (JANUARY, 1, 1, 1, 4),
    ]
    merge.insert_if_absent(
        area.table(SHOT_LOCATIONS_SPEC),
        make_df(spark, SHOT_LOCATIONS_SPEC.columns, rows),
        first_by=["at"],
    )
    assert [plan.count("Exchange") for plan in planned] == [1]
    assert_same_rows(area.read("spots"), rows[:3])


def test_only_games_whose_keys_differ_are_compared_row_by_row(spark, area, monkeypatch):
    monkeypatch.setattr(merge, "SMALL_BATCH", 0)
    existing_rows = [
        (JANUARY, game_id, x, None, 5) for game_id in (1, 2, 3, 4, None) for x in (7, 8)
    ]
    merge.insert_if_absent(
        area.table(SHOT_LOCATIONS_SPEC),
        make_df(spark, SHOT_LOCATIONS_SPEC.columns, existing_rows),
    )
    duplicate_rows = [
        (JANUARY, game_id, x, None, 1)
        for game_id, x in [(1, 7), (1, 8), (1, 8), (2, 7), (3, 7), (3, 8)]
    ]
    new_rows = [
        (JANUARY, 2, None, 8, 1),
        (JANUARY, 3, 9, 9, 1),
        (JANUARY, None, 9, 9, 1),
    ]
    validated_games = []
    monkeypatch.setattr(
        merge,
        "enforce",
        lambda df, rules: validated_games.extend(row.game for row in df.collect()),
    )
    incoming_df = make_df(
        spark,
        SHOT_LOCATIONS_SPEC.columns.replace("bigint", "int"),
        duplicate_rows + new_rows * 2,
    )
    assert (
        merge.insert_if_absent(
            area.table(SHOT_LOCATIONS_SPEC), incoming_df, first_by=["at"]
        )
        == 3
    )
    assert_same_rows(area.read("spots"), existing_rows + new_rows)
    assert set(validated_games) == {2, 3, None}


@pytest.mark.parametrize(
    "changed",
    [{}, {"MAX_BROADCAST_DIGESTS": 1}, {"digest_of": lambda _: F.xxhash64("a")}],
)
def test_lookup_id_matches_left_join_with_many_keys_or_hash_collisions(
    spark, monkeypatch, changed
):
    for name, value in changed.items():
        monkeypatch.setattr(joins, name, value)
    lookup_df = make_df(
        spark, "a int, b int, id bigint", [(1, 1, 10), (1, None, 20), (2, 2, 30)]
    )
    expected = [(1, 1, 10), (1, 1, 10), (1, 2, None), (1, None, None)]
    df = make_df(spark, "a int, b int", [row[:2] for row in expected])
    assert_same_rows(joins.lookup_id(df, lookup_df, ["a", "b"], "id"), expected)


def test_first_batch_shuffles_shots_once_to_write_and_once_to_aggregate(
    spark, area, settings, planned
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    job = WeeklyShooting(area)
    job.merge(
        make_df(
            spark,
            "staged_shots",
            [shot(1), shot(2), shot(3, player_team="BBB"), shot(4, x="1 ft")],
        )
    )
    write_shuffles, agg_shuffles = (
        re.findall(r"\bExchange (\w+)", plan)
        for plan in planned
        if "row_number" in plan
    )
    assert write_shuffles == ["rangepartitioning"]
    # The hash exchange shuffles per-game totals rather than individual shots.
    assert agg_shuffles == ["hashpartitioning", "rangepartitioning"]
    assert_same_rows(job.result().drop("week_start"), [("AAA", 2, 2, 4)])


def test_totals_are_correct_when_batch_exceeds_broadcast_limit(
    spark, area, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_DIGESTS", 0)
    job = WeeklyShooting(area)
    for batch in (
        [shot(2), shot(3, away_team="CCC")],
        [shot(1, player_team="BBB", make_miss="MISS")],
    ):
        job.merge(make_df(spark, "staged_shots", batch))
    assert_same_rows(
        job.result().drop("week_start"), [("AAA", 1, 1, 2), ("BBB", 1, 0, 0)]
    )


def test_unique_constraint_shuffles_key_hashes_and_tolerates_hash_collisions(
    spark, monkeypatch
):
    rule = constraints.Unique("once", ["a", "b"])
    df = make_df(spark, "a int, b int", [(1, None), (None, 1), (1, 2)])
    assert (
        "xxhash64" in get_final_plan(rule.suspects(df.repartition(2)))
        and rule.suspects(df).isEmpty()
    )
    monkeypatch.setattr(constraints, "digest_of", lambda _: F.xxhash64("a"))
    constraints.enforce(df, [rule])
    with pytest.raises(constraints.ConstraintError, match="once"):
        constraints.enforce(df.union(df), [rule])


@pytest.mark.parametrize("keys", [5_000, 20_000])
def test_duplicate_count_scales_partitions_with_input_and_preaggregates_hot_keys(
    spark, monkeypatch, keys
):
    monkeypatch.setattr(winners, "MAX_TASK_ROWS", 1000)
    df = spark.range(3 * keys).withColumn(
        "key", F.when(F.col("id") < 2 * keys, F.col("id") % keys)
    )
    counts_df = winners.first_per_key_with_count(df, ["key"], ["id"], "copies")
    assert_same_rows(
        counts_df, [(None, 2 * keys, keys), *((key, key, 2) for key in range(keys))]
    )
    assert (
        counts_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        <= 500
    )
    assert "Aggregate" in get_final_plan(counts_df).partition("Exchange")[2]

    unskewed_counts_df = winners.first_per_key_with_count(
        df.filter("key IS NOT NULL"), ["key"], ["id"], "copies"
    )
    assert not re.search(
        "Sort|Aggregate|Exchange",
        get_final_plan(unskewed_counts_df).partition("Exchange")[2],
    )
