"""Scalability tests: physical plan shapes, and correctness when one hot key holds a third of the rows."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from courtmart.datasets import queries as datasets
from courtmart.operators.joins import join_lookup
from courtmart.plans import queries as plans
from courtmart.reports import games, history
from courtmart.reports import queries as reports
from courtmart.sources.landed import Landed
from courtmart.statements import statement
from tests.support import Sample, assert_same_rows, get_final_plan

BROADCAST_DISABLED_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="module")
def skewed(small, tmp_path_factory) -> Sample:
    """Skew the small dataset: one game gets a third of the shots and plays, and one player a third of the shots."""
    skewed_dir = tmp_path_factory.mktemp("skewed")
    ((game_date, home, away),) = small.sql(
        "SELECT game_date, home_team, away_team FROM staged_plays ORDER BY ALL LIMIT 1"
    )
    hot_game_key = {
        "game_date": f"DATE '{game_date}'",
        "home_team": f"'{home}'",
        "away_team": f"'{away}'",
    }
    game_skew_sql = ", ".join(
        f"if(row_id % 3 = 0, {value}, {column}) AS {column}"
        for column, value in hot_game_key.items()
    )
    player_skew_sql = "if(row_id % 9 < 3, 'Al Bo', player) AS player"
    replacements = {
        "staged_plays": game_skew_sql,
        "staged_shots": f"{game_skew_sql}, {player_skew_sql}",
    }
    for file in small.folder.glob("*.parquet"):
        if file.stem in replacements:
            small.database.sql(
                f"COPY (SELECT * REPLACE ({replacements[file.stem]}) FROM {file.stem}) TO '{skewed_dir / file.name}'"
            )
        else:
            (skewed_dir / file.name).symlink_to(file)
    return Sample(skewed_dir)


@pytest.mark.parametrize("report", [games.game_results, games.scoring_runs])
@pytest.mark.parametrize("block_size", [1, 5, 64])
def test_game_reports_are_independent_of_block_size(spark, skewed, report, block_size):
    plays_df = Landed(spark, skewed.path).read("staged_plays")
    assert_same_rows(
        report(plays_df, block_size=block_size), skewed.sql(statement(report.__name__))
    )


def test_injury_spells_are_correct_across_block_boundaries(spark, small):
    landing_zone = Landed(spark, small.path)
    spells_df = history.injury_spells(
        landing_zone.read("site_pages"), landing_zone.read("team_names"), block_size=2
    )
    assert_same_rows(spells_df, small.site.injury_spells())


def test_deduplicates_before_shuffle_and_prunes_unused_columns(spark, small):
    plan = get_final_plan(reports.rest_day_shooting(spark, small.path))
    pre_shuffle_plan = plan.rpartition("Exchange hashpartitioning")[2]
    assert re.search(r"WindowGroupLimit .*Partial", pre_shuffle_plan)
    assert "shot_value" not in plan and "distance" not in plan


def test_lookup_join_splits_skewed_partition(spark, settings):
    settings(
        {
            **BROADCAST_DISABLED_CONF,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    df = spark.range(90_000, numPartitions=8).withColumn(
        "key", F.expr("if(id % 3 = 0, 0, id % 1000)")
    )
    assert "skew=true" in get_final_plan(
        join_lookup(df, df.groupBy("key").count(), ["key"]).agg(
            F.sum("count"), F.sum("id")
        )
    )


@pytest.mark.parametrize("query", [plans.staging_run])
def test_job_scans_landed_html_twice_regardless_of_page_type_count(
    spark, small, settings, monkeypatch, query
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    df_class = type(spark.range(0))
    captured_plans = []

    def capture_plan(action):
        def wrapper(df):
            captured_plans.append(df._jdf.queryExecution().sparkPlan().toString())
            return action(df)

        return wrapper

    for name in ("checkpoint", "collect", "count", "isEmpty", "toArrow"):
        monkeypatch.setattr(df_class, name, capture_plan(getattr(df_class, name)))
    monkeypatch.setattr(df_class, "write", property(capture_plan(df_class.write.fget)))
    query(spark, small.path).collect()
    assert (
        len(
            re.findall(
                r"FileScan parquet \[[^]]*html.*site_pages", "\n".join(captured_plans)
            )
        )
        == 2
    )


@pytest.mark.parametrize(
    "query",
    [
        reports.team_zone_shooting,
        reports.player_profile_cube,
        reports.zone_leaders,
        reports.shot_heatmap,
        reports.make_streaks,
        reports.game_results,
        reports.scoring_runs,
        reports.shot_score_context,
        plans.distinct_shots,
        plans.load_counts,
        datasets.page_keys,
    ],
)
def test_report_plans_avoid_python_udfs_single_partitions_and_forced_broadcasts(
    spark, small, settings, query
):
    settings(BROADCAST_DISABLED_CONF)
    plan = query(spark, small.path)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|SinglePartition|Broadcast|Cartesian", plan)
