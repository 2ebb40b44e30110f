"""Tests comparing each deterministic query with its SQL or brute-force reference implementation."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from courtmart.datasets import queries as datasets
from courtmart.matching import queries as matching
from courtmart.plans import queries as plans
from courtmart.reports import queries as reports
from courtmart.statements import statement
from courtmart.streaming import queries as streaming
from tests.support import assert_same_rows, collect_sorted_rows

QUERIES_WITH_SQL_REFERENCE = [
    plans.stage_schedule,
    plans.stage_teams,
    plans.limit_games,
    plans.clean_schedule,
    plans.clean_teams,
    plans.transform_run,
    plans.shot_zone,
    plans.distinct_shots,
    plans.unmatched_shots,
    plans.load_counts,
    plans.constraint_check,
    plans.namesake_audit,
    reports.team_zone_shooting,
    reports.conference_rollup,
    reports.player_profile_cube,
    reports.home_away_by_game_type,
    reports.game_minute_shooting,
    reports.zone_leaders,
    reports.franchise_shooting,
    reports.player_season_shooting,
    reports.shot_heatmap,
    reports.player_rolling_form,
    reports.make_streaks,
    reports.rest_day_shooting,
    reports.game_results,
    reports.scoring_runs,
    reports.shot_score_context,
    reports.schedule_changes,
    reports.roster_history,
    streaming.stream_weekly_team_shooting,
    streaming.stream_scoreboard,
]
SEQUENTIAL_ID_COLUMNS = {
    plans.clean_rosters: "roster_id",
    plans.clean_shots: "shot_id",
    plans.clean_plays: "play_id",
}
NONDETERMINISTIC_ID_COLUMNS = {
    streaming.stream_match_upsert: "match_id",
}
QUERIES_WITH_BRUTE_FORCE_REFERENCE = [
    datasets.page_keys,
    datasets.html_table_extract,
    datasets.html_element_extract,
    datasets.rosters,
    datasets.team_stats,
    datasets.opponent_stats,
    datasets.team_misc,
    datasets.roster_stats,
    datasets.play_by_play,
    datasets.team_ratings,
    datasets.draft_classes,
    datasets.injury_report,
    datasets.standings,
    datasets.season_schedule,
    datasets.all_star_box_scores,
    datasets.all_star_absentees,
    datasets.team_season_summary,
    datasets.column_layouts,
    datasets.fetch_health,
    matching.player_slug,
    matching.fuzzy_name_match,
    matching.player_page_match,
    matching.player_headshots,
    matching.game_page_match,
    matching.name_variant_clusters,
    matching.reclaimable_shots,
    plans.stage_rosters,
    plans.stage_shots,
    plans.stage_plays,
    plans.reject_bad_inputs,
    reports.injury_spells,
    streaming.stream_shot_pages,
]

# The column names and types that downstream consumers of each result rely on.
EXPECTED_COLUMNS = dict(
    line.split(": ")
    for line in Path(__file__).with_name("result_columns.txt").read_text().splitlines()
)


def run_and_check_columns(query, spark, sample):
    """Run a query, assert that its result has the expected schema, and return the result."""
    result_df = query(spark, sample.path)
    assert (
        result_df.schema.simpleString()
        == StructType.fromDDL(EXPECTED_COLUMNS[query.__name__]).simpleString()
    )
    return result_df


def require_nonempty(rows, sample):
    """Return the expected rows as a list, asserting that it is non-empty unless the sample dataset is empty."""
    rows = list(rows)
    assert rows or not sample.sql("FROM site_pages LIMIT 1")
    return rows


@pytest.mark.parametrize("query", QUERIES_WITH_BRUTE_FORCE_REFERENCE)
def test_query_matches_brute_force(spark, sample, query):
    assert_same_rows(
        run_and_check_columns(query, spark, sample),
        require_nonempty(getattr(sample.site, query.__name__)(), sample),
    )


def test_datasets_run_stores_expected_rows_for_every_dataset(spark, sample, area):
    report = collect_sorted_rows(datasets.datasets_run(spark, sample.path, area=area))
    assert len(report) == 17
    for name, row_count, source_count in report:
        expected = list(getattr(sample.site, name)())
        assert_same_rows(area.read(name), expected)
        assert row_count == len(expected)
        assert source_count == len(
            {row[:2] if name == "season_schedule" else row[0] for row in expected}
        )
    assert area.read("dataset_rejects").columns == [
        "page_id",
        "url",
        "reason",
        "detail",
        "dataset",
    ]


@pytest.mark.parametrize(
    "query, id_column",
    [*SEQUENTIAL_ID_COLUMNS.items(), *NONDETERMINISTIC_ID_COLUMNS.items()],
)
def test_query_with_generated_ids_matches_reference_sql(
    spark, sample, query, id_column
):
    result_df = run_and_check_columns(query, spark, sample)
    assert_same_rows(
        result_df.drop(id_column),
        require_nonempty(sample.sql(statement(query.__name__)), sample),
    )
    ids = sorted(
        row_id for (row_id,) in collect_sorted_rows(result_df.select(id_column))
    )
    assert len(set(ids)) == len(ids) and all(row_id > 0 for row_id in ids)
    if query in SEQUENTIAL_ID_COLUMNS:
        assert ids == list(range(1, len(ids) + 1))


def test_materialized_table_keeps_the_last_nonempty_result(spark, sample):
    assert_same_rows(
        run_and_check_columns(plans.materialize_query, spark, sample),
        sample.sql(statement("game_shot_totals")),
    )


def test_staging_run_reports_row_and_team_counts_per_table(spark, sample):
    team_codes = {
        "schedule": [game[2:] for game in sample.site.games],
        "teams": [row[2:3] for row in sample.sql(statement("stage_teams"))],
        "rosters": [row[2:3] for row in sample.site.stage_rosters()],
        "shots": [row[5:6] for row in sample.site.stage_shots()],
    }
    expected = [
        (name, len(rows), len({code for row in rows for code in row} - {None}))
        for name, rows in team_codes.items()
    ]
    assert_same_rows(run_and_check_columns(plans.staging_run, spark, sample), expected)
