"""Tests for the staging, transform and warehouse layers on a small synthetic league: rejects, reruns and outputs."""

from __future__ import annotations

import pytest

from courtmart import cli
from courtmart.plans import audits, schema
from courtmart.plans.runs import Mart
from courtmart.plans.schema import Layer
from courtmart.plans.staging import Staging
from courtmart.plans.transform import Transform, clean
from courtmart.reports.star import team_zone_shooting
from courtmart.sources.landed import Landed
from courtmart.storage.tables import Area
from tests.builders import (
    SITE,
    timestamp_at,
    shot_chart_html,
    day_index,
    feed,
    fetches,
    game,
    schedule_entry,
    shot_marker_html,
    roster,
    shot,
    table,
    team_names,
)
from tests.support import (
    assert_same_rows,
    make_df,
    write_landed_table,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory) -> Landed:
    landing_dir = tmp_path_factory.mktemp("landed")
    home_markers = [
        shot_marker_html("Al Bo"),
        shot_marker_html("Al Bo"),
        shot_marker_html("Al Bo", period="1st overtime"),
        shot_marker_html("No Roster"),
    ]
    pages = {
        "/boxscores/?month=1&year=2025&day=4": day_index(
            *(f"/boxscores/202501040{c * 3}.html" for c in "ACE")
        ),
        "/boxscores/shot-chart/202501040AAA.html": shot_chart_html(
            AAA=home_markers, BBB=[shot_marker_html("Cy Du", "0:04.5")]
        ),
        "/boxscores/shot-chart/202501040CCC.html": shot_chart_html(
            CCC=[shot_marker_html("Al Bo")]
        ),
        "/boxscores/pbp/202501040AAA.html": table(
            "pbp", ["Time", "A", "", "Score"], ["11:39.0", "Al Bo scores", "", "2-0"]
        ),
        "/teams/AAA/2025.html": roster("Al Bo"),
        "/teams/BBB/2025.html": roster("Cy Du", "Al Bo"),
        "/teams/CCC/2025.html": "<p>Try again later",
    }
    matchups = [
        ("aaa", "bbb"),
        ("ccc", "ddd"),
        ("eee", "ddd"),
        ("ddd", "bbb"),
        ("aaa", "strangers"),
    ]
    inputs = {
        "site_pages": fetches(pages),
        "schedule_feeds": [
            (
                1,
                SITE,
                timestamp_at(0),
                feed(*(schedule_entry(*matchup) for matchup in matchups)),
            ),
            (2, SITE, timestamp_at(1), "{"),
        ],
        "team_names": team_names("AAA", "BBB", "CCC", "DDD", "EEE"),
        "team_lines": enumerate(
            [
                "Club A;AAA;East;Coast",
                "Club B;BBB;West;Hills",
                "Later A;AAA;;",
                "Select;;;",
                "bad",
            ]
        ),
    }
    for name, rows in inputs.items():
        write_landed_table(landing_dir / f"{name}.parquet", name, rows)
    return Landed(spark, str(landing_dir))


@pytest.fixture(scope="module")
def mart(spark, landed, tmp_path_factory) -> Mart:
    store_path = str(tmp_path_factory.mktemp("store"))
    cli.main(["load", "--landed", landed.path, "--store", store_path, "--plays"])
    return Mart(Area(spark, store_path))


def test_all_rejected_records_are_stored_with_a_reason(mart):
    expected = {
        "schedule_rejects": ["not_json"],
        "teams_rejects": ["not_four_fields"],
        "rosters_rejects": ["no_content", "no_page", "no_page"],
        "shot_games_rejects": ["no_content", "no_link", "no_page", "unknown_team"],
        "shots_rejects": ["unread_tip"],
        "plays_rejects": ["no_link", "no_page", "no_page", "unknown_team"],
    }
    assert {
        name: [
            row[0]
            for row in collect_sorted_rows(
                mart.staging.area.read(name).select("reason")
            )
        ]
        for name in expected
    } == expected
    assert_same_rows(
        mart.warehouse.area.read("dim_team_rejects").select("team_name"), [("Select",)]
    )
    assert_same_rows(
        mart.warehouse.area.read("unmatched_shots").select("player", "no_player"),
        [("No Roster", True)],
    )


def test_reports_and_sql_read_the_stored_star_schema(mart, capsys):
    assert_same_rows(
        team_zone_shooting(mart.warehouse.star()).select("team_name", "zone", "points"),
        [("Club A", "In the Paint", 2), ("Club B", "In the Paint", 2)],
    )
    cli.main(
        [
            "sql",
            "--store",
            mart.area.path,
            "SELECT max(player) FROM fact_shots JOIN dim_player USING (player_id)",
        ]
    )
    assert "Cy Du" in capsys.readouterr().out


def test_empty_input_preserves_staged_schedule_but_truncates_teams(spark, landed, area):
    staging = Staging(area)
    team_names_df = landed.read("team_names")
    for read_table in (landed.read, lambda name: make_df(spark, name, [])):
        staging.load_schedule(read_table("schedule_feeds"), team_names_df)
        staging.load_teams(read_table("team_lines"))
    assert (area.read("schedule").count(), area.read("teams").count()) == (5, 0)


def test_duplicate_game_is_staged_twice_and_max_games_keeps_the_first_games(
    spark, landed, area
):
    feed_with_duplicate = feed(
        schedule_entry("ccc", "ddd"),
        schedule_entry("aaa", "bbb"),
        schedule_entry("aaa", "bbb"),
    )
    Staging(area).load_schedule(
        make_df(
            spark, "schedule_feeds", [(1, SITE, timestamp_at(0), feed_with_duplicate)]
        ),
        landed.read("team_names"),
    )
    assert Staging(area).load_shots(landed.read("site_pages"), max_games=1) == (
        "shots",
        10,
        8,
        0,
    )
    assert area.read("shot_games_rejects").isEmpty()


def test_transform_resets_ids_records_unparseable_values_and_keeps_table_on_empty_input(
    spark, area
):
    batches = [
        [shot(1), shot(2), shot(3)],
        [shot(8, x="nan", y=None, time_remaining="--")],
        [shot(9, quarter_no=None)],
    ]
    written_counts = [
        Transform(area).load("shots", make_df(spark, "staged_shots", rows))
        for rows in batches
    ]
    assert written_counts == [3, 1, 0]
    assert_same_rows(
        area.read("shots").select("row_id", "shot_id", "unreadable"),
        [(8, 1, "x_pos=nan; clock=--")],
    )


def build_clean_layer(spark, games=(), players=(), shots=()) -> Layer:
    teams_df = make_df(
        spark, schema.STAGED_TEAMS.columns, [(1, "Club A", "AAA", None, None)]
    )
    rosters_df = make_df(
        spark,
        "staged_rosters",
        [{"row_id": row_id, "player": name} for row_id, name in enumerate(players)],
    )
    return clean(
        Layer(
            make_df(spark, "staged_schedule", games),
            teams_df,
            rosters_df,
            make_df(spark, "staged_shots", shots),
        )
    )


def test_constraint_violations_are_stored(spark, area):
    audits.check_constraints(
        build_clean_layer(spark, [game(row_id=1, load_id=1, arena="x" * 500)]), area
    ).collect()
    ((rule_name, record),) = collect_sorted_rows(
        area.read("constraint_violations").select("rule_name", "record")
    )
    assert "arena" in rule_name and "x" * 500 in record


def test_query_stores_rejects_alongside_its_result(spark, landed, area):
    cli.main(
        [
            "query",
            "rosters",
            "--landed",
            landed.path,
            "--store",
            area.path,
            "--team",
            "AAA",
            "--team",
            "CCC",
        ]
    )
    results_area = area.child("results")
    assert_same_rows(
        results_area.read("rosters").select("team", "player"), [("AAA", "Al Bo")]
    )
    assert_same_rows(
        results_area.read("rosters_rejects").select("page_id", "reason"),
        [(7, "no_table")],
    )
