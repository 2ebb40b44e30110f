"""Tests for marker rows, options and rejects in the page datasets, using small synthetic pages."""

from __future__ import annotations

from datetime import date

import pytest

from courtmart.datasets import all_stars, league, plays, requests, seasons, stats, teams
from courtmart.pages.fetches import Only
from tests.builders import SITE, fetches, roster, table, team_names
from tests.support import assert_same_rows, make_df


@pytest.fixture
def site(spark):
    return lambda pages: make_df(spark, "site_pages", fetches(pages))


def get_reject_reasons(extract):
    return extract.rejects.select("page_id", "reason")


def test_rosters_preserve_text_and_reject_invalid_pages(site):
    pages = [
        roster("Al Bo", "", "Al Bo"),
        table("roster", ["Player"], ["Cy"]),
        "<p>Nothing here",
    ]
    extract = teams.rosters(
        site({f"/teams/AAA/{2020 + i}.html": html for i, html in enumerate(pages)})
    )
    details = (
        "AAA",
        2020,
        "00",
        "Al Bo",
        "C",
        "6-7",
        "215",
        date(1998, 3, 3),
        "XA",
        "R",
        None,
    )
    assert_same_rows(extract.rows, [(1, 1, *details), (1, 3, *details)])
    assert_same_rows(
        get_reject_reasons(extract), [(2, "wrong_columns"), (3, "no_table")]
    )


def test_opponent_marker_row_separates_team_and_opponent_stats(site):
    rows = [
        ["Team", "1,000"],
        ["Team", "again"],
        ["Lg Rank", 2],
        ["Opponent", 900],
        ["Lg Rank", ""],
        ["Team/G", 5],
    ]
    pages = site(
        {
            "/teams/AAA/2025.html": table("team_and_opponent", ["", "PTS"], *rows),
            "/teams/BBB/2025.html": table("team_and_opponent", ["", "PTS"], *rows[:3]),
        }
    )
    team_extract = teams.team_stats(pages)
    assert_same_rows(
        team_extract.rows.select("data_format", "stat_text"),
        [("TOTALS", "1,000"), ("RANK", "2")],
    )
    assert_same_rows(get_reject_reasons(team_extract), [(2, "no_opponent_row")])
    assert_same_rows(
        teams.opponent_stats(pages, ["RANK"]).rows,
        [(1, "RANK", "PTS", "AAA", 2025, None)],
    )


def test_player_stats_use_roster_name_spelling(site):
    player_stats = ["Rk", "Player", "Age"], [1, "Ivo Marić", 25]
    page = (
        roster("Ivo Maric Jr.")
        + table("totals", *player_stats)
        + table("playoffs_totals", *player_stats)
    )
    extract = teams.roster_stats(
        site({"/teams/AAA/2025.html": page, "/teams/BBB/2025.html": roster()}),
        playoffs=True,
    )
    assert_same_rows(
        extract.rows,
        [(1, "TOTALS", True, 1, "AGE", "AAA", 2025, "Ivo Maric Jr.", "25")],
    )
    assert_same_rows(get_reject_reasons(extract), [(2, "no_table")])


@pytest.mark.parametrize("dataset", [teams.team_misc, teams.roster_stats])
def test_unknown_format_raises_value_error(site, dataset):
    with pytest.raises(ValueError, match="PER_FORTNIGHT"):
        dataset(site({}), ["PER_FORTNIGHT"])


def test_periods_are_forward_filled_within_each_page(site):
    def make_play_row(score):
        return ["1:00.0", "left", "", score, "", ""]

    headers = ["Time", "Home", "", "Score", "", "Away"]
    pages = site(
        {
            "/boxscores/pbp/202501040AAA.html": table(
                "pbp",
                headers,
                make_play_row("2-0"),
                ["2nd Q"],
                headers,
                make_play_row("4-1"),
                ["2nd OT"],
                make_play_row("9-8"),
            ),
            "/boxscores/pbp/202501040BBB.html": table(
                "pbp", headers, make_play_row("0-3"), make_play_row("3-x")
            ),
        }
    )
    assert_same_rows(
        plays.play_by_play(pages).rows.select(
            "page_id", "row_no", "period", "period_no", "home_score"
        ),
        [(1, 1, "1", 1, 2), (1, 4, "2", 2, 4), (1, 6, "2OT", 6, 9), (2, 1, "1", 1, 0)],
    )
    swapped_df = plays.play_by_play(pages, home_on_left=False).rows.filter(
        "page_id = 2"
    )
    assert_same_rows(
        swapped_df.select("home_action", "away_action", "home_score"),
        [(None, "left", 3)],
    )


def test_keeps_draft_picks_whose_names_contain_header_words(site):
    rows = [
        [1, "Al Roundtree", 9],
        ["", "Round 2", ""],
        ["Pk", "Player", "MP"],
        [2, "", ""],
        ["x", "Player One", ""],
    ]
    pages = site(
        {
            "/draft/PRO_2020.html": table(
                "stats", ["Pk", "Player", "MP"], *rows, groups=["", "", "Per Game"]
            )
        }
    )
    assert_same_rows(
        league.draft_classes(pages).rows.select("pick", "player", "stat", "stat_text"),
        [
            (1, "Al Roundtree", "PER_GAME_MP", "9"),
            (None, "Player One", "PER_GAME_MP", None),
        ],
    )


def test_ratings_reject_unknown_teams_and_support_team_filter(spark, site):
    rows = [
        [1, "Club aaa"],
        ["Rk", "Team"],
        [2, "Club BBB"],
        [3, "Strangers"],
        ["", "Club AAA"],
    ]
    pages = site(
        {"/leagues/PRO_2000_ratings.html": table("ratings", ["Rk", "Team"], *rows)}
    )
    extract = league.team_ratings(
        pages, make_df(spark, "team_names", team_names("AAA", "BBB")), teams="AAA"
    )
    assert_same_rows(extract.rows, [(1, 1, "RK", SITE, "1999-00", "AAA", "1")])
    assert_same_rows(
        extract.rejects.select("reason", "detail"), [("unknown_team", "4: Strangers")]
    )


def test_schedule_handles_special_case_seasons(site):
    def make_month_page(*dates):
        rows = ([text, "7:30p", "Away", 90, "Home", ""] for text in dates)
        return table(
            "schedule", ["Date", "Start (ET)", "Visitor", "PTS", "Home", "PTS"], *rows
        )

    pages = {
        "1953_games-march": make_month_page(
            "Sun, Mar 1, 1953",
            "Playoffs",
            "Sun, Mar 1, 1953",
            "Playoffs",
            "Mon, Mar 2, 1953",
        ),
        "2020_games-october-2020": make_month_page("Thu, Oct 1, 2020"),
        "2020_games-october": make_month_page("Tue, Oct 1, 2019"),
        "2020_games-august": make_month_page(
            "Playoffs", "soon", "Mon, Aug 17, 2020", "Sat, Aug 1, 2020"
        ),
        "2021_games-january": make_month_page("Fri, Jan 1, 2021", "Fri, Jan 1, 2021"),
        "2021_games-december": make_month_page("Tue, Dec 1, 2020"),
    }
    schedule = seasons.season_schedule(
        site({f"/leagues/PRO_{name}.html": html for name, html in pages.items()})
    )
    expected = {
        1953: [(False, date(1953, 3, 1)), (True, date(1953, 3, 2))],
        2020: [
            (False, date(2020, 8, 1)),
            (True, date(2020, 8, 17)),
            (True, date(2020, 10, 1)),
            (True, None),
        ],
        2021: [
            (False, date(2020, 12, 1)),
            (False, date(2021, 1, 1)),
            (False, date(2021, 1, 1)),
        ],
    }
    assert_same_rows(
        schedule.rows.select("season", "game_no", "playoffs", "game_date"),
        [
            (season, game_no, *game)
            for season, games in expected.items()
            for game_no, game in enumerate(games, 1)
        ],
    )


def test_absent_all_stars_are_added_to_their_squad_with_season_team(spark, site):
    def make_squad_section(name, player):
        rows = (
            [player, "AAA", 20],
            ["Reserves", "Tm", "MP"],
            ["", "", "Totals"],
            ["Team Totals", "", 240],
        )
        return f"<div class='section_heading'><h2>{name}</h2></div>" + table(
            name, ["Starters", "Tm", "MP"], *rows
        )

    absence_note = "<a>Zoe Quill</a> (Dawn), <a>Ivo Marić</a> (Dusk), <a>Al Bo</a> (Noon), <a>Al Bo</a> (Dawn), <a>No Side</a>"
    game_html = (
        make_squad_section("Line", "")
        + make_squad_section("Dawn", "Zoë Quill")
        + make_squad_section("Dusk", "Al Bo")
    )
    game_html += f"<ul class='page_index'><li><div>{absence_note}</ul>"
    career_html = table(
        "per_game",
        ["Season", "Tm"],
        ["2023-24", "CCC"],
        ["2024-25", "TOT"],
        ["2024-25", "BBB"],
        ["Career"],
    )
    pages = {
        "/allstar/PRO_2025.html": game_html,
        "/allstar/PRO_2024.html": game_html.replace("Reserves", "Bench"),
        "/allstar/PRO_2023.html": "",
        "/allstar/PRO_2026.html": game_html,
        "/players/m/mariciv01.html": f"<h1><span>Ivo Marić</span></h1>{career_html}",
    }
    extract = all_stars.box_scores(
        site(pages), make_df(spark, "name_catalog", [(1, "Ivo Maric")]), last_year=2025
    )
    assert_same_rows(
        extract.rows.drop("page_id", "season"),
        [
            ("Dawn", "Zoe Quill", "AAA", True, "MP", "20"),
            ("Dusk", "Al Bo", "AAA", True, "MP", "20"),
            ("Dusk", "Ivo Maric", "TOT", False, None, None),
            ("Dawn", "Al Bo", None, False, None, None),
        ],
    )
    assert_same_rows(
        get_reject_reasons(extract), [(2, "no_marker_row"), (3, "no_table")]
    )


def test_schedule_ignores_unknown_columns_and_rejects_pages_with_missing_columns(site):
    headers = ["Date", "Visitor/Neutral", "PTS", "Home/Neutral", "PTS"]
    months = {
        "march": table("schedule", ["Date", "Winner"], ["Sat, Mar 1, 2025", "A"]),
        "april": table(
            "schedule",
            ["LOG", *headers],
            ["2:10", "Tue, Apr 1, 2025", "A", 1, "B", 2],
            ["", "Playoffs"],
        ),
        "may": table("schedule", headers, ["Thu, May 1, 2025", "B", 3, "A", 4]),
    }
    extract = seasons.season_schedule(
        site({f"/leagues/PRO_2025_games-{m}.html": html for m, html in months.items()})
    )
    assert_same_rows(
        extract.rows.drop("site", "season"),
        [
            (1, False, date(2025, 4, 1), "A", 1, "B", 2),
            (2, True, date(2025, 5, 1), "B", 3, "A", 4),
        ],
    )
    assert_same_rows(get_reject_reasons(extract), [(1, "wrong_columns")])


def test_filtered_dataset_skips_excluded_pages_and_quarantines_rejects(site, area):
    pages = {
        f"/teams/{page}.html": "broken" for page in ("AAA/2024", "BBB/2025", "AAA/2023")
    }
    pages["/teams/AAA/2025.html"] = roster("Al Bo")
    valid_df = teams.rosters(
        Only(teams="AAA", seasons=[2024, 2025]).of(site(pages))
    ).quarantined(area, "rosters")
    assert_same_rows(valid_df.select("season", "player"), [(2025, "Al Bo")])
    assert_same_rows(
        area.read("rosters_rejects").select("page_id", "reason"), [(1, "no_table")]
    )
