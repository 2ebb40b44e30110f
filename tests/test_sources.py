"""Tests for feed parsing, the team file, page selection and raw file readers. Malformed inputs are synthetic."""

from __future__ import annotations

import json
import os
from datetime import datetime
from urllib.parse import quote

from courtmart.datasets.raw import page_keys
from courtmart.datasets.schedules import get_latest_schedule
from courtmart.sources import files, team_file
from courtmart.sources.feeds import parse_feeds, get_rejected_listings
from tests.builders import DAY, SITE, timestamp_at, feed, schedule_entry, team_names
from tests.support import assert_same_rows, make_df


def test_distinguishes_missing_null_and_empty_feed_fields(spark):
    games = [
        schedule_entry("aaa", "bbb"),
        schedule_entry("aaa", "Bbb", gameLabel="", arenaName=None),
        schedule_entry("aaa", None, gameLabel=None, arenaName="Dome"),
        schedule_entry("aaa", "bbb", gameLabel="preseason", arenaName="null"),
        schedule_entry("aaa", "bbb", gameLabel="Preseason"),
    ]
    parsed_df = parse_feeds(
        make_df(spark, "schedule_feeds", [(1, SITE, timestamp_at(0), feed(*games))])
    )
    schedule_df = get_latest_schedule(
        parsed_df, make_df(spark, "team_names", team_names("AAA", "BBB"))
    )
    assert_same_rows(
        schedule_df.select("game_date", "away_team", "arena", "game_type"),
        [
            (DAY, "BBB", "", "Regular Season"),
            (DAY, None, None, "Regular Season"),
            (DAY, None, "Dome", None),
            (DAY, "BBB", "null", "preseason"),
        ],
    )


def test_invalid_feeds_are_rejected_without_superseding_valid_feed(spark):
    valid_feed = feed(
        schedule_entry("aaa", "bbb"), schedule_entry("aaa", "bbb", day="2025-02-30")
    )
    invalid_json = [
        None,
        "",
        "<html>",
        valid_feed[:-2],
        valid_feed + " junk",
        valid_feed + valid_feed,
        valid_feed.replace('"', "'"),
    ]
    no_game_feeds = [
        "{}",
        "[1]",
        feed(),
        feed(schedule_entry("aaa", "bbb", gameLabel="All-Star Semifinal")),
    ]
    feed_rows = [
        (feed_id, SITE, timestamp_at(feed_id), payload)
        for feed_id, payload in enumerate([valid_feed, *invalid_json, *no_game_feeds])
    ]
    parsed_df = parse_feeds(make_df(spark, "schedule_feeds", feed_rows))
    assert_same_rows(
        get_latest_schedule(parsed_df, make_df(spark, "team_names", [])).select(
            "feed_id"
        ),
        [(0,)],
    )
    expected_reasons = (
        ["bad_date"]
        + ["not_json"] * len(invalid_json)
        + ["no_games"] * len(no_game_feeds)
    )
    assert_same_rows(
        get_rejected_listings(parsed_df).select("feed_id", "reason"),
        enumerate(expected_reasons),
    )


def test_team_lines_require_exactly_four_fields_with_valid_quoting(spark):
    expected_by_line = {
        "Gulls;HBG;East;Coast": ("Gulls", "HBG", "East", "Coast"),
        '"A; ""B""";;""; x ': ('A; "B"', None, "", " x "),
        ";;;": (None, None, None, None),
        '5" Club;'
        + '"'
        + 'x""' * 20_000
        + '";a\\;#': ('5" Club', 'x"' * 20_000, "a\\", "#"),
    }
    malformed_lines = [None, "", "a;b;c", "a;b;c;d;", 'a;b;c;"d', '"a;b;c;d', "a,b,c,d"]
    lines_df = make_df(
        spark, "team_lines", enumerate([*expected_by_line, *malformed_lines])
    )
    assert_same_rows(
        team_file.parse_team_records(lines_df),
        [
            (line_no, *fields)
            for line_no, fields in enumerate(expected_by_line.values())
        ],
    )
    assert_same_rows(
        team_file.find_malformed_lines(lines_df).select("line_text"),
        [(line,) for line in malformed_lines],
    )


def test_current_page_is_the_latest_successful_fetch(spark):
    url = f"https://{SITE}/teams/AAA/2025.html"
    successful_fetches = [
        (1, url, timestamp_at(1), 200, "a"),
        (2, url, timestamp_at(1), 200, ""),
        (3, url, timestamp_at(0), 200, "older"),
    ]
    failed_fetches = [
        (4, url, timestamp_at(2), 500, "x"),
        (5, url, timestamp_at(2), None, "x"),
        (6, url, timestamp_at(2), 200, None),
        (7, "gone", timestamp_at(2), 404, ""),
    ]
    assert_same_rows(
        page_keys(make_df(spark, "site_pages", successful_fetches + failed_fetches)),
        [(2, url, SITE, "team", "AAA", 2025, None, None)],
    )


def test_page_classification_requires_full_path_match(spark):
    expected = {
        "https://s/boxscores/202501040AAA.html": ("s", "box", "AAA", None, None, DAY),
        "https://s/boxscores/pbp/202502300AAA.html": (
            "s",
            "plays",
            "AAA",
            None,
            None,
            None,
        ),
        "https://s/boxscores/?month=01&year=2025&day=4": (
            "s",
            "day_index",
            None,
            None,
            None,
            DAY,
        ),
        "https://s/players/m/mariciv01/splits/2020": (
            "s",
            "splits",
            None,
            2020,
            "mariciv01",
            None,
        ),
        "https://s/teams/aaa/2025.html": ("s", "other", None, None, None, None),
        "https://s/x/teams/AAA/2025.html": ("s", "other", None, None, None, None),
        "https://s/teams/AAA/2025.html\n": ("s", "other", None, None, None, None),
        "http://s/teams/AAA/2025.html": (None, "other", None, None, None, None),
        "https://s": (None, "other", None, None, None, None),
    }
    keys_df = page_keys(
        make_df(
            spark,
            "site_pages",
            [
                (page_id, url, timestamp_at(0), 200, "")
                for page_id, url in enumerate(expected)
            ],
        )
    )
    assert_same_rows(
        keys_df.drop("page_id"), [(url, *fields) for url, fields in expected.items()]
    )


def test_reads_raw_files_as_landing_tables(spark, tmp_path):
    url = f"https://{SITE}/boxscores/?month=1&year=2025&day=4+é"
    feed_json = '{\n "leagueSchedule": {}\n}'
    file_contents = {
        "teams.csv": "\ufeffa;b;c;d\r\n\ne;f;g;h\n",
        f"feeds/{SITE}/monday.json": feed_json,
        f"pages/crawl 1/{quote(url, safe='')}": "<p>\n",
    }
    for name, content in file_contents.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content.encode())
        os.utime(tmp_path / name, (86_400, 86_400))
    modified_at = datetime(1970, 1, 2)
    tables = {
        "team_lines": files.team_lines(spark, str(tmp_path / "teams.csv")),
        "schedule_feeds": files.schedule_feeds(spark, str(tmp_path / "feeds")),
        "site_pages": files.site_pages(spark, str(tmp_path / "pages")),
    }
    assert all(
        df.dtypes == make_df(spark, name, []).dtypes for name, df in tables.items()
    )
    assert_same_rows(tables["team_lines"], [(1, "a;b;c;d"), (2, ""), (3, "e;f;g;h")])
    assert_same_rows(
        tables["schedule_feeds"].drop("feed_id"), [(SITE, modified_at, feed_json)]
    )
    assert_same_rows(
        tables["site_pages"].drop("page_id"), [(url, modified_at, 200, "<p>\n")]
    )


def test_malformed_feed_elements_are_rejected_individually(spark):
    game_dates = [
        7,
        {"games": ["junk", schedule_entry("aaa", "bbb"), None]},
        {"games": "none"},
        {"games": [schedule_entry("bbb", "aaa")]},
    ]
    payloads = [
        feed(schedule_entry("aaa", "aaa")),
        json.dumps({"leagueSchedule": {"gameDates": game_dates}}),
    ]
    parsed_df = parse_feeds(
        make_df(
            spark,
            "schedule_feeds",
            [
                (feed_id, SITE, timestamp_at(feed_id), payload)
                for feed_id, payload in enumerate(payloads)
            ],
        )
    )
    schedule_df = get_latest_schedule(
        parsed_df, make_df(spark, "team_names", team_names("AAA", "BBB"))
    )
    assert_same_rows(
        schedule_df.select("feed_id", "home_team"), [(1, "AAA"), (1, "BBB")]
    )
    rejected_df = get_rejected_listings(parsed_df).select("listing_no", "reason")
    assert_same_rows(
        rejected_df, [(listing_no, "not_a_game") for listing_no in (1, 2, 4, 5)]
    )
