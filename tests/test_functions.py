"""Boundary-case tests for the column expressions. All names and malformed values are synthetic."""

from __future__ import annotations

import unicodedata
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from courtmart.functions import clock, court, dates, names, players, text
from tests.brute_force import names as slow
from tests.support import make_df


@pytest.fixture
def check(spark):
    """Assert that an expression maps each input, or tuple of inputs, to its expected value."""

    def assert_expression(expression, cases: dict, types=("string",)):
        inputs = [case if isinstance(case, tuple) else (case,) for case in cases]
        df = make_df(
            spark, ", ".join(f"c{i} {dtype}" for i, dtype in enumerate(types)), inputs
        ).coalesce(1)
        result_col = expression(*map(F.col, df.columns))
        if isinstance(result_col, dict):
            result_col = F.struct(*result_col.values())
        assert (
            dict(zip(cases, (row[0] for row in df.select(result_col).collect())))
            == cases
        )

    return assert_expression


def test_only_null_and_nan_get_a_placeholder(check):
    check(
        text.or_placeholder,
        {None: "No Data", "NaN": "No Data", "nan": "nan", "": "", " NaN": " NaN"},
    )


def test_strip_to_number_ignores_non_numeric_characters(check):
    cases = {
        "14.4 ft": 14.4,
        "-10. ft": -10.0,
        "24ft": 24.0,
        "1e3 ft": 13.0,
        "1 2 ft": 12.0,
        ".5": 0.5,
    }
    check(
        text.strip_to_number,
        cases | dict.fromkeys([" ft", "- ft", "1.2. ft", "nan", "Infinity", "", None]),
    )
    check(lambda value: text.strip_to_number(value).cast("string"), {"-0.0 ft": "0.0"})


def test_parses_integer_and_decimal_cells(check):
    check(
        text.whole_number,
        {
            "7": 7,
            "00": 0,
            "3.0": None,
            "1,200": None,
            "99999999999": None,
            "Did Not Play": None,
        },
    )
    check(
        text.decimal_number,
        {".500": 0.5, "-3": -3.0, "NaN": None, "1d": None, "—": None},
    )


def test_game_clock_parses_exactly_and_seconds_round_half_up(check):
    valid_cases = {
        "11:39": Decimal("699.0"),
        "11:39.0": Decimal("699.0"),
        "0:04.5": Decimal("4.5"),
    }
    check(
        clock.game_clock,
        valid_cases
        | dict.fromkeys(
            ["1:60", "100:00", "1:5", "1:05.25", " 1:05", "1:05\n", "--", None]
        ),
    )
    check(
        lambda value: clock.clock_to_rounded_seconds(clock.game_clock(value)),
        {"0:04.5": 5, "0:04.4": 4, "0:59.5": 60, "": None},
    )


def test_parses_period_labels_and_numbers(check):
    check(
        clock.period_opened_by,
        {
            "2nd Q": "2",
            "4th Q": "4",
            "2nd OT": "2OT",
            "OT": "OOT",
            "1st Q": None,
            None: None,
        },
    )
    check(clock.period_number, {"1": 1, "4": 4, "2OT": 6, "OOT": None})


def test_cleans_roster_fields(check):
    weights = {
        "215 lb": Decimal(215),
        "237.125": Decimal("237.13"),
        "NaN": Decimal(-1),
        None: Decimal(-1),
    }
    check(
        players.clean_weight,
        weights | dict.fromkeys(["n/a", "", "2150", "999.995", "1.2.3"]),
    )
    check(players.clean_nationality, {"XA XA": "XA", "": "", "NaN": "ND", None: "ND"})
    check(
        players.clean_experience,
        {"R": 0, "07": 7}
        | dict.fromkeys(["3.0", "r", "7\n", "-2", "9" * 11, None], -1),
    )


def test_injury_note_starts_at_the_first_hyphen_after_the_parentheses(check):
    cases = {
        "Day-To-Day (Knee) - Back soon": ("Day-To-Day", "Knee", "Back soon"),
        "Out (Mid-back) - Re-checked (twice)": (
            "Out",
            "Mid-back",
            "Re-checked (twice)",
        ),
        "Out (Hip)": ("Out", "Hip", None),
        "Out - no detail": (None, None, None),
    }
    check(players.injury_fields, cases)


def test_date_parsing_is_time_zone_independent(check):
    expected_date = date(2024, 10, 22)
    invalid_timestamps = [
        "2025-02-30T00:00:00Z",
        "2024-10-22T24:00:00Z",
        "2024-10-22",
        "TBD",
        None,
    ]
    check(
        dates.feed_date,
        {"2024-10-22T00:00:00Z": expected_date} | dict.fromkeys(invalid_timestamps),
    )
    valid_cases = dict.fromkeys(
        ["October 22, 2024", "Tue, Oct 22, 2024", "2024-10-22"], expected_date
    )
    check(
        dates.page_date,
        valid_cases
        | dict.fromkeys(
            ["February 30, 2024", "22/10/2024", "0000-01-01", "2024", None]
        ),
    )


def test_season_and_week_boundaries(check):
    check(
        dates.season_of,
        {date(2018, 7, 31): 2018, date(2018, 8, 1): 2019, None: None},
        ["date"],
    )
    check(
        dates.week_start,
        {date(2019, 1, 6): date(2018, 12, 31), date(2019, 1, 7): date(2019, 1, 7)},
        ["date"],
    )
    check(dates.season_label, {2025: "2024-25", 2000: "1999-00", None: None}, ["int"])


def test_zone_boundaries(check):
    cases = {
        (24.9, 13.9, 22): "Left Corner 3",
        (25, 13.9, 22): "Right Corner 3",
        (3, 14, 22): "Left Middy",
        (24, 28, 23): "Center Middy",
        (24, 29, 23.75): "Center 3",
        (15, 18.9, 16): "In the Paint",
        (33, 18.9, 16): "In the Paint",
        (24, 19, 14): "Center Middy",
        (14.9, 10, 10): "Left Middy",
        (33.1, 10, 10): "Right Middy",
        (24, 60, 55): "Center 3",
        (24, 47.1, None): "Backcourt",
        (24, 47, None): "Center Middy",
        (None, 5, 22): "Right Corner 3",
        (None, None, None): "Center Middy",
    }
    check(court.court_zone, cases, ["double"] * 3)


def test_marker_positions_are_truncated_as_strings(check):
    pixel_cases = {
        f"top:{pixels}px;left:{pixels}px;": (
            f"{pixels / 500 * 50!r:.4} ft",
            f"{pixels / 472 * 47!r:.4} ft",
        )
        for pixels in (*range(-120, 1001), 0.005, 123456789)
    }
    edge_cases = {
        "top:100px;left:145px;": ("14.4 ft", "9.95 ft"),
        "left:100px;top:145px": ("14.4 ft", "9.95 ft"),
        "top: 100 px; left: 14.5px": ("1.45 ft", "9.95 ft"),
        **dict.fromkeys(
            ["top:px;left:5px;", "top:5px", "display:none", "", None], (None, None)
        ),
    }
    check(
        lambda style: court.marker_position(court.parse_style_offsets(style)),
        pixel_cases | edge_cases,
    )


def test_parses_shot_attributes_from_tooltips(check):
    all_nulls = (None,) * 6
    cases = {
        "1st quarter, 11:39.0 remaining<br>Ivo Marić made 3-pointer from 24 ft<br>tied": (
            1,
            "11:39.0",
            "Ivo Marić",
            "MAKE",
            3,
            "24 ft",
        ),
        "4th quarter, 0:01 remaining<br>Al made Up missed 2-pointer from  ft": (
            4,
            "0:01",
            "Al made Up",
            "MISS",
            2,
            " ft",
        ),
        "1st overtime, 1:00.0 remaining<br>Ivo Marić made 3-pointer from 24 ft": all_nulls,
        " 1st quarter, 1:00.0 remaining<br>Ivo Marić made 3-pointer from 24 ft": all_nulls,
        "": all_nulls,
    }
    check(lambda tooltip: court.shot_attributes(court.parse_tooltip(tooltip)), cases)


def test_accent_folding_matches_unicode_decomposition_for_every_decomposable_character(
    check,
):
    decomposable_chars = "".join(
        c
        for c in map(chr, range(0x80, 0x30000))
        if not unicodedata.is_normalized("NFD", c)
    )
    samples = [
        decomposable_chars[start : start + 200]
        for start in range(0, len(decomposable_chars), 200)
    ]
    samples += ["Đorđe Łoß", "Ǿle ıvo", "Maríc", "Пётр", "O'Neil Jr.", "", None]
    check(names.fold, {sample: slow.strip_accents(sample) for sample in samples})


def test_builds_player_page_paths_from_names(check):
    cases = {
        "Ivo Marić": "/players/m/mariciv01.html",
        " JAN  van Dael": "/players/v/vandaja01.html",
    }
    cases |= {"A Li": "/players/l/lia01.html", "Solo": None, " ": None, None: None}
    check(lambda name: names.first_page_path(names.tokenize_name(name)), cases)
