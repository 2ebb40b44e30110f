"""Parse game clocks, periods and scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtmart.functions.text import map_literal

QUARTERS = 4
QUARTER_SECONDS = 720
# Play-by-play rows that mark the start of a quarter.
_QUARTER_MARKERS = {"2nd Q": "2", "3rd Q": "3", "4th Q": "4"}


def game_clock(text: Column) -> Column:
    """Parse a clock such as `11:39` or `11:39.5` into exact seconds remaining; null for any other format."""
    minutes = F.substring_index(text, ":", 1).try_cast("int")
    seconds = F.substring_index(text, ":", -1).try_cast("decimal(3,1)")
    is_valid = text.rlike(r"\A[0-9]{1,2}:[0-5][0-9](?:\.[0-9])?\z")
    return F.when(is_valid, (minutes * 60 + seconds).cast("decimal(5,1)"))


def clock_to_rounded_seconds(clock: Column) -> Column:
    """Round the clock to the nearest second, using half-up rounding."""
    return F.round(clock).cast("int")


def period_opened_by(time_cell: Column) -> Column:
    """Return the period (`2`, `1OT`) that starts at a marker row; null for other rows."""
    overtime = F.when(
        time_cell.contains("OT"), F.concat(time_cell.substr(1, 1), F.lit("OT"))
    )
    return F.coalesce(map_literal(time_cell, _QUARTER_MARKERS), overtime)


def period_number(period: Column) -> Column:
    """Convert a period label to a number, with overtimes numbered after the last quarter."""
    return period.substr(1, 1).try_cast("int") + F.when(
        period.endswith("OT"), QUARTERS
    ).otherwise(0)


def is_score(text: Column) -> Column:
    return text.rlike(r"\A[0-9]+-[0-9]+\z")


def split_score(text: Column) -> tuple[Column, Column]:
    """Split a score such as `12-9` into its left and right integers."""
    return F.substring_index(text, "-", 1).try_cast("int"), F.substring_index(
        text, "-", -1
    ).try_cast("int")


def is_playing_time(text: Column) -> Column:
    """Return true for minutes played, with or without seconds, and false for a note such as `Did Not Play`."""
    return text.rlike(r"\A[0-9]+(?::[0-5][0-9])?\z")


def parse_seconds_played(text: Column) -> Column:
    """Parse playing time into seconds (`12:05` is 725, `240` is 14400); null on invalid input or int overflow."""
    minutes, seconds = (
        F.split_part(text, F.lit(":"), F.lit(part)).try_cast("int") for part in (1, 2)
    )
    return F.when(
        is_playing_time(text),
        minutes.cast("bigint") * 60 + F.coalesce(seconds, F.lit(0)),
    ).try_cast("int")
