"""Date helpers for feeds and pages. Unparseable dates become null, and no result depends on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEAR = "(?!0000)[0-9]{4}"
_ISO_DATE = _YEAR + "-[0-9]{2}-[0-9]{2}"
_FIRST_MONTH_OF_SEASON = 8


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """Build a date from numeric year, month and day strings."""
    return F.when(year != "0000", F.concat_ws("-", year, month, day).try_cast("date"))


def parse_iso_date(text: Column) -> Column:
    """Parse a date such as `2025-01-31`."""
    return F.when(text.rlike(rf"\A{_ISO_DATE}\z"), text.try_cast("date"))


def feed_date(text: Column) -> Column:
    """Parse the date part of `2025-01-31T00:00:00Z`. Parsing it as a timestamp would shift the date west of UTC."""
    is_valid = text.rlike(
        rf"\A{_ISO_DATE}T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z\z"
    )
    return F.when(is_valid, text.substr(1, 10).try_cast("date"))


def parse_weekday_date(text: Column) -> Column:
    """Read `Tue, Oct 22, 2024`."""
    pattern = (
        rf"\A(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun), ([A-Za-z]{{3}} [0-9]{{1,2}}, {_YEAR})\z"
    )
    return F.when(
        text.rlike(pattern),
        F.try_to_date(F.regexp_extract(text, pattern, 1), "MMM d, yyyy"),
    )


def parse_long_date(text: Column) -> Column:
    """Read `October 22, 2024`."""
    return F.when(
        text.rlike(rf"\A[A-Za-z]+ [0-9]{{1,2}}, {_YEAR}\z"),
        F.try_to_date(text, "MMMM d, yyyy"),
    )


def page_date(text: Column) -> Column:
    """Parse a date in any of the three formats that pages use."""
    return F.coalesce(
        parse_long_date(text), parse_weekday_date(text), parse_iso_date(text)
    )


def season_of(date: Column) -> Column:
    """Return the season of a date. A season starts in August and is identified by its end year."""
    return F.year(date) + (F.month(date) >= _FIRST_MONTH_OF_SEASON).cast("int")


def to_month_key(date: Column) -> Column:
    """Convert a date to a yyyymm integer key."""
    return F.year(date) * 100 + F.month(date)


def week_start(date: Column) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(date, F.weekday(date))


def season_label(season: Column) -> Column:
    """Format a season as a label, e.g. 2025 as `2024-25`."""
    return F.when(
        season.isNotNull(), F.format_string("%d-%02d", season - 1, season % 100)
    )
