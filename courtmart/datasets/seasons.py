"""Combine a season's monthly schedule pages into one ordered list of games."""

from __future__ import annotations

import datetime
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtmart.datasets.extracts import (
    ExtractResult,
    read_tables,
    build_rejects,
    get_missing_table_rejects,
)
from courtmart.functions import urls
from courtmart.functions.dates import parse_weekday_date
from courtmart.functions.text import whole_number
from courtmart.operators.sequences import THROUGH_CURRENT_ROW
from courtmart.pages import tables

_WINTER_MONTHS = ("november", "december", "january", "february", "march")


@dataclass(frozen=True)
class SeasonLayout:
    """Layout of one season's schedule pages.

    If `playoffs_from` is set, games are ordered by date and the playoffs start with the first game on that date;
    otherwise they start at a `Playoffs` row. `repeats_games` enables deduplication for pages that list games twice.
    """

    months: tuple[str, ...] = ("october", *_WINTER_MONTHS, "april", "may", "june")
    playoffs_from: datetime.date | None = None
    repeats_games: bool = False


# Seasons whose pages differ from the default layout.
SEASON_LAYOUT_OVERRIDES = {
    1953: SeasonLayout(repeats_games=True),
    2020: SeasonLayout(
        months=(
            "october-2019",
            *_WINTER_MONTHS,
            "july",
            "august",
            "september",
            "october-2020",
        ),
        playoffs_from=datetime.date(2020, 8, 17),
    ),
}

# Maps each game column to a regex for its standard header.
_HEADER_PATTERNS = {
    "date_text": "Date",
    "visitor": "Visitor.*",
    "visitor_pts": "PTS",
    "home": "Home.*",
    "home_pts": r"PTS\.1",
}
_EXTRA_HEADERS = "Unnamed|Notes|Start|Attend|Arena"


def season_schedule(
    fetches: DataFrame, unusual: Mapping[int, SeasonLayout] = SEASON_LAYOUT_OVERRIDES
) -> ExtractResult:
    """Return the games of each site and season, numbered from 1, with a `playoffs` flag.

    Missing months are skipped. Pages missing the schedule table or any of the five game columns are rejected.
    """

    def get_layout_setting(getter: Callable[[SeasonLayout], object]) -> Column:
        value = F.lit(getter(SeasonLayout()))
        for season, override in unusual.items():
            value = F.when(
                F.col("season") == season, F.lit(getter(override))
            ).otherwise(value)
        return value

    playoffs_from = get_layout_setting(lambda layout: layout.playoffs_from).cast("date")
    is_divider = F.col("date_text").eqNullSafe("Playoffs")
    is_playoff_start = F.when(playoffs_from.isNull(), is_divider).otherwise(
        F.col("game_date").eqNullSafe(playoffs_from)
    )

    # A season has at most a dozen current pages, which bounds the partition size of both windows.
    dedup_window = Window.partitionBy(
        "site", "season", "date_text", "home", "visitor"
    ).orderBy("month_no", "row_no")
    sort_date = F.when(playoffs_from.isNotNull(), F.col("game_date"))
    season_window = Window.partitionBy("site", "season").orderBy(
        sort_date.asc_nulls_last(), "month_no", "row_no"
    )
    schedule_rows, rejects = _read_schedule_rows(
        fetches, get_layout_setting(lambda layout: list(layout.months))
    )
    games = (
        schedule_rows.repartition("site", "season")
        .withColumn("copy_no", F.row_number().over(dedup_window))
        .filter(
            (F.col("copy_no") == 1)
            | ~get_layout_setting(lambda layout: layout.repeats_games)
        )
        .withColumns(
            {
                "game_no": F.count_if(~is_divider)
                .over(season_window.rowsBetween(*THROUGH_CURRENT_ROW))
                .cast("int"),
                "playoffs": F.max(is_playoff_start).over(
                    season_window.rowsBetween(*THROUGH_CURRENT_ROW)
                ),
            }
        )
        .filter(~is_divider)
        .select(
            "site",
            "season",
            "game_no",
            "playoffs",
            "game_date",
            "visitor",
            "visitor_pts",
            "home",
            "home_pts",
        )
    )
    return ExtractResult(games, rejects)


def _game_column_indices() -> Column:
    """Return the game column indices by excluding known extra columns, falling back to matching standard headers."""

    def find_indices(predicate: Callable[[Column], Column]) -> Column:
        return F.array_compact(
            F.transform(
                "headers", lambda header, index: F.when(predicate(header), index)
            )
        )

    def find_header_index(pattern: str) -> Column:
        return F.get(find_indices(lambda header: header.rlike(rf"\A{pattern}\z")), 0)

    remaining = find_indices(lambda header: ~header.rlike(_EXTRA_HEADERS))
    return F.when(F.size(remaining) == len(_HEADER_PATTERNS), remaining).otherwise(
        F.array(*map(find_header_index, _HEADER_PATTERNS.values()))
    )


def _read_schedule_rows(fetches: DataFrame, months: Column) -> ExtractResult:
    """Read typed body rows, with `month_no` and `row_no`, from the pages for each season's `months`."""
    url = F.col("url")
    pages = (
        read_tables(fetches, urls.MONTH, "schedule", first=1)
        .withColumns({"site": urls.extract_site(url), "season": urls.MONTH.year(url)})
        .withColumn("month_no", F.array_position(months, urls.MONTH.part(url, "month")))
        .filter("month_no > 0")
    )
    page_tables = tables.explode_tables(pages).withColumn(
        "kept", _game_column_indices()
    )
    has_all_columns = F.forall("kept", F.isnotnull)
    cells = (
        F.get("cells", F.get("kept", index)).alias(name)
        for index, name in enumerate(_HEADER_PATTERNS)
    )
    rows = tables.explode_body_rows(page_tables.filter(has_all_columns)).select(
        "site", "season", "month_no", "row_no", *cells
    )
    typed_columns = {
        "game_date": parse_weekday_date(F.col("date_text")),
        "visitor_pts": whole_number(F.col("visitor_pts")),
        "home_pts": whole_number(F.col("home_pts")),
    }
    schema_rejects = build_rejects(
        page_tables.filter(~has_all_columns),
        "wrong_columns",
        F.array_join("headers", " | "),
    )
    return ExtractResult(
        rows.withColumns(typed_columns),
        get_missing_table_rejects(pages).union(schema_rejects),
    )
