"""Parse play-by-play pages. Each has one table, where rows with a score are plays and other rows mark period starts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtmart.datasets.extracts import ExtractResult, get_missing_table_rejects
from courtmart.functions import clock, urls
from courtmart.pages import tables
from courtmart.pages.fetches import get_current_pages, parse
from courtmart.pages.markup import TableParser
from courtmart.scratch import checkpoint_eagerly

PLAY_COLUMNS = (
    "time_remaining",
    "home_action",
    "away_action",
    "home_score",
    "away_score",
)


def parse_plays(pages: DataFrame) -> DataFrame:
    """Replace `html` with a `tables` column containing the play-by-play table, if the page has one."""
    return parse(pages, tables=TableParser("pbp", first=1))


def extract_plays(pages: DataFrame, home_on_left: bool = True) -> DataFrame:
    """Return the table rows that contain a score, with `row_no`, `period`, `period_no` and the `PLAY_COLUMNS`."""
    period_markers = tables.marker_rows(
        lambda cells: clock.period_opened_by(tables.cell("Time", cells))
    )
    rows = tables.explode_body_rows(
        tables.explode_tables(pages).withColumn("periods", period_markers)
    )
    left, right = ("home", "away") if home_on_left else ("away", "home")
    left_score, right_score = clock.split_score(tables.cell("Score"))
    return (
        rows.filter(clock.is_score(tables.cell("Score")))
        .withColumn("period", F.coalesce(tables.forward_fill("periods"), F.lit("1")))
        .withColumns(
            {
                "period_no": clock.period_number(F.col("period")),
                "time_remaining": tables.cell("Time"),
                f"{left}_action": F.get("cells", 1),
                f"{right}_action": F.get("cells", 5),
                f"{left}_score": left_score,
                f"{right}_score": right_score,
            }
        )
    )


def play_by_play(fetches: DataFrame, home_on_left: bool = True) -> ExtractResult:
    """Extract the plays of every game, forward-filling the period from the period-start rows."""
    pages = checkpoint_eagerly(parse_plays(get_current_pages(fetches, urls.PLAYS)))
    plays = extract_plays(pages, home_on_left).select(
        "page_id", "row_no", "period", "period_no", *PLAY_COLUMNS
    )
    return ExtractResult(plays, get_missing_table_rejects(pages))
