"""Datasets from team pages: rosters, team and opponent statistics, and per-player statistics."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtmart.datasets import stats
from courtmart.datasets.extracts import (
    ExtractResult,
    read_tables,
    build_rejects,
    get_missing_table_rejects,
)
from courtmart.functions import urls
from courtmart.functions.arrays import find_first
from courtmart.functions.dates import page_date
from courtmart.matching.rosters import (
    ROSTER_TABLE,
    to_roster_spelling,
    build_spelling_map,
    extract_roster_names,
)
from courtmart.pages import tables

_ROSTER_COLUMNS = (
    "jersey",
    "player",
    "pos",
    "height",
    "weight",
    "birth_date",
    "nationality",
    "experience",
    "college",
)
# Row label for each format.
_TEAM_LABELS = {
    "TOTALS": "Team",
    "PER_GAME": "Team/G",
    "RANK": "Lg Rank",
    "YEAR/YEAR": "Year/Year",
}
_OPPONENT_LABELS = {
    "TOTALS": "Opponent",
    "PER_GAME": "Opponent/G",
    "RANK": "Lg Rank",
    "YEAR/YEAR": "Year/Year",
}
_MISC_LABELS = {"TOTALS": "Team", "RANK": "Lg Rank"}


def parse_team_pages(
    fetches: DataFrame, formats: Collection[str] = (), playoffs: bool | None = None
) -> DataFrame:
    """Parse team pages once so the result can be passed as `fetches` to several datasets in this module."""
    id_pattern = f"{ROSTER_TABLE}|team_and_opponent|team_misc|{stats.table_id_pattern(formats, playoffs)}"
    return read_tables(fetches, urls.TEAM, id_pattern)


def _read_team_pages(
    fetches: DataFrame, id_pattern: str, first: int | None = 1
) -> DataFrame:
    url = F.col("url")
    pages = read_tables(fetches, urls.TEAM, id_pattern, first)
    return pages.withColumns(
        {"team": urls.TEAM.part(url, "team"), "season": urls.TEAM.year(url)}
    )


def rosters(fetches: DataFrame) -> ExtractResult:
    """Return one row per named player, team and season. Numbers stay strings, so jersey `00` does not become 0."""
    pages = _read_team_pages(fetches, ROSTER_TABLE)
    page_tables = tables.explode_tables(
        pages.withColumn("roster", extract_roster_names())
    )
    has_expected_columns = F.size("headers") == len(_ROSTER_COLUMNS)
    player = F.col("player")
    rows = (
        tables.explode_body_rows(page_tables.filter(has_expected_columns))
        .withColumns(
            {name: F.get("cells", index) for index, name in enumerate(_ROSTER_COLUMNS)}
        )
        .filter(player.isNotNull())
        .withColumns(
            {
                "player": to_roster_spelling(player, F.col("roster")),
                "birth_date": page_date(F.col("birth_date")),
                "nationality": F.coalesce(F.upper("nationality"), F.lit("")),
            }
        )
        .select("page_id", "row_no", "team", "season", *_ROSTER_COLUMNS)
    )
    return ExtractResult(
        rows,
        get_missing_table_rejects(pages).union(
            build_rejects(page_tables.filter(~has_expected_columns), "wrong_columns")
        ),
    )


def _extract_labelled_rows(
    page_tables: DataFrame,
    labels: Mapping[str, str],
    formats: Collection[str],
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """For each format, extract stats from the first entry in `rows` whose first cell matches the format's label."""

    def find_format_row(data_format: str) -> Column:
        cells = find_first("rows", lambda row: F.get(row, 0) == labels[data_format])
        return F.struct(F.lit(data_format).alias("data_format"), cells.alias("cells"))

    rows = (
        page_tables.withColumn("stats", stats.names(skip_positions=[0], rename=rename))
        .select(
            "*",
            F.inline(
                F.array(*map(find_format_row, stats.resolve_options(formats, labels)))
            ),
        )
        .filter("cells IS NOT NULL")
    )
    return stats.unpivot_stats(rows, "page_id", "data_format", "stat", "team", "season")


def _extract_block_stats(
    fetches: DataFrame,
    block: Column,
    labels: Mapping[str, str],
    formats: Collection[str],
) -> ExtractResult:
    """Extract stats from the table's team or opponent block. The `Opponent` row, at `divider`, starts the latter."""
    pages = _read_team_pages(fetches, "team_and_opponent")
    divider = tables.first_row_no(lambda cells: F.get(cells, 0) == "Opponent")
    page_tables = tables.explode_tables(pages).withColumn("divider", divider)
    return ExtractResult(
        _extract_labelled_rows(
            page_tables.filter("divider IS NOT NULL").withColumn("rows", block),
            labels,
            formats,
        ),
        get_missing_table_rejects(pages).union(
            build_rejects(page_tables.filter("divider IS NULL"), "no_opponent_row")
        ),
    )


def team_stats(fetches: DataFrame, formats: Collection[str] = ()) -> ExtractResult:
    """Return each team's own stats. `formats` defaults to TOTALS, PER_GAME, RANK and YEAR/YEAR."""
    return _extract_block_stats(
        fetches, F.slice("rows", 1, F.col("divider") - 1), _TEAM_LABELS, formats
    )


def opponent_stats(fetches: DataFrame, formats: Collection[str] = ()) -> ExtractResult:
    """Return each team's opponent stats, in the same formats as `team_stats`."""
    return _extract_block_stats(
        fetches, F.slice("rows", "divider", F.size("rows")), _OPPONENT_LABELS, formats
    )


def team_misc(fetches: DataFrame, formats: Collection[str] = ()) -> ExtractResult:
    """Return each team's miscellaneous stats (pace, arena, attendance, etc.). `formats` defaults to TOTALS and RANK."""
    pages = _read_team_pages(fetches, "team_misc")
    rename = {"Arena": "ARENA", "Attendance": "ATTENDANCE"}
    return ExtractResult(
        _extract_labelled_rows(
            tables.explode_tables(pages), _MISC_LABELS, formats, rename
        ),
        get_missing_table_rejects(pages),
    )


def roster_stats(
    fetches: DataFrame, formats: Collection[str] = (), playoffs: bool | None = None
) -> ExtractResult:
    """Return each team's per-player stats, using roster name spellings. Defaults to all formats and season types."""
    id_pattern = f"{ROSTER_TABLE}|{stats.table_id_pattern(formats, playoffs)}"
    pages = (
        _read_team_pages(fetches, id_pattern, first=None)
        .withColumn("roster", extract_roster_names())
        .withColumn(
            "tables",
            F.filter("tables", lambda table: table["table_id"] != ROSTER_TABLE),
        )
    )
    player_names = F.flatten(
        F.transform("tables", lambda table: tables.column_values(table, "Player"))
    )
    page_tables = tables.explode_tables(
        pages.withColumn("spellings", build_spelling_map(player_names, F.col("roster")))
    ).withColumns(
        {
            "data_format": stats.table_format(),
            "playoffs": stats.is_playoff_table(),
            "stats": stats.names(
                skip=["Rk", "Player"], rename={"Age": "AGE", "Tm": "TEAM", "Pos": "POS"}
            ),
        }
    )
    rows = tables.explode_body_rows(page_tables).withColumn(
        "player", F.try_element_at("spellings", tables.cell("Player"))
    )
    return ExtractResult(
        stats.unpivot_stats(
            rows,
            "page_id",
            "data_format",
            "playoffs",
            "row_no",
            "stat",
            "team",
            "season",
            "player",
        ),
        get_missing_table_rejects(pages),
    )
