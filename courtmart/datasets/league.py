"""Datasets from league-wide pages: ratings, drafts, injury lists and standings."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtmart.datasets import stats
from courtmart.datasets.extracts import (
    ExtractResult,
    read_tables,
    build_rejects,
    get_missing_table_rejects,
)
from courtmart.functions import urls
from courtmart.functions.arrays import ensure_list
from courtmart.functions.dates import page_date, season_label
from courtmart.functions.players import injury_fields
from courtmart.functions.text import decimal_number, map_literal, whole_number
from courtmart.matching.teams import with_full_name_code
from courtmart.pages import tables
from courtmart.pages.tables import cell

_CONFERENCES = {"standings_e": "EASTERN_CONF", "standings_w": "WESTERN_CONF"}


def _resolve_team_codes(
    pages: DataFrame, rows: DataFrame, team_names: DataFrame
) -> ExtractResult:
    """Resolve the `Team` cell to a `team` code and reject rows with an unknown team name."""
    rows = with_full_name_code(rows, team_names, cell("Team"), "team")
    unknown_team_rejects = build_rejects(
        rows.filter("team IS NULL"),
        "unknown_team",
        F.concat_ws(": ", "row_no", cell("Team")),
    )
    return ExtractResult(
        rows.filter("team IS NOT NULL"),
        get_missing_table_rejects(pages).union(unknown_team_rejects),
    )


def team_ratings(
    fetches: DataFrame, team_names: DataFrame, teams: str | Collection[str] = ()
) -> ExtractResult:
    """Extract each league's season ratings, optionally filtered to the codes in `teams`. Incomplete rows are dropped."""
    url = F.col("url")
    pages = read_tables(fetches, urls.RATINGS, "ratings", first=1)
    rating_tables = tables.explode_tables(pages).withColumns(
        {
            "site": urls.extract_site(url),
            "season_label": season_label(urls.RATINGS.year(url)),
            "stats": F.transform(stats.names(skip=["Team"]), F.upper),
        }
    )
    complete_rows = tables.explode_body_rows(rating_tables).filter(
        F.forall("cells", F.isnotnull) & ~cell("Rk").eqNullSafe("Rk")
    )
    ratings, rejects = _resolve_team_codes(pages, complete_rows, team_names)
    if teams:
        ratings = ratings.filter(F.col("team").isin(ensure_list(teams)))
    return ExtractResult(
        stats.unpivot_stats(
            ratings, "page_id", "row_no", "stat", "site", "season_label", "team"
        ),
        rejects,
    )


def draft_classes(fetches: DataFrame) -> ExtractResult:
    """Extract draft picks and their career stats, using flattened stat names such as `PER_GAME_MP`."""
    pages = read_tables(fetches, urls.DRAFT, first=1)
    stat_names = F.transform(
        stats.grouped_stat_names(),
        lambda stat: F.concat(stat["group"], F.lit("_"), stat["label"]),
    )
    draft_tables = tables.explode_tables(pages).withColumns(
        {"draft_year": urls.DRAFT.year(F.col("url")), "stats": stat_names}
    )
    # Drop header rows repeated in the body. Match the whole cell, since a surname may contain the same words.
    picks = tables.explode_body_rows(draft_tables).filter(
        ~cell("Player").rlike(r"\A(?:Player|Round [0-9]+)\z")
    )
    pick_columns = {
        "pick": whole_number(cell("Pk")),
        "team": cell("Tm"),
        "player": cell("Player"),
        "college": cell("College"),
        "years_played": whole_number(cell("Yrs")),
    }
    rows = stats.unpivot_stats(
        picks.withColumns(pick_columns),
        "page_id",
        "row_no",
        "stat",
        "draft_year",
        *pick_columns,
    )
    return ExtractResult(rows, get_missing_table_rejects(pages))


def extract_injury_listings(pages: DataFrame, team_names: DataFrame) -> ExtractResult:
    """Extract entries from parsed injury pages: `row_no`, `player`, `team`, `update_date`, `status`, `injury`, `note`."""
    entries = tables.explode_body_rows(tables.explode_tables(pages)).filter(
        ~cell("Player").eqNullSafe("Player")
    )
    entries, rejects = _resolve_team_codes(pages, entries, team_names)
    fields = {
        "player": cell("Player"),
        "update_date": page_date(cell("Update")),
        **injury_fields(cell("Description")),
    }
    return ExtractResult(entries.withColumns(fields), rejects)


def injury_report(fetches: DataFrame, team_names: DataFrame) -> ExtractResult:
    """Extract each league's latest injury list."""
    rows, rejects = extract_injury_listings(
        read_tables(fetches, urls.INJURIES, first=1), team_names
    )
    columns = (
        "page_id",
        "row_no",
        "player",
        "team",
        "update_date",
        "status",
        "injury",
        "note",
    )
    return ExtractResult(rows.select(*columns), rejects)


def standings(fetches: DataFrame) -> ExtractResult:
    """Extract conference standings for every league and date. Pages missing either conference are rejected."""
    url = F.col("url")
    has_both_conferences = F.size("tables") == len(_CONFERENCES)
    pages = read_tables(fetches, urls.STANDINGS, "|".join(_CONFERENCES))
    valid_pages = pages.filter(has_both_conferences).withColumns(
        {"site": urls.extract_site(url), "standings_date": urls.STANDINGS.date(url)}
    )
    rows = tables.explode_body_rows(tables.explode_tables(valid_pages)).select(
        "page_id",
        map_literal(F.col("table_id"), _CONFERENCES).alias("conference"),
        "row_no",
        "site",
        "standings_date",
        F.get("cells", 0).alias("team_name"),
        whole_number(cell("W")).alias("wins"),
        whole_number(cell("L")).alias("losses"),
        decimal_number(cell("W/L%")).alias("win_pct"),
        cell("GB").alias("games_behind"),
        whole_number(cell("PW")).alias("expected_wins"),
        whole_number(cell("PL")).alias("expected_losses"),
        decimal_number(cell("PS/G")).alias("points_for"),
        decimal_number(cell("PA/G")).alias("points_against"),
    )
    return ExtractResult(
        rows,
        get_missing_table_rejects(pages).union(
            build_rejects(pages.filter(F.size("tables") == 1), "one_conference")
        ),
    )
