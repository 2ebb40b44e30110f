"""Query entry points that build the page datasets from a directory of landed tables.

Rejected input is written to `<query>_rejects` in `area`, which defaults to a new area in the checkpoint directory.
`only` filters a dataset by team, season or date before any page is parsed.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from courtmart.datasets import (
    all_stars,
    league,
    plays,
    profiles,
    raw,
    requests,
    seasons,
    stats,
    teams,
)
from courtmart.datasets.extracts import ExtractResult
from courtmart.datasets.refresh import refresh_datasets
from courtmart.datasets.schedules import get_scheduled_games
from courtmart.functions import urls
from courtmart.pages.fetches import Only
from courtmart.sources.landed import Landed
from courtmart.storage.tables import Area

LAST_FINISHED_YEAR = 2025


def _read_fetches(spark: SparkSession, data_dir: str, only: Only = Only()) -> DataFrame:
    return only.of(Landed(spark, data_dir).read("site_pages"))


def _extract_for_player_names(
    landed: Landed, builder: requests.DatasetBuilder, url_suffixes: list[str]
) -> ExtractResult:
    name_requests, catalog, aliases = map(
        landed.read, ("name_requests", "name_catalog", "player_aliases")
    )
    return requests.extract_for_players(
        builder,
        name_requests.distinct(),
        catalog,
        landed.read("site_pages"),
        url_suffixes,
        aliases,
    )


def page_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current page for each URL, with the kind, team, year, player and date parsed from its path."""
    return raw.page_keys(_read_fetches(spark, data_dir))


def html_table_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of every HTML table, each normalized to its table's width."""
    return raw.table_rows(_read_fetches(spark, data_dir))


def html_element_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links, headings and tooltip markers of every page."""
    return raw.links_headings_and_markers(_read_fetches(spark, data_dir))


def rosters(
    spark: SparkSession, data_dir: str, area: Area | None = None, only: Only = Only()
) -> DataFrame:
    """Return the roster for every team and season."""
    return teams.rosters(_read_fetches(spark, data_dir, only)).quarantined(
        area, "rosters"
    )


def team_stats(
    spark: SparkSession, data_dir: str, area: Area | None = None, only: Only = Only()
) -> DataFrame:
    """Return each team's totals, per-game stats, league ranks and year-over-year changes."""
    return teams.team_stats(_read_fetches(spark, data_dir, only)).quarantined(
        area, "team_stats"
    )


def opponent_stats(
    spark: SparkSession, data_dir: str, area: Area | None = None, only: Only = Only()
) -> DataFrame:
    """Return the stats that opponents recorded against each team."""
    return teams.opponent_stats(_read_fetches(spark, data_dir, only)).quarantined(
        area, "opponent_stats"
    )


def team_misc(
    spark: SparkSession, data_dir: str, area: Area | None = None, only: Only = Only()
) -> DataFrame:
    """Return miscellaneous team stats, such as pace, arena and attendance, with their league ranks."""
    return teams.team_misc(_read_fetches(spark, data_dir, only)).quarantined(
        area, "team_misc"
    )


def roster_stats(
    spark: SparkSession, data_dir: str, area: Area | None = None, only: Only = Only()
) -> DataFrame:
    """Return per-player season stats for every team."""
    return teams.roster_stats(_read_fetches(spark, data_dir, only)).quarantined(
        area, "roster_stats"
    )


def play_by_play(
    spark: SparkSession, data_dir: str, area: Area | None = None, only: Only = Only()
) -> DataFrame:
    """Return the plays of every game."""
    return plays.play_by_play(_read_fetches(spark, data_dir, only)).quarantined(
        area, "play_by_play"
    )


def team_ratings(
    spark: SparkSession, data_dir: str, area: Area | None = None, only: Only = Only()
) -> DataFrame:
    """Return each league's season ratings, with team codes."""
    team_names = Landed(spark, data_dir).read("team_names")
    ratings = league.team_ratings(
        _read_fetches(spark, data_dir, only), team_names, only.teams
    )
    return ratings.quarantined(area, "team_ratings")


def draft_classes(
    spark: SparkSession, data_dir: str, area: Area | None = None, only: Only = Only()
) -> DataFrame:
    """Return the picks of every draft with their career stats."""
    return league.draft_classes(_read_fetches(spark, data_dir, only)).quarantined(
        area, "draft_classes"
    )


def injury_report(
    spark: SparkSession, data_dir: str, area: Area | None = None, only: Only = Only()
) -> DataFrame:
    """Return each league's latest injury list."""
    team_names = Landed(spark, data_dir).read("team_names")
    return league.injury_report(
        _read_fetches(spark, data_dir, only), team_names
    ).quarantined(area, "injury_report")


def standings(
    spark: SparkSession, data_dir: str, area: Area | None = None, only: Only = Only()
) -> DataFrame:
    """Return both conferences' standings for every league and date."""
    return league.standings(_read_fetches(spark, data_dir, only)).quarantined(
        area, "standings"
    )


def season_schedule(
    spark: SparkSession, data_dir: str, area: Area | None = None, only: Only = Only()
) -> DataFrame:
    """Return each season's games in order, split into regular season and playoffs."""
    return seasons.season_schedule(_read_fetches(spark, data_dir, only)).quarantined(
        area, "season_schedule"
    )


def all_star_box_scores(
    spark: SparkSession,
    data_dir: str,
    last_year: int = LAST_FINISHED_YEAR,
    area: Area | None = None,
    only: Only = Only(),
) -> DataFrame:
    """Return the box scores of every all-star game, including selected players who did not play."""
    catalog = Landed(spark, data_dir).read("name_catalog")
    extract = all_stars.box_scores(
        _read_fetches(spark, data_dir, only), catalog, last_year
    )
    return extract.quarantined(area, "all_star_box_scores")


def all_star_absentees(
    spark: SparkSession, data_dir: str, last_year: int = LAST_FINISHED_YEAR
) -> DataFrame:
    """Return the selected all-stars who did not play, with their teams."""
    return all_stars.get_absent_players(
        _read_fetches(spark, data_dir),
        Landed(spark, data_dir).read("name_catalog"),
        last_year,
    )


def team_season_summary(
    spark: SparkSession, data_dir: str, area: Area | None = None, only: Only = Only()
) -> DataFrame:
    """Return one typed row per team and season: win-loss record, scoring, ratings, roster size and top scorer."""
    team_names = Landed(spark, data_dir).read("team_names")
    summary = profiles.team_season_summary(
        _read_fetches(spark, data_dir), team_names, only.teams, only.seasons
    )
    return summary.quarantined(area, "team_season_summary")


def datasets_run(
    spark: SparkSession,
    data_dir: str,
    last_year: int = LAST_FINISHED_YEAR,
    area: Area | None = None,
) -> DataFrame:
    """Write all seventeen page datasets and their rejects, and return row and source counts per dataset."""
    return refresh_datasets(
        area or Area.empty(spark), Landed(spark, data_dir), last_year
    )


def column_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct header layouts of each kind of table, with their frequencies."""
    return raw.column_layouts(_read_fetches(spark, data_dir))


def fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fetch and failure counts per site and page kind."""
    return raw.fetch_health(_read_fetches(spark, data_dir))
