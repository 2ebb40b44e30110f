"""Report entry points that query a landing zone directory directly, using the output of earlier staging runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtmart.plans.star import (
    StarSchema,
    with_zone_and_season,
    derive_star,
    deduplicate_shots,
)
from courtmart.plans.transform import read_archived_shots, read_archived_staging, clean
from courtmart.reports import estimates, games, history, shooting, star
from courtmart.sources.landed import Landed


def _build_star(spark: SparkSession, data_dir: str) -> StarSchema:
    return derive_star(clean(read_archived_staging(Landed(spark, data_dir))))


def _read_distinct_shots(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_shots(read_archived_shots(Landed(spark, data_dir)))


def _read_shots_with_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_zone_and_season(read_archived_shots(Landed(spark, data_dir)))


def team_zone_shooting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shooting stats by team and court zone."""
    return star.team_zone_shooting(_build_star(spark, data_dir))


def conference_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up season shooting stats from team to division, conference and overall totals."""
    return star.conference_rollup(_build_star(spark, data_dir))


def player_profile_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shooting stats by position, nationality and zone, with all subtotals."""
    return star.player_profile_cube(_build_star(spark, data_dir))


def home_away_by_game_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's home and away shooting splits by game type."""
    return star.home_away_by_game_type(_build_star(spark, data_dir))


def game_minute_shooting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shot selection and accuracy by minutes remaining in each quarter."""
    return star.game_minute_shooting(_build_star(spark, data_dir))


def zone_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten players by made shots for each zone and season."""
    return star.zone_leaders(_build_star(spark, data_dir))


def franchise_shooting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shooting stats for each franchise across all its team codes."""
    return shooting.franchise_shooting(
        _read_distinct_shots(spark, data_dir),
        Landed(spark, data_dir).read("team_names"),
    )


def player_season_shooting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's season shooting stats, median shot distance and expected makes."""
    return shooting.player_season_shooting(_read_distinct_shots(spark, data_dir))


def shot_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's shot counts and smoothed accuracy per court cell."""
    return shooting.shot_heatmap(_read_distinct_shots(spark, data_dir))


def player_rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's per-game shooting stats with rolling ten-game accuracy."""
    return shooting.player_rolling_form(_read_distinct_shots(spark, data_dir))


def make_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's longest streaks of makes and misses."""
    return shooting.make_streaks(_read_distinct_shots(spark, data_dir))


def rest_day_shooting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's shooting stats by days of rest."""
    return shooting.rest_day_shooting(_read_distinct_shots(spark, data_dir))


def game_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's final score, winner, lead changes and largest leads."""
    return games.game_results(Landed(spark, data_dir).read("staged_plays"))


def scoring_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every run of at least eight unanswered points."""
    return games.scoring_runs(Landed(spark, data_dir).read("staged_plays"))


def shot_score_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score margin just before each shot, flagging shots taken late in a close game."""
    landing_zone = Landed(spark, data_dir)
    return games.shot_score_context(
        read_archived_shots(landing_zone), landing_zone.read("staged_plays")
    )


def schedule_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the games added, removed or changed between downloads of each schedule."""
    landing_zone = Landed(spark, data_dir)
    return history.schedule_changes(
        landing_zone.read("schedule_feeds"), landing_zone.read("team_names")
    )


def roster_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's stints with teams."""
    return history.roster_history(Landed(spark, data_dir).read("staged_rosters"))


def injury_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's continuous periods on the injury list."""
    landing_zone = Landed(spark, data_dir)
    return history.injury_spells(
        landing_zone.read("site_pages"), landing_zone.read("team_names")
    )


def approx_distinct_shooters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct shooters per zone."""
    return estimates.estimate_distinct_shooters(
        _read_shots_with_duplicates(spark, data_dir)
    )


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate shot distance quantiles per team and season."""
    return estimates.estimate_distance_quantiles(
        _read_shots_with_duplicates(spark, data_dir)
    )


def approx_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 pairs of player and court cell by shot count."""
    return estimates.find_hot_spots(_read_shots_with_duplicates(spark, data_dir))
