"""Build the star schema as DataFrames. `warehouse` persists them, and reports can also query them directly."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtmart.functions.clock import clock_to_rounded_seconds
from courtmart.functions.court import ZONES, court_zone
from courtmart.functions.dates import season_of
from courtmart.operators.joins import join_lookup
from courtmart.operators.winners import first_per_key, first_per_key_with_count
from courtmart.plans.schema import (
    GAME,
    PLAYER_ARRIVAL_ORDER,
    SHOT_ARRIVAL_ORDER,
    SHOT_KEY,
    TEAM_ARRIVAL_ORDER,
    VENUE_AND_TYPE,
    Layer,
)

MISSING_DIMENSION_FLAGS = ("no_match", "no_player", "no_team", "no_time")


class StarSchema(NamedTuple):
    """The shot fact table, with natural keys and `season`, and the dimensions that add descriptive attributes."""

    shots: DataFrame
    matches: DataFrame
    players: DataFrame
    teams: DataFrame


def build_time_dimension(shots: DataFrame) -> DataFrame:
    """Build the time dimension from the distinct quarter and clock values in `shots`."""
    return (
        shots.select("quarter_no", "clock")
        .distinct()
        .withColumn("clock_seconds", clock_to_rounded_seconds(F.col("clock")))
    )


def build_zone_dimension(spark: SparkSession) -> DataFrame:
    """Build the court zone dimension with fixed ids."""
    ids = spark.range(1, len(ZONES) + 1, numPartitions=1).toDF("zone_id")
    return ids.withColumn(
        "zone", F.element_at(F.lit(list(ZONES)), F.col("zone_id").cast("int"))
    )


def find_duplicate_games(schedule: DataFrame) -> DataFrame:
    """Return games duplicated within a load. No duplicate takes precedence, so such loads are rejected entirely."""
    return (
        schedule.groupBy("load_id", *GAME)
        .agg(F.count("*").alias("listings"))
        .filter("listings > 1")
    )


def filter_accepted_loads(schedule: DataFrame, duplicate_games: DataFrame) -> DataFrame:
    """Keep the rows of loads that have no duplicates, as reported by `find_duplicate_games`."""
    return join_lookup(
        schedule, duplicate_games.select("load_id").distinct(), ["load_id"], "left_anti"
    )


def build_match_dimension(
    accepted_loads: DataFrame, applied_by: str = "site"
) -> DataFrame:
    """Return one row per game, equivalent to upserting the loads in order of `applied_by`, then `load_id`."""
    load_order = F.struct(applied_by, "load_id")
    listing = F.struct(
        F.col("load_id").alias("last_load_id"), *VENUE_AND_TYPE, "fetched_at"
    )
    first = F.min_by("load_id", load_order).alias("first_load_id")
    last = F.max_by(listing, load_order).alias("last")
    return (
        accepted_loads.groupBy(*GAME)
        .agg(first, last)
        .select(*GAME, "first_load_id", "last.*")
    )


def with_zone_and_season(shots: DataFrame) -> DataFrame:
    """Add `zone` and `season` to cleaned shots."""
    zone = court_zone(F.col("x_pos"), F.col("y_pos"), F.col("distance"))
    return shots.withColumns({"zone": zone, "season": season_of(F.col("game_date"))})


def deduplicate_shots(shots: DataFrame) -> DataFrame:
    """Keep the earliest record of each cleaned shot and add `zone` and `season`. Later corrections are ignored."""
    return with_zone_and_season(first_per_key(shots, SHOT_KEY, SHOT_ARRIVAL_ORDER))


def deduplicate_shots_with_counts(shots: DataFrame) -> DataFrame:
    """Deduplicate shots and count each shot's records in `copies`. More expensive than `deduplicate_shots`."""
    return with_zone_and_season(
        first_per_key_with_count(
            shots.drop("clock_seconds", "unreadable"),
            SHOT_KEY,
            SHOT_ARRIVAL_ORDER,
            "copies",
        )
    )


def get_dimension_keys(cleaned: Layer) -> dict[str, DataFrame]:
    """Map missing-dimension flags to each dimension's distinct join keys, named to match the shot columns."""
    games = filter_accepted_loads(
        cleaned.schedule, find_duplicate_games(cleaned.schedule)
    )
    return {
        "no_match": games.select(*GAME).distinct(),
        "no_player": cleaned.rosters.select("player").distinct(),
        "no_team": cleaned.teams.select(
            F.col("team_abv").alias("player_team")
        ).distinct(),
    }


def with_missing_dimension_flags(cleaned: Layer) -> DataFrame:
    """Add the `MISSING_DIMENSION_FLAGS` to cleaned shots. Each is true if its dimension has no matching row."""
    shots = cleaned.shots.withColumn("no_time", F.isnull("clock"))
    for flag, keys in get_dimension_keys(cleaned).items():
        shots = join_lookup(
            shots, keys.withColumn(flag, F.lit(False)), keys.columns
        ).withColumn(flag, F.isnull(flag))
    return shots


def has_missing_dimension() -> Column:
    """Return a predicate for shots with any `MISSING_DIMENSION_FLAGS` set, which the fact table excludes."""
    return F.expr(" OR ".join(MISSING_DIMENSION_FLAGS))


def derive_star(cleaned: Layer) -> StarSchema:
    """Return the result of an initial warehouse load, without surrogate keys and without writing any tables."""
    matched_shots = cleaned.shots.filter("clock IS NOT NULL")
    for keys in get_dimension_keys(cleaned).values():
        matched_shots = join_lookup(matched_shots, keys, keys.columns, "left_semi")
    return StarSchema(
        deduplicate_shots(matched_shots).withColumnRenamed("player_team", "team"),
        build_match_dimension(
            filter_accepted_loads(
                cleaned.schedule, find_duplicate_games(cleaned.schedule)
            )
        ),
        first_per_key(cleaned.rosters, ["player"], PLAYER_ARRIVAL_ORDER),
        first_per_key(
            cleaned.teams.filter("team_abv IS NOT NULL"),
            ["team_abv"],
            TEAM_ARRIVAL_ORDER,
        ),
    )
