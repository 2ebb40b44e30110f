"""Pipeline and audit entry points for a directory of landed tables. Each call loads into a new, empty storage area."""

from __future__ import annotations

import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtmart.datasets.schedules import get_scheduled_games
from courtmart.plans import audits, schema, staging, star, transform
from courtmart.plans.runs import (
    Mart,
    load_deliveries,
    simulate_restart,
    count_table_rows,
)
from courtmart.plans.schema import GAME, GAME_COLUMNS, SHOT_MEASURES, Layer
from courtmart.plans.staging import Staging
from courtmart.plans.transform import Transform, read_archived_shots
from courtmart.sources.landed import Landed
from courtmart.sources.team_file import parse_team_records
from courtmart.storage.database import configured_database
from courtmart.storage.tables import Area, TableSpec

SEASON = 2025
GAMES_PER_RUN = 1315
BACKLOG_CUTOFF = datetime.date(2019, 1, 1)
DELIVERY_STARTS = (datetime.date(2018, 6, 1), datetime.date(2019, 6, 1))

GAME_SHOT_TOTALS = TableSpec(
    "game_shot_totals",
    f"{GAME_COLUMNS}, player_team string, shots bigint, makes bigint",
)
_GAME_SHOT_TOTALS_QUERY = """
    SELECT count_if(make_miss = 'MAKE') AS Makes, count(*) AS SHOTS,
           player_team AS Player_Team, away_team AS AWAY_TEAM, home_team, game_date AS Game_Date
    FROM delivered_shots
    WHERE %s
    GROUP BY ALL
"""


def _read_staged_layer(spark: SparkSession, data_dir: str) -> Layer:
    return transform.read_archived_staging(Landed(spark, data_dir))


def _build_cleaned_layer(spark: SparkSession, data_dir: str) -> Layer:
    return transform.clean(_read_staged_layer(spark, data_dir))


def _staging_with_schedule(landed: Landed) -> Staging:
    layer = Staging(Area.empty(landed.spark))
    layer.load_schedule(landed.read("schedule_feeds"), landed.read("team_names"))
    return layer


def _materialize_cleaned_table(name: str, staged: DataFrame) -> DataFrame:
    area = Area.empty(staged.sparkSession)
    Transform(area, plain_scans=True).load(name, staged)
    return area.read(name).drop(
        "site",
        "fetched_at",
        "loaded_at",
        "page_id",
        "row_no",
        "marker_no",
        "unreadable",
    )


def _materialize(name: str, rows: DataFrame) -> DataFrame:
    area = Area.empty(rows.sparkSession)
    area.keep(name, rows)
    return area.read(name)


def end_to_end(spark: SparkSession, data_dir: str, season: int = SEASON) -> DataFrame:
    """Run all three layers on the feeds, team file and pages, and return the fact table joined to its dimensions."""
    mart = Mart(Area.empty(spark))
    mart.run(Landed(spark, data_dir), season)
    shots, matches, players, teams = mart.warehouse.star()
    dimension_columns = (
        *GAME,
        "arena",
        "game_type",
        "player",
        "pos",
        "team",
        "conference",
    )
    return (
        shots.join(matches.select("match_id", "arena", "game_type"), "match_id")
        .join(players.select("player_id", "pos"), "player_id")
        .join(teams.select("team_id", "conference"), "team_id")
        .select(
            "page_id",
            "marker_no",
            *dimension_columns,
            "quarter_no",
            "clock",
            "zone",
            *SHOT_MEASURES,
        )
    )


def staging_run(spark: SparkSession, data_dir: str, season: int = SEASON) -> DataFrame:
    """Run the staging layer and return each table's row count and number of distinct team codes."""
    area = Area.empty(spark)
    Staging(area).run(Landed(spark, data_dir), season)

    def summarize_table(name: str, *code_columns: str) -> DataFrame:
        codes = area.read(name).select(
            F.posexplode(F.array(*code_columns)).alias("position", "code")
        )
        return codes.select(
            F.lit(name).alias("table_name"),
            F.count_if(F.col("position") == 0).alias("row_count"),
            F.count_distinct("code").alias("teams"),
        )

    summaries = (
        summarize_table("schedule", "home_team", "away_team"),
        summarize_table("teams", "column2"),
        summarize_table("rosters", "team"),
        summarize_table("shots", "player_team"),
    )
    return reduce(DataFrame.union, summaries)


def transform_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the transform layer and return each table's input and output row counts."""
    staged = _read_staged_layer(spark, data_dir)
    layer = Transform(Area.empty(spark), plain_scans=True)
    layer.run(staged)
    written_counts = count_table_rows(layer.stored()._asdict(), "rows_written")
    return count_table_rows(staged._asdict(), "rows_read").join(
        written_counts, "table_name"
    )


def stage_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the games from each league's latest usable feed, excluding exhibition games."""
    return (
        _staging_with_schedule(Landed(spark, data_dir))
        .area.read("schedule")
        .drop("fetched_at")
    )


def stage_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the well-formed lines of the team file."""
    area = Area.empty(spark)
    Staging(area).load_teams(Landed(spark, data_dir).read("team_lines"))
    return area.read("teams")


def stage_rosters(
    spark: SparkSession, data_dir: str, season: int = SEASON
) -> DataFrame:
    """Stage each active team's roster for the given season."""
    landed = Landed(spark, data_dir)
    area = Area.empty(spark)
    Staging(area).load_rosters(
        landed.read("site_pages"), landed.read("team_names"), season
    )
    return area.read("rosters").drop("season")


def stage_shots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the complete shot records of every scheduled game."""
    landed = Landed(spark, data_dir)
    layer = _staging_with_schedule(landed)
    layer.load_shots(landed.read("site_pages"))
    return layer.area.read("shots")


def stage_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the plays of every scheduled game."""
    landed = Landed(spark, data_dir)
    layer = _staging_with_schedule(landed)
    layer.load_plays(landed.read("site_pages"))
    return layer.area.read("plays")


def reject_bad_inputs(
    spark: SparkSession, data_dir: str, season: int = SEASON
) -> DataFrame:
    """Materialize and return the scheduled games and teams that staging must skip."""
    landed = Landed(spark, data_dir)
    fetches = landed.read("site_pages")
    team_names = landed.read("team_names")
    return _materialize(
        "rejected_inputs",
        staging.find_skipped_inputs(
            get_scheduled_games(landed), fetches, team_names, season
        ),
    )


def limit_games(
    spark: SparkSession, data_dir: str, count: int = GAMES_PER_RUN
) -> DataFrame:
    """Return up to `count` games to process in one staging run."""
    return staging.select_first_games(
        Landed(spark, data_dir).read("staged_schedule"), count
    )


def clean_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the staged schedule, filling missing strings with placeholders."""
    return _materialize_cleaned_table(
        "schedule", Landed(spark, data_dir).read("staged_schedule")
    )


def clean_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the team file and materialize it with named columns."""
    return _materialize_cleaned_table("teams", stage_teams(spark, data_dir))


def clean_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the staged rosters with typed columns and surrogate keys."""
    return _materialize_cleaned_table(
        "rosters", Landed(spark, data_dir).read("staged_rosters")
    )


def clean_shots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the staged shots with typed columns and surrogate keys."""
    return _materialize_cleaned_table(
        "shots", Landed(spark, data_dir).read("staged_shots")
    )


def clean_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the staged plays with typed columns and surrogate keys."""
    return _materialize_cleaned_table(
        "plays", Landed(spark, data_dir).read("staged_plays")
    )


def materialize_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh shot totals per game and team from SQL three times: with the backlog, all rows, then no rows.

    The last refresh simulates a failed delivery and leaves the result of the second refresh unchanged.
    """
    target = Area.empty(spark).table(GAME_SHOT_TOTALS)
    shots = Landed(spark, data_dir).read("staged_shots")
    for predicate in (f"loaded_at < TIMESTAMP_NTZ '{BACKLOG_CUTOFF}'", "true", "false"):
        transform.refresh_from_sql(
            target, _GAME_SHOT_TOTALS_QUERY % predicate, delivered_shots=shots
        )
    return target.read()


def shot_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the court zone of every staged shot."""
    shots = star.with_zone_and_season(read_archived_shots(Landed(spark, data_dir)))
    return shots.select("row_id", "x_pos", "y_pos", "distance", "zone")


def distinct_shots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate staged shots, returning the first record of each with typed columns and an occurrence count."""
    return star.deduplicate_shots_with_counts(
        read_archived_shots(Landed(spark, data_dir))
    ).select(
        "row_id",
        "season",
        *GAME,
        "player_team",
        "player",
        "quarter_no",
        "clock",
        *SHOT_MEASURES,
        "zone",
        "copies",
    )


def unmatched_shots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return the shots that fail a game, player, team or time dimension lookup."""
    return _materialize(
        schema.QUARANTINED_SHOTS.name,
        audits.unmatched_shots(_build_cleaned_layer(spark, data_dir)),
    )


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged shots by load date and outcome."""
    return audits.reconcile_staged_shots(_read_staged_layer(spark, data_dir))


def constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the cleaned tables against the warehouse constraints and store the violations."""
    return audits.check_constraints(
        _build_cleaned_layer(spark, data_dir), Area.empty(spark)
    )


def namesake_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return names shared by multiple players, with the number of shots merged under each name."""
    landed = Landed(spark, data_dir)
    return audits.find_player_name_collisions(
        landed.read("staged_rosters"), read_archived_shots(landed)
    )
