"""Table definitions for the staging, transform and warehouse layers.

Lineage columns determine which record comes first when deduplicating by key. Rows from earlier staging runs have
`loaded_at` and `row_id`; rows staged from pages have `page_id` and their position on the page. The other pair is null.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtmart.functions.dates import to_month_key, season_of
from courtmart.storage.tables import Area, TableSpec

GAME = ("game_date", "home_team", "away_team")
VENUE_AND_TYPE = ("arena", "city", "arena_state", "game_type")
SHOT_KEY = (*GAME, "player", "quarter_no", "clock", "x_pos", "y_pos")
SHOT_MEASURES = ("x_pos", "y_pos", "distance", "shot_value", "made")
# Sort orders used to keep the first record when deduplicating shots, teams and players.
SHOT_ARRIVAL_ORDER = ("loaded_at", "row_id", "page_id", "marker_no")
TEAM_ARRIVAL_ORDER = ("line_no",)
PLAYER_ARRIVAL_ORDER = ("loaded_at", "team", "row_id", "page_id", "row_no")


def by_month(date_column: str) -> Callable[[], Column]:
    return lambda: to_month_key(F.col(date_column))


def by_season(date_column: str) -> Callable[[], Column]:
    return lambda: season_of(F.col(date_column))


GAME_COLUMNS = "game_date date, home_team string, away_team string"
MARKER_COLUMNS = (
    "player_team string, player string, quarter_no int, time_remaining string, x string, y string, distance string, "
    "shot_value int, make_miss string"
)
_LISTING_COLUMNS = "arena string, city string, arena_state string, game_type string, fetched_at timestamp_ntz"
_ACTION_COLUMNS = (
    "home_action string, away_action string, home_score int, away_score int"
)
_ARCHIVE_COLUMNS = "row_id bigint, loaded_at timestamp_ntz"
_PROFILE_COLUMNS = (
    "pos string, height string, weight decimal(5,2), birth_date date, nationality string, experience int, "
    "college string, did_play boolean"
)
_MEASURE_COLUMNS = (
    "x_pos double, y_pos double, distance double, shot_value int, made boolean"
)

STAGED_SCHEDULE = TableSpec(
    "schedule", f"site string, feed_id bigint, {GAME_COLUMNS}, {_LISTING_COLUMNS}"
)
STAGED_TEAMS = TableSpec(
    "teams",
    "line_no bigint, column1 string, column2 string, column3 string, column4 string",
)
STAGED_ROSTERS = TableSpec(
    "rosters",
    "page_id bigint, row_no int, season int, team string, jersey string, player string, pos string, height string, "
    "weight string, birth_date date, nationality string, experience string, college string",
)
STAGED_SHOTS = TableSpec(
    "shots", f"page_id bigint, marker_no int, {GAME_COLUMNS}, {MARKER_COLUMNS}"
)
STAGED_PLAYS = TableSpec(
    "plays",
    f"page_id bigint, row_no int, {GAME_COLUMNS}, team string, quarter_no int, time_remaining string, {_ACTION_COLUMNS}",
)

CLEAN_SCHEDULE = TableSpec(
    "schedule",
    f"row_id bigint, site string, load_id bigint, {GAME_COLUMNS}, {_LISTING_COLUMNS}",
)
CLEAN_TEAMS = TableSpec(
    "teams",
    "line_no bigint, team_name string, team_abv string, conference string, division string",
)
CLEAN_ROSTERS = TableSpec(
    "rosters",
    f"{_ARCHIVE_COLUMNS}, page_id bigint, row_no int, roster_id bigint, season int, team string, jersey string, "
    f"player string, {_PROFILE_COLUMNS}",
    id_column="roster_id",
)
CLEAN_SHOTS = TableSpec(
    "shots",
    f"{_ARCHIVE_COLUMNS}, page_id bigint, marker_no int, shot_id bigint, {GAME_COLUMNS}, player_team string, player string, "
    f"quarter_no int, clock decimal(5,1), clock_seconds int, {_MEASURE_COLUMNS}, unreadable string",
    id_column="shot_id",
)
CLEAN_PLAYS = TableSpec(
    "plays",
    f"{_ARCHIVE_COLUMNS}, page_id bigint, row_no int, play_id bigint, {GAME_COLUMNS}, team string, quarter_no int, "
    f"clock decimal(5,1), {_ACTION_COLUMNS}",
    id_column="play_id",
)

DIM_TEAM = TableSpec(
    "dim_team",
    "team_abv string, team_id bigint, team_name string, conference string, division string",
    key=("team_abv",),
    id_column="team_id",
)
DIM_MATCH = TableSpec(
    "dim_match",
    f"{GAME_COLUMNS}, match_id bigint, {_LISTING_COLUMNS}, first_load_id bigint, last_load_id bigint",
    key=GAME,
    id_column="match_id",
    period=by_season("game_date"),
)
DIM_PLAYER = TableSpec(
    "dim_player",
    f"player string, player_id bigint, jersey string, {_PROFILE_COLUMNS}",
    key=("player",),
    id_column="player_id",
)
DIM_TIME = TableSpec(
    "dim_time",
    "quarter_no int, clock decimal(5,1), time_id bigint, clock_seconds int",
    key=("quarter_no", "clock"),
    id_column="time_id",
)
DIM_SHOT_ZONE = TableSpec(
    "dim_shot_zone", "zone string, zone_id bigint", key=("zone",), id_column="zone_id"
)
DIMENSIONS = (DIM_TEAM, DIM_MATCH, DIM_TIME, DIM_PLAYER, DIM_SHOT_ZONE)
FACT_SHOTS = TableSpec(
    "fact_shots",
    "fact_id bigint, match_id bigint, player_id bigint, team_id bigint, time_id bigint, zone_id bigint, "
    f"game_date date, {_MEASURE_COLUMNS}, {_ARCHIVE_COLUMNS}, page_id bigint, marker_no int",
    key=("match_id", "player_id", "time_id", "x_pos", "y_pos"),
    id_column="fact_id",
    period=by_month("game_date"),
    bucket_by=("match_id",),
)
REFUSED_LOADS = TableSpec(
    "refused_loads",
    f"load_id bigint, {GAME_COLUMNS}, listings bigint, reason string",
    key=("load_id", *GAME),
)
TEAM_REJECTS = TableSpec(
    "dim_team_rejects",
    f"{CLEAN_TEAMS.columns}, reason string",
    key=("line_no", "team_name", "conference", "division"),
)
# Stores full cleaned shot records so they can be retried once the missing dimension rows arrive.
QUARANTINED_SHOTS = TableSpec(
    "unmatched_shots",
    f"{_ARCHIVE_COLUMNS}, page_id bigint, marker_no int, {GAME_COLUMNS}, player_team string, player string, quarter_no int, "
    f"clock decimal(5,1), {_MEASURE_COLUMNS}, no_match boolean, no_player boolean, no_team boolean, no_time boolean",
)


class Layer(NamedTuple):
    """The four tables that the staging and transform layers each pass downstream."""

    schedule: DataFrame
    teams: DataFrame
    rosters: DataFrame
    shots: DataFrame

    @classmethod
    def stored_in(cls, area: Area) -> Layer:
        return cls(*map(area.read, cls._fields))


class LoadCount(NamedTuple):
    """Metrics for a single table load. `inputs_skipped` counts feeds, games or teams whose rows were never read."""

    table_name: str
    rows_read: int
    rows_written: int
    inputs_skipped: int = 0
