"""Star schema reports. Each aggregates the fact table before joining any dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtmart.operators.joins import join_lookup
from courtmart.operators.winners import top_per_key
from courtmart.plans.schema import GAME
from courtmart.plans.star import StarSchema
from courtmart.reports.measures import attempts, fg_pct, makes, points, sum_columns


def _select_team_attributes(star: StarSchema, *attributes: str) -> DataFrame:
    return star.teams.select(F.col("team_abv").alias("team"), *attributes)


def team_zone_shooting(star: StarSchema) -> DataFrame:
    """Aggregate shooting by team and zone, including each zone's share of the team's attempts."""
    zone_stats = star.shots.groupBy("team", "zone").agg(attempts(), makes(), points())
    share = F.col("attempts") / F.sum("attempts").over(Window.partitionBy("team"))
    return zone_stats.join(_select_team_attributes(star, "team_name"), "team").select(
        "team",
        "zone",
        "team_name",
        "attempts",
        "makes",
        fg_pct(),
        "points",
        share.alias("attempt_share"),
    )


def conference_rollup(star: StarSchema) -> DataFrame:
    """Roll up each season by team, division, conference and overall. `grain` distinguishes subtotals from null names."""
    team_games = star.shots.groupBy("season", "team", *GAME).agg(
        attempts(), makes(), points()
    )
    levels = ["conference", "division", "team"]
    grain = F.coalesce(
        *(F.when(F.grouping(level) == 0, level) for level in reversed(levels)),
        F.lit("all"),
    )
    return (
        join_lookup(
            team_games,
            _select_team_attributes(star, "conference", "division"),
            ["team"],
            "inner",
        )
        .groupingSets(
            [["season", *levels[:depth]] for depth in range(len(levels) + 1)],
            "season",
            *levels,
        )
        .agg(
            grain.alias("grain"),
            F.count_distinct(*GAME).alias("games"),
            *sum_columns("attempts", "makes", "points"),
        )
        .select(
            "season", "grain", *levels, "games", "attempts", "makes", "points", fg_pct()
        )
    )


def player_profile_cube(star: StarSchema) -> DataFrame:
    """Build a shooting cube over position, nationality and zone. A null means all values of that dimension."""
    player_zones = star.shots.groupBy("player", "zone").agg(
        attempts(),
        makes(),
        F.sum("distance").alias("feet"),
        F.count("distance").alias("measured"),
    )
    dimensions = ["pos", "nationality", "zone"]
    mean_distance = F.try_divide("feet", "measured").alias("mean_distance")
    return (
        player_zones.join(star.players.select("player", "pos", "nationality"), "player")
        .cube(*dimensions)
        .agg(
            F.count_distinct("player").alias("players"),
            *sum_columns("attempts", "makes", "feet", "measured"),
        )
        .select(*dimensions, "players", "attempts", "makes", fg_pct(), mean_distance)
    )


def home_away_by_game_type(star: StarSchema) -> DataFrame:
    """Aggregate home and away shooting by team and game type. `home_edge` is home accuracy minus away accuracy."""
    is_home = F.col("team") == F.col("home_team")
    team_games = (
        star.shots.filter("team IN (home_team, away_team)")
        .groupBy("team", *GAME)
        .agg(attempts(), makes())
    )
    agg_exprs = (
        F.sum(F.when(is_side, F.col(measure)).otherwise(0)).alias(f"{side}_{measure}")
        for side, is_side in (("home", is_home), ("away", ~is_home))
        for measure in ("attempts", "makes")
    )
    home_edge = F.try_divide("home_makes", "home_attempts") - F.try_divide(
        "away_makes", "away_attempts"
    )
    return (
        team_games.join(star.matches.select(*GAME, "game_type"), list(GAME))
        .groupBy("team", "game_type")
        .agg(*agg_exprs)
        .withColumn("home_edge", home_edge)
    )


def game_minute_shooting(star: StarSchema) -> DataFrame:
    """Aggregate shot selection and accuracy by season, quarter and whole minutes remaining."""
    group_cols = ["season", "quarter_no", "minutes_left"]
    return (
        star.shots.withColumn(
            "minutes_left", F.expr("CAST(clock_seconds DIV 60 AS int)")
        )
        .groupBy(*group_cols)
        .agg(
            attempts(),
            makes(),
            (F.count_if(F.col("shot_value") == 3) / F.count("*")).alias("three_share"),
            F.avg("distance").alias("mean_distance"),
        )
        .select(
            *group_cols, "attempts", "makes", fg_pct(), "three_share", "mean_distance"
        )
    )


def zone_leaders(star: StarSchema, top_n: int = 10) -> DataFrame:
    """Return the `top_n` players by makes for each season and zone, breaking ties by fewer attempts, then name."""
    scorers = (
        star.shots.groupBy("season", "zone", "player")
        .agg(attempts(), makes())
        .filter("makes > 0")
    )
    leaders = top_per_key(
        scorers, ["season", "zone"], [F.desc("makes"), "attempts", "player"], top_n
    )
    return leaders.select(
        "season", "zone", "place", "player", "attempts", "makes", fg_pct()
    )
