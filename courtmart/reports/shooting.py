"""Reports on deduplicated shots. They need no dimension tables, so shots with no dimension match are included."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtmart.functions.court import court_cell
from courtmart.matching.teams import build_franchise_lookup
from courtmart.operators.sequences import (
    THROUGH_CURRENT_ROW,
    SequenceSpec,
    with_running_sums,
    runs,
    with_rolling_sums,
)
from courtmart.plans.schema import GAME
from courtmart.reports.measures import attempts, fg_pct, makes, sum_columns
from courtmart.scratch import checkpoint_eagerly

_REST_DAYS_CAP = 3


def franchise_shooting(shots: DataFrame, team_names: DataFrame) -> DataFrame:
    """Aggregate shooting by franchise across all its team codes. An unmapped code is treated as its own franchise."""
    code_season_stats = shots.groupBy(F.col("player_team").alias("code"), "season").agg(
        attempts(), makes()
    )
    return (
        code_season_stats.filter("code IS NOT NULL")
        .join(build_franchise_lookup(team_names), "code", "left")
        .groupBy(F.coalesce("franchise", "code").alias("franchise"))
        .agg(
            F.count_distinct("code").alias("codes_used"),
            F.count_distinct("season").alias("seasons"),
            *sum_columns("attempts", "makes"),
        )
        .select("*", fg_pct())
    )


def player_season_shooting(shots: DataFrame) -> DataFrame:
    """Aggregate by player and season, with exact median distance and expected makes from the season's zone rates."""
    player_season_key = ["player", "season"]
    histogram = checkpoint_eagerly(
        shots.dropna(subset=[*player_season_key, "made"])
        .groupBy(*player_season_key, "zone", "distance")
        .agg(
            attempts(),
            makes(),
            F.count_if(F.col("made") & (F.col("shot_value") == 3)).alias("threes_made"),
        )
    )
    zone_rates = histogram.groupBy("season", "zone").agg(
        (F.sum("makes") / F.sum("attempts")).alias("zone_rate")
    )

    # Compute the median from the histogram, whose size is bounded by the court rather than a player's shot count.
    attempts_with_distance = F.when(F.col("distance").isNotNull(), F.col("attempts"))
    window = Window.partitionBy(*player_season_key).orderBy("distance", "zone")
    running_total = F.sum(attempts_with_distance).over(
        window.rowsBetween(*THROUGH_CURRENT_ROW)
    )
    total = F.sum(attempts_with_distance).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    lower_median = F.min(F.when(F.col("past_middle") >= 0, F.col("distance")))
    upper_median = F.min(F.when(F.col("past_middle") > 0, F.col("distance")))
    return (
        # Safe to broadcast: there are at most eight zones per season.
        histogram.join(F.broadcast(zone_rates), ["season", "zone"])
        .withColumn("past_middle", running_total * 2 - total)
        .groupBy(*player_season_key)
        .agg(
            *sum_columns("attempts", "makes", "threes_made"),
            ((F.sum("makes") + F.sum("threes_made") / 2) / F.sum("attempts")).alias(
                "efg_pct"
            ),
            ((lower_median + upper_median) / 2).alias("median_distance"),
            F.sum(F.col("attempts") * F.col("zone_rate")).alias("expected_makes"),
        )
    )


def shot_heatmap(shots: DataFrame) -> DataFrame:
    """Aggregate each team's shots by two-foot cell, smoothing accuracy over the cell and its eight neighbours."""
    cells = (
        shots.dropna(subset=["player_team", "x_pos", "y_pos", "made"])
        .groupBy(
            "player_team",
            court_cell(F.col("x_pos")).alias("x"),
            court_cell(F.col("y_pos")).alias("y"),
        )
        .agg(attempts(), makes())
    )
    offsets = F.lit([-1, 0, 1])
    is_center_cell = F.expr("dx = 0 AND dy = 0")
    return (
        cells.withColumn("dx", F.explode(offsets))
        .withColumn("dy", F.explode(offsets))
        .groupBy(
            "player_team",
            F.try_add("x", "dx").alias("cell_x"),
            F.try_add("y", "dy").alias("cell_y"),
        )
        .agg(
            *(
                F.sum(F.when(is_center_cell, F.col(name))).alias(name)
                for name in ("attempts", "makes")
            ),
            (F.sum("makes") / F.sum("attempts")).alias("smooth_pct"),
        )
        .dropna(subset="attempts")
    )


def player_rolling_form(shots: DataFrame, window_size: int = 10) -> DataFrame:
    """Return per-game player shooting, with rolling accuracy over `window_size` games and cumulative career makes."""
    player_games = (
        shots.dropna(subset=["player", *GAME, "made"])
        .groupBy("player", *GAME)
        .agg(attempts(), makes())
    )
    career_spec = SequenceSpec(
        ["player"], block="game_date", order=["home_team", "away_team"]
    )
    cumulative = with_running_sums(
        checkpoint_eagerly(player_games),
        career_spec,
        game_no=F.lit(1),
        career_makes=F.col("makes"),
    )
    rolling = with_rolling_sums(
        cumulative,
        ["player"],
        "game_no",
        window_size,
        recent_makes=F.col("makes"),
        recent_attempts=F.col("attempts"),
    )
    form_pct = (F.col("recent_makes") / F.col("recent_attempts")).alias("form_pct")
    return rolling.select(
        "player", "game_no", *GAME, "attempts", "makes", form_pct, "career_makes"
    )


def make_streaks(shots: DataFrame) -> DataFrame:
    """Return each player's longest make and miss streaks across games, and their accuracy after a make."""
    career_spec = SequenceSpec(
        ["player"],
        "game_date",
        ["home_team", "away_team", "quarter_no", F.desc("clock"), "row_id"],
    )
    streaks = runs(
        shots.dropna(subset=["player", *GAME, "clock", "made"]),
        career_spec,
        "made",
        length=(F.sum, F.lit(1)),
    )
    made, length = F.col("made"), F.col("length")
    make_count = F.sum(F.when(made, length).otherwise(0))
    # Every make follows a make unless it starts a streak, and has a next attempt unless it is the player's last shot.
    attempts_after_make = make_count - F.max_by(made, "closed_block").cast("int")
    return streaks.groupBy("player").agg(
        F.sum(length).alias("attempts"),
        F.count("*").alias("streaks"),
        F.max(F.when(made, length).otherwise(0)).alias("longest_makes"),
        F.max(F.when(~made, length).otherwise(0)).alias("longest_misses"),
        F.try_divide(make_count - F.count_if(made), attempts_after_make).alias(
            "pct_after_make"
        ),
    )


def rest_day_shooting(shots: DataFrame) -> DataFrame:
    """Aggregate shooting by team and rest days, which are capped at 3 and null on a team's first day of a season."""
    team_day_key = ["player_team", "season", "game_date"]
    daily_stats = (
        shots.dropna(subset=team_day_key)
        .groupBy(*team_day_key)
        .agg(attempts(), makes())
    )
    previous_game_date = F.lag("game_date").over(
        Window.partitionBy("player_team", "season").orderBy("game_date")
    )
    rest_days = F.date_diff("game_date", previous_game_date) - 1
    return (
        daily_stats.withColumn(
            "rest_days",
            F.when(rest_days > _REST_DAYS_CAP, _REST_DAYS_CAP).otherwise(rest_days),
        )
        .groupBy("player_team", "rest_days")
        .agg(F.count("*").alias("playing_days"), *sum_columns("attempts", "makes"))
        .select("*", fg_pct())
    )
