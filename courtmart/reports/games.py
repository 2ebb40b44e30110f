"""Game flow reports built from staged plays, where `row_id` increases in play order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtmart.functions.clock import QUARTERS, game_clock
from courtmart.operators.joins import join_lookup
from courtmart.operators.sequences import (
    BEFORE_CURRENT_ROW,
    SequenceSpec,
    with_preceding_max,
    runs,
)
from courtmart.plans.schema import GAME
from courtmart.plans.star import deduplicate_shots

ROW_IDS_PER_BLOCK = 16_384
_PLAY_ORDER = SequenceSpec(GAME, block="block", order=["row_id"])
_SIDES = ("home", "away")
_CLUTCH_SECONDS, _CLUTCH_MARGIN = 300, 5


def get_scored_plays(plays: DataFrame) -> DataFrame:
    """Keep plays with a complete game key and both scores, and add `clock` and the home team's `margin`."""
    margin = F.col("home_score").cast("bigint") - F.col("away_score")
    scored_plays = plays.dropna(subset=[*GAME, "home_score", "away_score"])
    return scored_plays.withColumns(
        {"clock": game_clock(F.col("time_remaining")), "margin": margin}
    )


def _with_block(plays: DataFrame, block_size: int) -> DataFrame:
    return plays.withColumn("block", F.expr(f"row_id DIV {block_size}"))


def _leading_team(home_margin: Column) -> Column:
    """Return the leading team's code, or null if the score is tied."""
    return F.when(home_margin > 0, F.col("home_team")).when(
        home_margin < 0, F.col("away_team")
    )


def final_margins(plays: DataFrame) -> DataFrame:
    """Return the home team's `final_margin` for each game, taken from the last play with both scores."""
    return (
        get_scored_plays(plays)
        .groupBy(*GAME)
        .agg(F.max_by("margin", "row_id").alias("final_margin"))
    )


def game_results(plays: DataFrame, block_size: int = ROW_IDS_PER_BLOCK) -> DataFrame:
    """Return each game's final score, winner, periods, lead changes and largest leads, using scores as recorded."""
    score_columns = ("home_score", "away_score")
    distinct_plays = (
        get_scored_plays(plays)
        .select(*GAME, "row_id", "quarter_no", *score_columns, "margin")
        .distinct()
    )
    leader = F.col("leader")
    lead_row_id = F.when(F.col("leader").isNotNull(), F.col("row_id"))
    prev_leader = F.last(leader, ignorenulls=True).over(
        _PLAY_ORDER.within_block.rowsBetween(*BEFORE_CURRENT_ROW)
    )
    prev_block_leader = F.last("last_leader", ignorenulls=True).over(
        _PLAY_ORDER.across_blocks.rowsBetween(*BEFORE_CURRENT_ROW)
    )
    block_stats = (
        _with_block(distinct_plays, block_size)
        .withColumn("leader", F.when(F.col("margin") != 0, F.col("margin") > 0))
        .withColumn("lead_changed", leader != prev_leader)
        .groupBy(*GAME, "block")
        .agg(
            F.count("*").alias("plays"),
            *(
                F.max_by(name, "row_id").alias(name)
                for name in (*score_columns, "margin")
            ),
            F.max("quarter_no").alias("periods"),
            F.count_if("lead_changed").alias("changes_within"),
            F.min_by(leader, lead_row_id).alias("first_leader"),
            F.max_by(leader, lead_row_id).alias("last_leader"),
            F.max("margin").alias("home_lead"),
            F.max(-F.col("margin")).alias("away_lead"),
        )
        .withColumn("changed_on_entry", F.col("first_leader") != prev_block_leader)
    )
    return block_stats.groupBy(*GAME).agg(
        F.sum("plays").alias("plays"),
        *(F.max_by(name, "block").alias(name) for name in score_columns),
        _leading_team(F.max_by("margin", "block")).alias("winner"),
        F.max("periods").alias("periods"),
        (F.sum("changes_within") + F.count_if("changed_on_entry")).alias(
            "lead_changes"
        ),
        *(
            F.greatest(F.max(f"{side}_lead"), F.lit(0))
            .try_cast("int")
            .alias(f"{side}_best_lead")
            for side in _SIDES
        ),
    )


def scoring_runs(
    plays: DataFrame, min_points: int = 8, block_size: int = ROW_IDS_PER_BLOCK
) -> DataFrame:
    """Return every run in which one team scored at least `min_points` unanswered points.

    Only points above a team's previous maximum score count, so a score that drops and recovers adds no points.
    """
    # Only the first play with a given score can add points, so drop duplicates and most plays before the shuffle.
    first_plays = (
        get_scored_plays(plays)
        .groupBy(*GAME, "home_score", "away_score")
        .agg(F.min("row_id").alias("row_id"))
    )
    scores = with_preceding_max(
        _with_block(first_plays, block_size),
        _PLAY_ORDER,
        home_high=F.col("home_score"),
        away_high=F.col("away_score"),
    )
    home_gain, away_gain = (
        F.greatest(
            F.col(f"{side}_score").cast("bigint")
            - F.greatest(f"{side}_high", F.lit(0)),
            F.lit(0),
        )
        for side in _SIDES
    )
    # 1 if the home team scored, -1 if the away team scored, and 0 if both scores increased on the same play.
    scoring_side = (F.sign(home_gain) - F.sign(away_gain)).cast("int")
    all_runs = runs(
        scores.withColumns(
            {"side": scoring_side, "gain": home_gain + away_gain}
        ).filter("gain > 0"),
        _PLAY_ORDER,
        "side",
        first_row_id=(F.min, F.col("row_id")),
        last_row_id=(F.max, F.col("row_id")),
        scoring_plays=(F.sum, F.lit(1)),
        points=(F.sum, F.col("gain")),
    )
    scoring_team = _leading_team(F.col("side")).alias("scoring_team")
    qualifying_runs = all_runs.filter(
        (F.col("side") != 0) & (F.col("points") >= min_points)
    )
    return qualifying_runs.select(
        "first_row_id", "last_row_id", *GAME, scoring_team, "scoring_plays", "points"
    )


def shot_score_context(cleaned_shots: DataFrame, plays: DataFrame) -> DataFrame:
    """As-of join each distinct shot to the last play strictly before it, adding its team's `margin` and `clutch`.

    Shots and plays are first aggregated by game time, so the number of clock values bounds the window partition size.
    """
    time_key = [*GAME, "quarter_no", "clock"]
    plays = get_scored_plays(plays)
    shots = join_lookup(
        cleaned_shots.filter("clock IS NOT NULL"),
        plays.select(*GAME).distinct(),
        GAME,
        "left_semi",
    )
    preceding_window = (
        Window.partitionBy(*GAME)
        .orderBy("quarter_no", F.desc("clock"))
        .rowsBetween(*BEFORE_CURRENT_ROW)
    )
    prior_margins = (
        plays.select(*time_key, "row_id", "margin")
        .dropna()
        .unionByName(shots.select(*time_key), allowMissingColumns=True)
        .groupBy(*time_key)
        .agg(
            F.max("row_id").alias("play_row_id"),
            F.max_by("margin", "row_id").alias("home_margin"),
        )
        .withColumns(
            {
                name: F.last(name, ignorenulls=True).over(preceding_window)
                for name in ("play_row_id", "home_margin")
            }
        )
    )

    margin_sign = F.expr(
        "CASE player_team WHEN home_team THEN 1 WHEN away_team THEN -1 END"
    )
    margin = margin_sign * F.coalesce("home_margin", F.lit(0))
    is_late_game = (F.col("quarter_no") >= QUARTERS) & (
        F.col("clock") <= _CLUTCH_SECONDS
    )
    return (
        deduplicate_shots(shots)
        .filter(margin_sign.isNotNull())
        .join(prior_margins.hint("shuffle_hash"), time_key)
        .withColumns(
            {
                "margin": margin.try_cast("int"),
                "clutch": is_late_game & (F.abs(margin) <= _CLUTCH_MARGIN),
            }
        )
        .select("row_id", "player", "made", "play_row_id", "margin", "clutch")
    )
