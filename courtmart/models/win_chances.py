"""Play-by-play home win probability model, trained on earlier games."""

from __future__ import annotations

import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtmart.functions.clock import QUARTERS, QUARTER_SECONDS
from courtmart.operators.joins import join_lookup
from courtmart.plans.schema import GAME
from courtmart.reports.games import final_margins, get_scored_plays
from courtmart.scratch import checkpoint_eagerly

_SECONDS_PER_STEP = 10


def _build_features() -> list[Column]:
    """Build features that model the score margin as a random walk.

    As time runs out, a lead matters more and home-court advantage matters less.
    """
    volatility = F.sqrt(F.col("steps_left") + 1)
    return [F.col("margin") / volatility, F.col("margin"), volatility]


def predict_home_win_probabilities(
    plays: DataFrame, cutoff: datetime.date
) -> DataFrame:
    """Train on games before `cutoff` and predict `home_chance` for each play on or after it, excluding drawn games."""
    outcomes = (
        final_margins(plays)
        .filter("final_margin != 0")
        .selectExpr(*GAME, "final_margin > 0 AS home_won")
    )
    quarters_left = QUARTERS - F.least(
        F.greatest("quarter_no", F.lit(1)), F.lit(QUARTERS)
    )
    steps_left = F.ceil(
        (quarters_left * QUARTER_SECONDS + F.col("clock").cast("double"))
        / _SECONDS_PER_STEP
    )
    timed_plays = get_scored_plays(plays).dropna(subset=["quarter_no", "clock"])
    timed_plays = timed_plays.select(
        *GAME, "row_id", "margin", steps_left.alias("steps_left")
    )
    game_states = (
        join_lookup(timed_plays, outcomes, GAME, "inner")
        .drop("home_team", "away_team")
        .distinct()
    )

    weights = _fit(game_states.filter(F.col("game_date") < cutoff))
    log_odds = sum(
        feature * weight for feature, weight in zip(_build_features(), weights)
    )
    probability = 1 / (1 + F.exp(-log_odds))
    return game_states.filter(F.col("game_date") >= cutoff).select(
        "row_id", "home_won", probability.alias("home_chance")
    )


def _fit(game_states: DataFrame) -> list[float]:
    """Fit a logistic regression and return its coefficients.

    Identical game states are aggregated into weighted rows, so the training set does not grow with the number of plays.
    """
    counts = game_states.groupBy(
        "steps_left", "margin", F.col("home_won").cast("double").alias("label")
    ).count()
    training_data = checkpoint_eagerly(
        counts.withColumn("features", array_to_vector(F.array(*_build_features())))
    )
    if training_data.isEmpty():
        return [0.0] * len(_build_features())
    model = LogisticRegression(
        weightCol="count", fitIntercept=False, regParam=1e-4, tol=1e-4
    ).fit(training_data)
    return model.coefficients.toArray().tolist()
