"""Shot make probability model, trained on shots from earlier seasons."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtmart.operators.joins import join_lookup
from courtmart.reports.measures import attempts, makes
from courtmart.scratch import checkpoint_eagerly

_LOCATION_KEY = ["zone", "feet"]
_MAX_DISTANCE_FEET = 40
# Prior weights: the number of attempts at which a location's or player's own data weighs as much as the baseline.
_SPOT_PRIOR, _PLAYER_PRIOR = 100, 300
_MIN_PROBABILITY = 0.01


def _clamp(value: Column, low: float, high: float) -> Column:
    """Clamp `value` to [`low`, `high`], mapping null to `low`."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def predict_make_probabilities(shots: DataFrame, cutoff: datetime.date) -> DataFrame:
    """Train on the deduplicated `shots` before `cutoff` and predict `make_chance` for those on or after it.

    The probability is the overall make rate plus a location effect (zone and distance) and a player effect. Each
    effect is a mean residual shrunk towards zero, so training takes two aggregations and no iteration.
    """
    feet = _clamp(F.col("distance"), -1, _MAX_DISTANCE_FEET).cast("int")
    shots = shots.filter("made IS NOT NULL").withColumn("feet", feet)
    train_counts = checkpoint_eagerly(
        shots.filter(F.col("game_date") < cutoff)
        .groupBy("player", *_LOCATION_KEY)
        .agg(attempts(), makes())
    )
    make_rate = train_counts.agg(F.sum("makes") / F.sum("attempts")).first()[0]
    base_rate = F.lit(0.5 if make_rate is None else make_rate)

    def estimate_effect(expected_rate: Column, prior_weight: int) -> Column:
        return F.sum(F.col("makes") - F.col("attempts") * expected_rate) / (
            F.sum("attempts") + prior_weight
        )

    # Safe to broadcast: the size is bounded by 8 zones x 42 distances.
    location_effects = F.broadcast(
        train_counts.groupBy(*_LOCATION_KEY).agg(
            estimate_effect(base_rate, _SPOT_PRIOR).alias("spot_effect")
        )
    )
    location_rate = base_rate + F.coalesce("spot_effect", F.lit(0))
    player_effects = (
        train_counts.join(location_effects, _LOCATION_KEY)
        .groupBy("player")
        .agg(estimate_effect(location_rate, _PLAYER_PRIOR).alias("player_effect"))
    )

    test_shots = join_lookup(
        shots.filter(F.col("game_date") >= cutoff).join(
            location_effects, _LOCATION_KEY, "left"
        ),
        player_effects,
        ["player"],
    )
    probability = _clamp(
        location_rate + F.coalesce("player_effect", F.lit(0)),
        _MIN_PROBABILITY,
        1 - _MIN_PROBABILITY,
    )
    return test_shots.select("row_id", "made", probability.alias("make_chance"))
