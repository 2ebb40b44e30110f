"""Approximate reports on shots with zone and season. Duplicates are included to avoid the deduplication shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtmart.functions.court import court_cell

# 2**14 HyperLogLog registers give a standard error of 0.8 percent.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000
_PERCENTILES = (25, 50, 75, 95)


def estimate_distinct_shooters(shots: DataFrame) -> DataFrame:
    """Estimate the number of distinct shooters per zone and season. A null season marks the all-season rollup."""
    # Hash player names because HLL sketches ignore empty strings.
    season_sketches = (
        shots.dropna(subset=["player", "game_date"])
        .groupBy("zone", "season")
        .agg(
            F.count("*").alias("shots"),
            F.hll_sketch_agg(F.xxhash64("player"), _SKETCH_BITS).alias("sketch"),
        )
    )
    return season_sketches.groupingSets(
        [["zone", "season"], ["zone"]], "zone", "season"
    ).agg(
        F.sum("shots").alias("shots"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("shooters"),
    )


def estimate_distance_quantiles(shots: DataFrame) -> DataFrame:
    """Estimate the quartiles and the 95th percentile of shot distance for every team and season."""
    estimates = F.percentile_approx(
        "distance",
        [percentile / 100 for percentile in _PERCENTILES],
        _QUANTILE_ACCURACY,
    )
    quantiles = (
        estimates[index].alias(f"p{percentile}")
        for index, percentile in enumerate(_PERCENTILES)
    )
    valid_shots = shots.dropna(subset=["player_team", "game_date", "distance"])
    return valid_shots.groupBy("player_team", "season").agg(
        F.count("*").alias("shots"), *quantiles
    )


def find_hot_spots(shots: DataFrame, limit: int = 100) -> DataFrame:
    """Return the top `limit` pairs of player and two-foot court cell by shot count.

    The counts are exact. Frequent-item sketches would have to be merged in a single task, whereas counts are
    aggregated in parallel and each task emits only its top `limit` rows.
    """
    group_keys = ["player", "cell_x", "cell_y"]
    binned_shots = shots.withColumns(
        {"cell_x": court_cell(F.col("x_pos")), "cell_y": court_cell(F.col("y_pos"))}
    )
    sort_order = [F.desc("shots"), *group_keys]
    top_spots = (
        binned_shots.groupBy(*group_keys)
        .agg(F.count("*").alias("shots"))
        .dropna()
        .orderBy(*sort_order)
        .limit(limit)
    )
    return top_spots.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("place"),
        *group_keys,
        "shots",
    )
