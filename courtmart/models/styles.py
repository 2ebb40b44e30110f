"""Cluster players into shooting styles by their shot distribution across court zones."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtmart.reports.measures import attempts
from courtmart.scratch import checkpoint_eagerly
from courtmart.session import run_concurrently

_ZONES_BY_SHARE_COLUMN = {
    "paint_share": ["In the Paint"],
    "mid_share": ["Left Middy", "Center Middy", "Right Middy"],
    "corner_share": ["Left Corner 3", "Right Corner 3"],
    "long_share": ["Center 3", "Backcourt"],
}
# K-means can converge to a poor local optimum, so fit with several seeds and keep the lowest-cost model.
_SEEDS = (1, 2, 3)


def cluster_player_styles(
    shots: DataFrame, num_clusters: int = 4, min_attempts: int = 50
) -> DataFrame:
    """Return attempt shares by court area and a 1-based k-means `style_no` for players with at least `min_attempts`."""
    shares = (
        (F.count_if(F.col("zone").isin(zones)) / F.count("*")).alias(name)
        for name, zones in _ZONES_BY_SHARE_COLUMN.items()
    )
    players = (
        shots.filter("player IS NOT NULL").groupBy("player").agg(attempts(), *shares)
    )
    players = checkpoint_eagerly(players.filter(F.col("attempts") >= min_attempts))
    if players.isEmpty():
        return players.withColumn("style_no", F.lit(1))
    player_features = players.withColumn(
        "features", array_to_vector(F.array(*_ZONES_BY_SHARE_COLUMN))
    )
    # The default solver fails if there are fewer distinct feature vectors than clusters.
    fit_tasks = (
        partial(KMeans(k=num_clusters, seed=seed, solver="row").fit, player_features)
        for seed in _SEEDS
    )
    models = run_concurrently(shots.sparkSession, *fit_tasks)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(player_features).select(
        *players.columns, (F.col("prediction") + 1).alias("style_no")
    )
