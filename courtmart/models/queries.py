"""Queries that run the models on landing zone tables."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from courtmart.models.ratings import compute_adjusted_ratings
from courtmart.models.shot_chances import predict_make_probabilities
from courtmart.models.styles import cluster_player_styles
from courtmart.models.win_chances import predict_home_win_probabilities
from courtmart.plans.star import deduplicate_shots
from courtmart.plans.transform import read_archived_shots
from courtmart.sources.landed import Landed

TRAINING_CUTOFF = datetime.date(2018, 8, 1)


def adjusted_team_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's season rating from its point margins, adjusted for opponent strength."""
    return compute_adjusted_ratings(Landed(spark, data_dir).read("staged_plays"))


def shot_make_model(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the make probability of each shot on or after `cutoff`, training on earlier shots."""
    return predict_make_probabilities(
        deduplicate_shots(read_archived_shots(Landed(spark, data_dir))), cutoff
    )


def win_probability_model(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the home win probability at each play on or after `cutoff`, training on earlier games."""
    return predict_home_win_probabilities(
        Landed(spark, data_dir).read("staged_plays"), cutoff
    )


def player_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster players with enough attempts into four shooting styles."""
    return cluster_player_styles(
        deduplicate_shots(read_archived_shots(Landed(spark, data_dir)))
    )
