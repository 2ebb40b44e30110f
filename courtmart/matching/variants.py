"""Cluster player name variants so that shots left unmatched by a typo can be recovered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtmart.functions.names import fold
from courtmart.operators.components import connected_components
from courtmart.operators.edit_distance import build_one_edit_edges
from courtmart.operators.joins import join_lookup
from courtmart.scratch import checkpoint_eagerly


def cluster_name_variants(rosters: DataFrame, shots: DataFrame) -> DataFrame:
    """Return each staged `player` with its `cluster_name` (the name that sorts first) and `cluster_size`.

    Two spellings are linked if they appear for the same team and are at most one edit apart, ignoring case, accents and
    surrounding spaces. Clusters are the connected components of these links and can span teams.
    """
    player_teams = rosters.select("player", "team").union(
        shots.select("player", "player_team")
    )
    player_teams = player_teams.filter(
        ~F.col("player").isin("", "NaN") & ~F.col("team").isin("", "NaN")
    ).distinct()
    normalized_names = checkpoint_eagerly(
        player_teams.toDF("item", "scope").withColumn(
            "text", F.trim(F.lower(fold(F.col("item"))))
        )
    )

    components = connected_components(
        build_one_edit_edges(normalized_names)
    ).withColumnRenamed("node", "player")
    clusters = components.groupBy("component").agg(
        F.min("player").alias("least_name"), F.count("*").alias("names")
    )
    players = normalized_names.select(F.col("item").alias("player")).distinct()
    return players.join(
        join_lookup(components, clusters, ["component"], "inner"), "player", "left"
    ).select(
        "player",
        F.coalesce("least_name", "player").alias("cluster_name"),
        F.coalesce("names", F.lit(1)).alias("cluster_size"),
    )


def suggest_spellings(rosters: DataFrame, shots: DataFrame) -> DataFrame:
    """Count `shots` per `player` and `player_team` for names not on any roster, and suggest a correction.

    `roster_name` is the name from the same cluster on that team's roster, or null unless there is exactly one.
    """
    clusters = cluster_name_variants(rosters, shots).select("player", "cluster_name")
    roster_players = rosters.select(
        "player", F.col("team").alias("player_team")
    ).distinct()
    unambiguous_name = F.when(F.count("*") == 1, F.min("player")).alias("roster_name")
    suggestions = (
        roster_players.join(clusters, "player")
        .groupBy("cluster_name", "player_team")
        .agg(unambiguous_name)
    )
    return (
        shots.groupBy("player", "player_team")
        .agg(F.count("*").alias("shots"))
        .filter("player IS NOT NULL")
        .join(roster_players.select("player").distinct(), "player", "left_anti")
        .join(clusters, "player", "left")
        .join(suggestions, ["cluster_name", "player_team"], "left")
        .select("player", "player_team", "shots", "roster_name")
    )
