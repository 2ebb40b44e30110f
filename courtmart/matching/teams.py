"""Team code lookups. Names map many-to-one to codes, so lookups only go from name to code."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _with_code(
    df: DataFrame, team_names: DataFrame, name_kind: str, name: Column, code_col: str
) -> DataFrame:
    code_lookup = (
        team_names.filter(F.col("name_kind") == name_kind)
        .select("team_name", "team_code")
        .toDF("_name", code_col)
    )
    return df.join(code_lookup, name == F.col("_name"), "left").drop("_name")


def with_nickname_code(
    df: DataFrame, team_names: DataFrame, nickname: Column, code_col: str
) -> DataFrame:
    """Add the team code as `code_col` by exact nickname match, or null if the nickname is unknown."""
    return _with_code(df, team_names, "nickname", nickname, code_col)


def with_full_name_code(
    df: DataFrame, team_names: DataFrame, full_name: Column, code_col: str
) -> DataFrame:
    """Add the team code as `code_col` for a current, former or sponsored full name, ignoring case; null if unknown."""
    return _with_code(df, team_names, "upper", F.upper(full_name), code_col)


def get_active_teams(team_names: DataFrame) -> DataFrame:
    """Return the distinct codes of currently active teams as `team`."""
    return (
        team_names.filter(F.col("name_kind") == "current")
        .select(F.col("team_code").alias("team"))
        .distinct()
    )


def build_franchise_lookup(team_names: DataFrame) -> DataFrame:
    """Map each `code` to the `franchise` that lists it, taking the smallest team code if several do."""
    franchise_codes = team_names.select(
        "team_code", F.explode("franchise_codes").alias("code")
    )
    return franchise_codes.groupBy("code").agg(F.min("team_code").alias("franchise"))
