"""Pre-load audits that report which rows would be rejected, dropped or merged, without modifying the audited data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtmart.functions.text import NO_DATA, is_present
from courtmart.operators.constraints import (
    ForeignKey,
    MaxLength,
    NotNull,
    Rule,
    Unique,
    find_violations,
)
from courtmart.plans import star
from courtmart.plans.schema import GAME, SHOT_KEY, Layer
from courtmart.plans.transform import clean
from courtmart.storage.tables import Area

VIOLATIONS_TABLE = "constraint_violations"


def unmatched_shots(cleaned: Layer) -> DataFrame:
    """Return shots that would be excluded from the fact table, with a flag for each failed dimension lookup."""
    return (
        star.with_missing_dimension_flags(cleaned)
        .filter(star.has_missing_dimension())
        .select("row_id", *GAME, "player_team", "player", *star.MISSING_DIMENSION_FLAGS)
    )


def reconcile_staged_shots(staged: Layer) -> DataFrame:
    """Count staged shots by load date and outcome: incomplete, unmatched, duplicate or inserted."""
    load_date = F.col("loaded_at").cast("date").alias("load_date")
    staged_counts = staged.shots.groupBy(load_date).agg(
        F.count("*").alias("rows_read"), F.count("quarter_no").alias("complete")
    )
    # A single aggregation counts matched rows per load date and finds each shot's earliest load date.
    is_shot = F.col("is_shot")
    matched_counts = (
        star.with_missing_dimension_flags(clean(staged))
        .filter(~star.has_missing_dimension())
        .select(*SHOT_KEY, "loaded_at", load_date)
        .groupingSets([["load_date"], SHOT_KEY], "load_date", *SHOT_KEY)
        .agg(
            (F.grouping("load_date") == 1).alias("is_shot"),
            F.min("loaded_at").alias("loaded_at"),
            F.count("*").alias("rows"),
        )
        .groupBy(load_date)
        .agg(
            F.sum(F.when(~is_shot, F.col("rows"))).alias("matched"),
            F.count_if(is_shot).alias("inserted"),
        )
    )
    return (
        staged_counts.join(matched_counts, "load_date", "left")
        .fillna(0)
        .selectExpr(
            "load_date",
            "rows_read",
            "rows_read - complete AS incomplete",
            "complete - matched AS unmatched",
            "matched - inserted AS duplicates",
            "inserted",
        )
    )


def build_constraint_rules(cleaned: Layer) -> dict[str, list[Rule]]:
    """Build the constraints that a relational copy of the warehouse would enforce, keyed by cleaned table name."""

    def build_max_length_rule(column: str, limit: int) -> Rule:
        return MaxLength(f"{column}_length", column, limit, exempt=[NO_DATA])

    dimension_keys = star.get_dimension_keys(cleaned)
    return {
        "teams": [
            NotNull("team_abv_not_null", ["team_abv"]),
            Unique("team_abv_unique", ["team_abv"], order="line_no", nulls_equal=False),
            build_max_length_rule("team_abv", 3),
        ],
        "schedule": [
            Unique("match_unique", ["load_id", *GAME], order="row_id"),
            build_max_length_rule("arena", 255),
        ],
        "rosters": [
            build_max_length_rule("pos", 5),
            build_max_length_rule("college", 255),
        ],
        "shots": [
            build_max_length_rule("player", 255),
            ForeignKey("match_exists", GAME, dimension_keys["no_match"]),
            ForeignKey("player_exists", ["player"], dimension_keys["no_player"]),
            ForeignKey("team_exists", ["player_team"], dimension_keys["no_team"]),
        ],
    }


def check_constraints(cleaned: Layer, area: Area) -> DataFrame:
    """Write all violations to `constraint_violations` and return a pass/fail result for each rule."""
    violation_dfs, row_count_dfs = [], []
    for table, rules in build_constraint_rules(cleaned).items():
        df = getattr(cleaned, table)
        violation_dfs.append(
            find_violations(df, rules).withColumn("table_name", F.lit(table))
        )
        rule_names = F.explode(F.lit([rule.name for rule in rules])).alias("rule_name")
        row_count_dfs.append(
            df.agg(F.count("*").alias("rows_checked")).select(
                rule_names, "rows_checked"
            )
        )
    area.keep(VIOLATIONS_TABLE, reduce(DataFrame.union, violation_dfs))
    violation_counts = (
        area.read(VIOLATIONS_TABLE)
        .groupBy("rule_name")
        .agg(F.count("*").alias("violations"))
    )
    results = (
        reduce(DataFrame.union, row_count_dfs)
        .join(violation_counts, "rule_name", "left")
        .fillna(0)
    )
    return results.withColumn("passed", F.col("violations") == 0)


def find_player_name_collisions(
    staged_rosters: DataFrame, cleaned_shots: DataFrame
) -> DataFrame:
    """Return names that the player dimension merges despite differing birth dates, with their distinct shot counts."""
    collisions = (
        staged_rosters.filter(is_present(F.col("player")))
        .groupBy("player")
        .agg(
            F.count_distinct("birth_date").alias("people"),
            F.min("birth_date").alias("first_birth"),
            F.max("birth_date").alias("last_birth"),
            F.count_distinct(F.when(is_present(F.col("team")), F.col("team"))).alias(
                "teams"
            ),
        )
        .filter("people > 1")
    )
    shot_counts = (
        cleaned_shots.select(*SHOT_KEY)
        .distinct()
        .groupBy("player")
        .agg(F.count("*").alias("shots"))
    )
    return collisions.join(shot_counts, "player", "left").fillna({"shots": 0})
