"""Not-null, length, unique and foreign key constraints for tables that have no database to enforce them."""

from __future__ import annotations

import operator
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtmart.operators.columns import digest_of
from courtmart.operators.joins import join_null_safe, join_lookup


class ConstraintError(ValueError):
    """Raised when rows violate a constraint. The write containing them was not published."""


@dataclass(frozen=True)
class Rule(ABC):
    name: str

    @abstractmethod
    def offenders(self, rows: DataFrame) -> DataFrame:
        """Return the rows that violate this rule."""

    def evidence(self, rows: DataFrame) -> DataFrame:
        """Return a DataFrame that is empty if and only if `offenders` is, and may be cheaper to compute."""
        return self.offenders(rows)

    def suspects(self, rows: DataFrame) -> DataFrame:
        """Return a cheap approximation of `evidence`, allowing rare false positives but no false negatives."""
        return self.evidence(rows)


@dataclass(frozen=True)
class NotNull(Rule):
    columns: Sequence[str]

    def offenders(self, rows: DataFrame) -> DataFrame:
        return rows.filter(_any_null(self.columns))


@dataclass(frozen=True)
class MaxLength(Rule):
    """Limit a column to `limit` code points. Nulls and the `exempt` placeholders are allowed."""

    column: str
    limit: int
    exempt: Sequence[str] = ()

    def offenders(self, rows: DataFrame) -> DataFrame:
        return rows.filter(
            (F.length(self.column) > self.limit)
            & ~F.col(self.column).isin(*self.exempt)
        )


@dataclass(frozen=True)
class Unique(Rule):
    """Require one row per key. If `order` names a unique column, the first row of a duplicate key is not reported."""

    key: Sequence[str]
    order: str | None = None
    nulls_equal: bool = True

    def evidence(self, rows: DataFrame) -> DataFrame:
        comparable_df = rows if self.nulls_equal else rows.dropna(subset=list(self.key))
        min_order = F.min(self.order or F.lit(0)).alias("_first")
        return (
            comparable_df.groupBy(*self.key)
            .agg(min_order, F.count("*").alias("_rows"))
            .filter("_rows > 1")
        )

    def suspects(self, rows: DataFrame) -> DataFrame:
        comparable_df = rows if self.nulls_equal else rows.dropna(subset=list(self.key))
        return comparable_df.groupBy(digest_of(self.key)).count().filter("count > 1")

    def offenders(self, rows: DataFrame) -> DataFrame:
        duplicates_df = join_null_safe(rows, self.evidence(rows), self.key, "inner")
        if self.order is not None:
            duplicates_df = duplicates_df.filter(
                F.isnull("_first") | ~F.col(self.order).eqNullSafe(F.col("_first"))
            )
        return duplicates_df.drop("_first", "_rows")


@dataclass(frozen=True)
class ForeignKey(Rule):
    """Require `columns` to reference a row of `parent`, matching columns by position. Keys with a null are allowed."""

    columns: Sequence[str]
    parent: DataFrame

    def offenders(self, rows: DataFrame) -> DataFrame:
        non_null_df = rows.dropna(subset=list(self.columns))
        return join_lookup(
            non_null_df, self.parent.toDF(*self.columns), self.columns, "left_anti"
        ).select(rows.columns)


def find_violations(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule and violating row, with the `rule_name` and the row as JSON in `record`."""
    record = F.to_json(F.struct(*rows.columns)).alias("record")
    violation_dfs = (
        rule.offenders(rows).select(F.lit(rule.name).alias("rule_name"), record)
        for rule in rules
    )
    return reduce(DataFrame.unionByName, violation_dfs)


def _any_null(columns: Sequence[str]) -> Column:
    return reduce(operator.or_, map(F.isnull, columns))


def _find_violated_rules_in_one_scan(
    rows: DataFrame, rules: Sequence[NotNull | ForeignKey]
) -> DataFrame:
    """Return the `rule_name` of each violated rule, finding nulls and all distinct foreign key values in one scan."""
    fk_rules = [rule for rule in rules if isinstance(rule, ForeignKey)]
    fk_columns = list(
        dict.fromkeys(column for rule in fk_rules for column in rule.columns)
    )

    def build_check(rule: NotNull | ForeignKey) -> Column:
        is_fk = isinstance(rule, ForeignKey)
        values = (
            F.when(F.lit(is_fk and name in rule.columns), F.col(name)).alias(name)
            for name in fk_columns
        )
        return F.struct(
            F.when(_any_null(rule.columns) != is_fk, rule.name).alias("rule_name"),
            *values,
        )

    checks_df = (
        rows.select(F.inline(F.array(*map(build_check, rules))))
        .filter("rule_name IS NOT NULL")
        .distinct()
    )
    parent_dfs = (
        rule.parent.toDF(*rule.columns).withColumn("rule_name", F.lit(rule.name))
        for rule in fk_rules
    )
    parent_keys_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        parent_dfs,
        checks_df.limit(0),
    )
    return join_null_safe(
        checks_df, parent_keys_df, checks_df.columns, "left_anti"
    ).select("rule_name")


def enforce(rows: DataFrame, rules: Sequence[Rule]) -> None:
    """Validate all rules in one job, and raise ConstraintError listing any that are violated.

    Unique keys are compared by their 64-bit hashes. A second job compares the full keys only if two hashes match.
    """
    if not rules:
        return
    single_scan_rules = [
        rule for rule in rules if isinstance(rule, NotNull | ForeignKey)
    ]
    other_rules = (rule for rule in rules if not isinstance(rule, NotNull | ForeignKey))
    candidate_dfs = [
        rule.suspects(rows).select(F.lit(rule.name).alias("rule_name"))
        for rule in other_rules
    ]
    candidate_dfs += (
        [_find_violated_rules_in_one_scan(rows, single_scan_rules)]
        if single_scan_rules
        else []
    )
    candidate_names = (
        reduce(DataFrame.unionByName, candidate_dfs)
        .agg(F.collect_set("rule_name"))
        .first()[0]
    )
    violated_names = {
        rule.name
        for rule in rules
        if rule.name in candidate_names and not rule.evidence(rows).isEmpty()
    }
    if violated_names:
        raise ConstraintError(f"broken rules: {', '.join(sorted(violated_names))}")
