"""Running aggregates and run detection over ordered rows, for keys that are too large for one task.

A window partitioned by key sends all of a key's rows to one task. Here each key's sequence is split into blocks that
are processed in parallel, and only per-block aggregates go through a window over the whole key.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

# An aggregate that can be reapplied to its own partial results: sum, min or max.
AggregateFunction = Callable[[Column], Column]

THROUGH_CURRENT_ROW = (Window.unboundedPreceding, Window.currentRow)
BEFORE_CURRENT_ROW = (Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class SequenceSpec:
    """Row ordering for each key: by the `block` column, then by `order`. None of these columns may be null."""

    keys: Sequence[str]
    block: str
    order: Sequence[str]

    @property
    def within_block(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, self.block).orderBy(*self.order)

    @property
    def across_blocks(self) -> WindowSpec:
        """Window over a key's blocks, for data aggregated to one row per block."""
        return Window.partitionBy(*self.keys).orderBy(self.block)


def _with_preceding_block_aggregates(
    df: DataFrame,
    spec: SequenceSpec,
    agg_fn: AggregateFunction,
    values: Mapping[str, Column],
) -> DataFrame:
    """Add a column for each named value, aggregated over all preceding blocks of the row's key."""
    block_keys = [*spec.keys, spec.block]
    block_aggs_df = df.groupBy(*block_keys).agg(
        *(agg_fn(value).alias(name) for name, value in values.items())
    )
    preceding_window = spec.across_blocks.rowsBetween(*BEFORE_CURRENT_ROW)
    return df.join(
        block_aggs_df.withColumns(
            {name: agg_fn(F.col(name)).over(preceding_window) for name in values}
        ),
        block_keys,
    )


def with_running_sums(df: DataFrame, spec: SequenceSpec, **values: Column) -> DataFrame:
    """Add a running sum of each named non-null value, from the key's first row through the current row.

    Reads `df` twice.
    """
    running_window = spec.within_block.rowsBetween(*THROUGH_CURRENT_ROW)
    sums = {
        name: F.coalesce(name, F.lit(0)) + F.sum(value).over(running_window)
        for name, value in values.items()
    }
    return _with_preceding_block_aggregates(df, spec, F.sum, values).withColumns(sums)


def with_preceding_max(
    df: DataFrame, spec: SequenceSpec, **values: Column
) -> DataFrame:
    """Add the maximum of each named value over the key's preceding rows (null for the first row). Reads `df` twice."""
    preceding_window = spec.within_block.rowsBetween(*BEFORE_CURRENT_ROW)
    maxima = {
        name: F.greatest(name, F.max(value).over(preceding_window))
        for name, value in values.items()
    }
    return _with_preceding_block_aggregates(df, spec, F.max, values).withColumns(maxima)


def with_rolling_sums(
    df: DataFrame,
    keys: Sequence[str],
    position_column: str,
    window_size: int,
    *,
    block_size: int = 4096,
    **values: Column,
) -> DataFrame:
    """Add a rolling sum of each named value over the current row and the preceding `window_size - 1` rows.

    `position_column` must number each key's rows without gaps. A block's last rows are replicated into the next block.
    """
    block_size = max(block_size, window_size)
    source_block = F.floor(F.col(position_column) / block_size)
    last_target_block = F.floor(
        (F.col(position_column) + (window_size - 1)) / block_size
    )
    rolling_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(position_column)
        .rowsBetween(1 - window_size, Window.currentRow)
    )
    return (
        df.withColumn("_block", F.explode(F.sequence(source_block, last_target_block)))
        .withColumns(
            {name: F.sum(value).over(rolling_window) for name, value in values.items()}
        )
        .filter(F.col("_block") == source_block)
        .drop("_block")
    )


def runs(
    df: DataFrame,
    spec: SequenceSpec,
    label: str,
    **measures: tuple[AggregateFunction, Column],
) -> DataFrame:
    """Return one row per maximal run of consecutive rows with the same non-null `label` (gaps and islands).

    The output has the keys, the label, the aggregated measures, and `closed_block`: the last block whose final row is
    in the run, if any. A key's last run is the one with the highest `closed_block`.
    """
    keys = spec.keys
    block = spec.block
    within_block = spec.within_block
    partial_runs_df = (
        df.withColumns(
            {
                "_starts": ~F.col(label).eqNullSafe(F.lag(label).over(within_block)),
                "_ends_block": F.lead(label).over(within_block).isNull(),
            }
        )
        .withColumn(
            "_piece",
            F.count_if("_starts").over(within_block.rowsBetween(*THROUGH_CURRENT_ROW)),
        )
        .groupBy(*keys, block, "_piece", label)
        .agg(
            F.max("_ends_block").alias("_ends_block"),
            *(agg_fn(v).alias(name) for name, (agg_fn, v) in measures.items()),
        )
    )
    # Only a block's first and last partial runs can cross a boundary, so only they go through the key-wide window.
    is_first_in_block = F.col("_piece") == 1
    merge_window = Window.partitionBy(*keys, "_inside").orderBy(block, "_piece")
    closed_block = F.max(F.when(F.col("_ends_block"), F.col(block))).alias(
        "closed_block"
    )
    return (
        partial_runs_df.withColumn(
            "_inside", F.when(~is_first_in_block & ~F.col("_ends_block"), F.col(block))
        )
        .withColumn(
            "_starts",
            ~(
                is_first_in_block
                & F.col(label).eqNullSafe(F.lag(label).over(merge_window))
            ),
        )
        .withColumn(
            "_run",
            F.count_if("_starts").over(merge_window.rowsBetween(*THROUGH_CURRENT_ROW)),
        )
        .groupBy(*keys, "_inside", "_run", label)
        .agg(
            closed_block,
            *(
                agg_fn(F.col(name)).alias(name)
                for name, (agg_fn, _) in measures.items()
            ),
        )
        .drop("_inside", "_run")
    )
