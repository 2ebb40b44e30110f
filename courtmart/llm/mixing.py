"""Mix sources to target weights using a golden-ratio schedule. Uses only built-in expressions.

Each source's documents are shuffled into one stream, repeated as needed to reach its target, and split into blocks
with a fixed word count. The schedule then interleaves the sources across training slots so that the target
proportions hold over any contiguous range of slots as well as overall.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtmart.llm.frames import (
    WORD,
    integer_divide,
    row_key,
    assign_shuffled_positions,
    broadcast_if_small,
    text,
)
from courtmart.operators.sequences import SequenceSpec, with_running_sums
from courtmart.scratch import stored


class MixResult(NamedTuple):
    """The output tables of `build_mix`. Sizes and offsets are measured in words."""

    # Per source: source, source_size, target.
    sources: DataFrame
    # Training spans, to be read in (slot, offset) order: slot, offset, source, doc_id, epoch, start, length.
    spans: DataFrame
    # Per input row: doc_id, size, source_size, target, taken, first_slot, source, text_hash.
    documents: DataFrame


def cycling_weights(period: int) -> Column:
    """Return weights that cycle from 1 to `period` over the sources in code point order, nulls last."""
    return (
        F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    ) % period + 1


def build_mix(
    docs: DataFrame,
    weight: Column,
    share: float = 1.0,
    max_epochs: int = 3,
    block_size: int = 256,
    seed: int = 0,
) -> MixResult:
    """Sample `share` of the words in `docs` (`doc_id`, `text`, `source`), allocated across sources by `weight`.

    `weight` is evaluated on one row per source, with columns `source` and `source_size`. Targets are capped at
    `max_epochs` times the source size, and the excess is redistributed by weight. Each source contributes its target
    rounded to a whole word, so at most one of its documents is truncated. The mix is deterministic for a given `seed`.

    A null source is treated as its own source. Null or empty texts and sources without a positive weight are never
    sampled. Duplicate rows count as separate documents, other columns are ignored, and empty input gives empty tables.
    Only the per-source table is processed in a single task.
    """
    size = F.regexp_count(text(), F.lit(WORD)).cast("long")
    # Wrap the source in a struct to get a null-safe join and grouping key.
    doc_sizes = stored(
        docs.select(
            row_key().alias("key"),
            F.struct("source").alias("origin"),
            size.alias("size"),
        )
    )
    totals = (
        doc_sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .select("*", "origin.source")
    )
    sources = stored(
        _assign_quotas(
            _allocate_targets(totals.withColumn("weight", weight), share, max_epochs),
            block_size,
        )
    )

    with_stream = doc_sizes.join(
        broadcast_if_small(sources.select("origin", "stream")), "origin"
    ).drop("origin")
    shuffled = stored(
        assign_shuffled_positions(with_stream, "stream", ["key"], F.col("size"), seed)
    )
    positioned_docs = shuffled.join(broadcast_if_small(sources), "stream")
    spans = _split_into_blocks(positioned_docs, block_size).join(
        schedule(sources), ["stream", "block"]
    )

    join_keys = ["stream", "position", "size"]
    usage = spans.groupBy(*join_keys).agg(
        F.sum("length").alias("taken"), F.min("slot").alias("first_slot")
    )
    doc_usage = positioned_docs.join(usage, join_keys, "left").fillna({"taken": 0})
    return MixResult(
        sources.select("source", "source_size", "target"),
        spans.select(
            "slot", "offset", "source", "key.doc_id", "epoch", "start", "length"
        ),
        doc_usage.select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "first_slot",
            "source",
            "key.text_hash",
        ),
    )


def resample_documents(docs: DataFrame, mix: MixResult) -> DataFrame:
    """Repeat each row of `docs` as often as `mix` samples it, averaged over duplicates and rounded to whole copies."""
    join_key = F.struct(F.struct("doc_id", "text_hash").alias("key"), "source").alias(
        "identity"
    )
    grouped = mix.documents.filter("size > 0").groupBy(join_key)
    copies = grouped.agg(
        F.round(F.avg(F.col("taken") / F.col("size"))).cast("int").alias("copies")
    )
    keyed_docs = docs.select(
        F.struct(row_key().alias("key"), "source").alias("identity"),
        F.struct("*").alias("row"),
    )
    sampled = keyed_docs.join(
        broadcast_if_small(stored(copies.filter("copies > 0"))), "identity"
    )
    return sampled.select(F.inline(F.array_repeat("row", F.col("copies"))))


def _allocate_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add `target` by water-filling: the smaller of a source's cap and its weight times a shared level.

    Sources saturate in order of cap / weight. Each source gives a candidate level by assuming that exactly the
    preceding sources are saturated. No candidate exceeds the true level and one equals it, so the maximum is used.
    """
    cap = F.col("source_size") * max_epochs
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    fill_order = Window.orderBy(F.try_divide(cap, weight).asc_nulls_last(), "origin")
    full_window = fill_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    allocated = (
        F.sum(cap).over(fill_order.rowsBetween(Window.unboundedPreceding, 0)) - cap
    )
    remaining_weight = (
        F.sum(weight).over(full_window) - F.sum(weight).over(fill_order) + weight
    )
    level = F.when(
        weight > 0,
        F.try_divide(
            share * F.sum("source_size").over(full_window) - allocated, remaining_weight
        ),
    )
    target = F.least(
        cap.cast("double"),
        F.coalesce(weight * F.max("level").over(full_window), F.lit(0.0)),
    )
    return (
        sources.withColumn("level", level)
        .withColumn("target", target)
        .drop("level", "weight")
    )


def _assign_quotas(sources: DataFrame, block_size: int) -> DataFrame:
    """Assign each source a `stream` ID, a word `quota` and a range within the cumulative block count."""
    source_window = Window.orderBy("origin")
    return (
        sources.withColumn("quota", F.round("target").cast("long"))
        .withColumn(
            "blocks", integer_divide(F.col("quota") + (block_size - 1), block_size)
        )
        .withColumn(
            "first_point", F.sum("blocks").over(source_window) - F.col("blocks")
        )
        .withColumn("stream", F.row_number().over(source_window))
    )


def golden_ratio_stride(num_slots: int) -> int:
    """Return a low-discrepancy stride that is coprime with `num_slots` and near `num_slots` over the golden ratio.

    Minimises the sum of the continued fraction terms of stride / `num_slots`, which bounds the lattice's discrepancy.
    """

    def discrepancy_bound(stride: int) -> float:
        total, dividend = 0, num_slots
        while stride:
            total, dividend, stride = (
                total + dividend // stride,
                stride,
                dividend % stride,
            )
        return total if dividend == 1 else math.inf

    nearest = round(num_slots * (math.sqrt(5) - 1) / 2)
    candidates = range(max(1, nearest - 256), nearest + 257)
    return min(
        candidates,
        key=lambda stride: (discrepancy_bound(stride), abs(stride - nearest)),
    )


def schedule(sources: DataFrame) -> DataFrame:
    """Assign each `slot` a `stream` and a zero-based `block` index within that stream.

    Slot i maps to the point i * stride modulo the slot count, and is assigned to the source whose range
    [`first_point`, `first_point` + `blocks`) contains that point. The points are a permutation of the slots, so each
    source gets exactly `blocks` slots.
    """
    num_slots = sources.agg(F.sum("blocks")).first()[0] or 0
    bucket_size = math.isqrt(num_slots) + 1
    point = (
        F.col("slot").cast("decimal(19, 0)")
        * golden_ratio_stride(num_slots)
        % max(num_slots, 1)
    ).cast("long")
    num_partitions = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    points = (
        sources.sparkSession.range(0, num_slots, 1, num_partitions)
        .toDF("slot")
        .withColumn("point", point)
    )

    # Explode each range into the buckets (`cell`) it overlaps to turn the range join into an equi-join.
    ranges = sources.filter("blocks > 0").selectExpr(
        "stream", "first_point", "first_point + blocks - 1 AS last_point"
    )
    buckets = F.sequence(
        integer_divide("first_point", bucket_size),
        integer_divide("last_point", bucket_size),
    )
    bucketed_ranges = broadcast_if_small(ranges.withColumn("cell", F.explode(buckets)))
    assigned = points.withColumn("cell", integer_divide("point", bucket_size)).join(
        bucketed_ranges, "cell"
    )
    assigned = assigned.filter("point BETWEEN first_point AND last_point")

    bucketed_slots = assigned.select(
        "slot", "stream", integer_divide("slot", bucket_size).alias("stretch")
    )
    ranked = with_running_sums(
        bucketed_slots, SequenceSpec(["stream"], "stretch", ["slot"]), turn=F.lit(1)
    )
    return ranked.select("slot", "stream", (F.col("turn") - 1).alias("block"))


def _split_into_blocks(positioned_docs: DataFrame, block_size: int) -> DataFrame:
    """Split documents at their stream's block boundaries, once per epoch in which they start within the quota."""
    last_epoch = integer_divide(
        F.col("quota") - F.col("position") - 1, F.col("source_size")
    )
    doc_epochs = (
        positioned_docs.filter("size > 0 AND position < quota")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0).cast("long"), last_epoch)))
        .withColumn("begin", F.col("position") + F.col("epoch") * F.col("source_size"))
        .withColumn("end", F.least(F.col("begin") + F.col("size"), F.col("quota")))
    )
    blocks = F.sequence(
        integer_divide("begin", block_size),
        integer_divide(F.col("end") - 1, block_size),
    )
    span_start = F.greatest("begin", F.col("block") * block_size)
    span_end = F.least("end", (F.col("block") + 1) * block_size)
    return doc_epochs.withColumn("block", F.explode(blocks)).withColumns(
        {
            "offset": span_start % block_size,
            "start": span_start - F.col("begin"),
            "length": span_end - span_start,
        }
    )
