"""Pack token pieces into training sequences using cutting-stock patterns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtmart.llm.cutting_stock import build_integer_plan, bucket_lengths
from courtmart.llm.frames import integer_divide, row_hash, assign_shuffled_positions
from courtmart.llm.tokens import ID_BYTES, pack_token_ids
from courtmart.scratch import stored

_PLACEMENT_COLUMNS = [
    "size",
    "first_rank",
    "end_rank",
    "first_sequence",
    "per_sequence",
]


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 4096,
    max_classes: int = 256,
    max_gap: float = 5e-4,
) -> DataFrame:
    """Assign each piece a `sequence_id` (consecutive from 0) and an `offset` within that sequence.

    Pieces need a `doc_id` and a `length` from 1 to `capacity`, as produced by `tokens.tokenize_documents`; any other
    length raises ValueError. Other columns are preserved, but existing `sequence_id` and `offset` columns are
    overwritten. Pieces are never split, and duplicates are placed separately. Empty input returns no rows.

    Only the length histogram is collected to the driver. It is bucketed into at most `max_classes` sizes, and patterns
    are chosen so that the sequence count is within `max_gap` of the optimal fractional plan. Pieces of each size are
    then ranked in a deterministic random order, and the rank determines each piece's pattern and sequence.
    """
    materialized = stored(
        pieces.select(
            "doc_id", "length", row_hash().alias("tie"), F.struct("*").alias("piece")
        )
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    sizes, demands = bucket_lengths(histogram, max_classes)
    lengths = np.array(list(histogram), np.int64)

    # Both lookup tables are bounded by `capacity` and `max_classes`, regardless of the number of pieces.
    spark = pieces.sparkSession
    size_lookup = spark.createDataFrame(
        pa.table({"length": lengths, "size": sizes[np.searchsorted(sizes, lengths)]})
    )
    placements = spark.createDataFrame(
        _build_placements(sizes, build_integer_plan(sizes, demands, capacity, max_gap))
    )

    bucketed = materialized.join(F.broadcast(size_lookup), "length")
    ranked = assign_shuffled_positions(bucketed, "size", ["doc_id", "tie"], F.lit(1))
    assigned = ranked.join(F.broadcast(placements), "size").filter(
        "first_rank <= position AND position < end_rank"
    )
    sequence_id = F.col("first_sequence") + integer_divide(
        F.col("position") - F.col("first_rank"), F.col("per_sequence")
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(
        F.desc("size"), "position"
    )
    offset = (F.sum("length").over(sequence_window) - F.col("length")).alias("offset")
    packed = assigned.withColumn("sequence_id", sequence_id).select(
        "piece", "sequence_id", offset
    )
    piece = (
        F.col("piece")
        .withField("sequence_id", F.col("sequence_id"))
        .withField("offset", F.col("offset"))
    )
    return packed.select(piece.alias("piece")).select("piece.*")


def _build_placements(
    sizes: np.ndarray, plan: list[tuple[np.ndarray, int]]
) -> pa.Table:
    """Build a lookup table that maps ranges of piece ranks to sequences, with one row per size in each pattern."""
    rows = []
    next_rank = np.zeros(len(sizes), np.int64)
    first_sequence = 0
    for pattern, num_sequences in plan:
        for i in np.flatnonzero(pattern):
            rows.append(
                (
                    sizes[i],
                    next_rank[i],
                    next_rank[i] + num_sequences * pattern[i],
                    first_sequence,
                    pattern[i],
                )
            )
        next_rank += num_sequences * pattern
        first_sequence += num_sequences
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_PLACEMENT_COLUMNS)).T),
        _PLACEMENT_COLUMNS,
    )


def build_sequences(
    packed: DataFrame, capacity: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed pieces into training rows with `sequence_id`, padded `ids` and per-piece `lengths`."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    token_ids = F.aggregate(
        F.col("pieces.ids"), F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(token_ids, capacity * ID_BYTES, F.lit(pack_token_ids([pad_id])))
    grouped = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return grouped.select(
        "sequence_id", padded.alias("ids"), F.col("pieces.length").alias("lengths")
    )
