"""Sharding on a consistent-hash ring with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018)."""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtmart.llm.batches import group_indices, splitmix64
from courtmart.llm.frames import row_hash, assign_shuffled_positions
from courtmart.scratch import stored

_FLOW_COLUMNS = ["arc", "first_rank", "end_rank", "shard", "first_slot"]


def build_hash_ring(
    num_shards: int, virtual_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted virtual node positions and their shard ids. Adding a shard does not move existing nodes."""
    shard_ids, replicas = group_indices(np.full(num_shards, virtual_nodes))
    positions = splitmix64((shard_ids << 32 | replicas).astype(np.uint64)).view(
        np.int64
    )
    order = np.argsort(positions)
    return positions[order], shard_ids[order]


def assign_shards(
    df: DataFrame,
    key: Column | str,
    num_shards: int,
    slack: float = 0.0,
    virtual_nodes: int = 256,
) -> DataFrame:
    """Add or replace the `shard` and `slot` columns. Slots are consecutive from 0 within each shard.

    Each row is assigned to the first virtual node clockwise from the hash of its `key` whose shard is not full.
    `slack` is the fraction by which a shard may exceed the mean size; at 0, row counts differ by at most one. Rows with
    the same key, including null, are co-located unless their shard fills up, so even a hot key cannot cause skew.
    Adding a shard reassigns little more than the new shard's share of the rows.

    The result is deterministic. A `doc_id` column is required but may be null. Duplicate rows each get a slot, and
    empty input returns no rows. Only one count per virtual node is collected to the driver.
    """
    if num_shards < 1 or slack < 0:
        raise ValueError("there must be a shard, and slack cannot be negative")
    positions, shard_ids = build_hash_ring(num_shards, virtual_nodes)

    @F.arrow_udf("long")
    def find_next_node(hashes: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(positions, hashes.to_numpy()) % len(positions))

    hashed_df = df.select(
        "doc_id",
        F.xxhash64(key).alias("hash"),
        row_hash().alias("tie"),
        F.struct("*").alias("row"),
    )
    staged_df = stored(hashed_df.withColumn("arc", find_next_node("hash")))
    flows = _plan_shard_flows(
        dict(staged_df.groupBy("arc").count().collect()),
        shard_ids.tolist(),
        num_shards,
        slack,
    )

    ranked_df = assign_shuffled_positions(staged_df, "arc", ["doc_id", "tie"], F.lit(1))
    # Safe to broadcast: each flow empties an arc or fills a shard, so the ring size bounds the number of flows.
    assigned_df = ranked_df.join(
        F.broadcast(df.sparkSession.createDataFrame(flows)), "arc"
    )
    assigned_df = assigned_df.filter("first_rank <= position AND position < end_rank")
    slot = F.col("first_slot") + F.col("position") - F.col("first_rank")
    row = (
        F.col("row")
        .withField("shard", F.col("shard").cast("int"))
        .withField("slot", slot)
    )
    return assigned_df.select(row.alias("row")).select("row.*")


def _plan_shard_flows(
    arc_counts: Mapping[int, int], shard_ids: list[int], num_shards: int, slack: float
) -> pa.Table:
    """Map ranges of row ranks in each arc to ranges of shard slots.

    Every arc tries its own node before any arc advances to the next, so only a shard's overflow is reassigned.
    """
    total = sum(arc_counts.values())
    base_size, extra = divmod(total, num_shards)
    capacity = [
        max(base_size + (shard < extra), math.floor((1 + slack) * total / num_shards))
        for shard in range(num_shards)
    ]
    flows, loads, pending, hops = (
        [],
        [0] * num_shards,
        dict(sorted(arc_counts.items())),
        0,
    )
    while pending:
        for arc, remaining in pending.items():
            shard = shard_ids[(arc + hops) % len(shard_ids)]
            if assigned := min(remaining, capacity[shard] - loads[shard]):
                flows.append(
                    (
                        arc,
                        arc_counts[arc] - remaining,
                        arc_counts[arc] - remaining + assigned,
                        shard,
                        loads[shard],
                    )
                )
                loads[shard] += assigned
                pending[arc] -= assigned
        pending, hops = {
            arc: remaining for arc, remaining in pending.items() if remaining
        }, hops + 1
    return pa.table(
        list(np.array(flows, np.int64).reshape(-1, len(_FLOW_COLUMNS)).T), _FLOW_COLUMNS
    )


def write_shards(
    assigned_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write a new Parquet dataset partitioned by shard, keeping each range of `rows_per_file` slots in order."""
    slot_bucket = F.floor(F.col("slot") / rows_per_file)
    sorted_df = assigned_df.repartition("shard", slot_bucket).sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").option(
        "maxRecordsPerFile", rows_per_file
    ).parquet(path)
