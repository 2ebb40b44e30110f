from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from courtmart.llm.sharding import assign_shards, build_hash_ring, write_shards
from tests.llm.corpus import documents, make_edge_case_documents
from tests.support import assert_same_rows


def count_rows_per_shard(rows) -> Counter:
    """Return the row count per shard, asserting that its slots are contiguous."""
    counts = Counter(row.shard for row in rows)
    assert {(row.shard, row.slot) for row in rows} == {
        (shard, slot) for shard in counts for slot in range(counts[shard])
    }
    return counts


def test_shards_are_balanced_despite_key_skew(spark):
    df = spark.range(6007).selectExpr("id AS doc_id", "if(id % 3 = 0, 0, id) AS key")
    assignments = assign_shards(df, "key", 24).collect()
    assert sorted(count_rows_per_shard(assignments).values()) == [250] * 17 + [251] * 7
    assert_same_rows(assign_shards(df.repartition(3), "key", 24), assignments)


def test_assignment_skips_only_full_shards_and_colocates_equal_keys(spark):
    df = (
        spark.range(4000)
        .selectExpr("id AS doc_id", "id DIV 2 AS key")
        .withColumn("hash", F.xxhash64("key"))
    )
    assignments = assign_shards(df, "key", 8, slack=0.02, virtual_nodes=16).collect()
    (positions, owners), counts = build_hash_ring(8, 16), count_rows_per_shard(
        assignments
    )
    assert max(counts.values()) == 510
    for row in assignments:
        probe_order = np.roll(owners, -np.searchsorted(positions, row.hash)).tolist()
        assert all(
            counts[skipped_shard] == 510
            for skipped_shard in probe_order[: probe_order.index(row.shard)]
        )
    assert len({(row.key, row.shard) for row in assignments}) < 2100


def test_adding_a_shard_reassigns_few_rows(spark):
    df = spark.range(20_000).toDF("doc_id")
    before, after = (
        set(assign_shards(df, "doc_id", num_shards).drop("slot").collect())
        for num_shards in (24, 25)
    )
    assert len(after - before) < 0.12 * len(before)


def test_edge_case_rows_are_written_once_with_all_columns(spark, tmp_path):
    docs = make_edge_case_documents(spark)
    write_shards(assign_shards(docs, "text", 5), str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(count_rows_per_shard(written_df.collect()).values()) == [
        2,
        2,
        2,
        3,
        3,
    ]
    assert_same_rows(written_df.drop("shard", "slot"), docs.drop("shard", "slot"))
    assert assign_shards(documents(spark, []), "text", 5).isEmpty()
