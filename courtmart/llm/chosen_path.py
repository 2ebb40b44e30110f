"""Jaccard self-join on word shingles using the Chosen Path algorithm (Christiani, Pagh and Sivertsen, 2018).

Each set is embedded as a fixed-length signature of MinHash tokens. A bucket samples a few signature positions and
splits into one child per token found there, so similar sets tend to share a path while dissimilar sets separate early.
Buckets that are small, or too dense to split, are compared by brute force. All repetitions run together, and splitting
shuffles only IDs and paths; a text is shuffled only to the tiles where it has a candidate match.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtmart.llm.batches import (
    group_indices,
    splitmix64,
    rebatch_by_text_size,
    flatten_lists,
)
from courtmart.llm.frames import apply_to_tiles, row_key, broadcast_if_small
from courtmart.llm.links import TILE_SUMMARY_SCHEMA, cluster_nodes, summarize_tile
from courtmart.llm.shingles import (
    compute_minhash_signature,
    pairwise_intersection_sizes,
    build_shingle_sets,
)
from courtmart.operators.joins import join_lookup
from courtmart.operators.winners import first_per_key
from courtmart.scratch import Scratch, stored

_NUM_MINHASHES = 128
_LEVELS_PER_SHUFFLE = 2
# Once a bucket's mean similarity reaches this fraction of the threshold, further splitting would only duplicate it.
_DENSE_FRACTION = 0.75
_SKETCH_BITS = 8
_PAIRS_PER_BATCH = 16_384
_TILE_KEYS = ["path", "low", "high"]


@dataclass(frozen=True)
class ChosenPathJoin:
    """Configuration and executor-side steps for the similarity join."""

    threshold: float = 0.8
    shingle_words: int = 5
    # Minimum probability of finding a pair exactly at the threshold. Recall is higher for more similar pairs.
    recall: float = 0.9999
    # Buckets with at most this many sets are not split further.
    small_bucket: int = 64
    # Sets that still share a path after this many shuffles are mostly similar, and are compared tile by tile.
    max_shuffles: int = 3
    # Target slice size, in sets or shingles. A tile joins two slices of a bucket.
    slice_sets: int = 768
    slice_shingles: int = 500_000
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and self.min_agreement > 0
        ):
            raise ValueError(
                "the threshold must be well above 0 and at most 1, and the recall between 0 and 1"
            )

    @cached_property
    def _agreement_odds(self) -> np.ndarray:
        """Binomial distribution of the number of matching tokens for a pair at the threshold."""
        p = self.threshold
        return np.array(
            [
                math.comb(_NUM_MINHASHES, k) * p**k * (1 - p) ** (_NUM_MINHASHES - k)
                for k in range(_NUM_MINHASHES + 1)
            ],
            float,
        )

    @cached_property
    def min_agreement(self) -> int:
        """Minimum matching tokens for a pair to be verified on its texts. Uses 10% of the false-negative budget."""
        return int(
            np.searchsorted(np.cumsum(self._agreement_odds), (1 - self.recall) / 10)
        )

    @cached_property
    def runs(self) -> int:
        """Number of repetitions needed to reach the target recall, even for pairs that recurse to the maximum depth."""
        agreement = np.arange(_NUM_MINHASHES + 1)
        min_children, extra_child_prob = divmod(1 / self.threshold, 1)
        miss_prob = np.zeros(_NUM_MINHASHES + 1)
        for _ in range(self.max_shuffles * _LEVELS_PER_SHUFFLE):
            child_miss_prob = 1 - agreement / _NUM_MINHASHES * (1 - miss_prob)
            miss_prob = child_miss_prob**min_children * (
                1 - extra_child_prob + extra_child_prob * child_miss_prob
            )
        miss_prob[: self.min_agreement] = 1
        return next(
            runs
            for runs in count(1)
            if self._agreement_odds @ miss_prob**runs <= 1 - self.recall
        )

    def embed(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute the digest, size and MinHash signature of each text's shingle set."""
        multipliers = (
            splitmix64(
                np.arange(_NUM_MINHASHES, dtype=np.uint64) + np.uint64(self.seed << 32)
            ).astype(np.uint32)
            | 1
        )
        for batch in rebatch_by_text_size(batches):
            shingle_sets = build_shingle_sets(batch["text"], self.shingle_words)
            digests = [
                xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
            ]
            signatures = [
                compute_minhash_signature(shingles, multipliers).tobytes()
                for shingles in shingle_sets
            ]
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "digest": digests,
                    "size": [*map(len, shingle_sets)],
                    "tokens": signatures,
                }
            )

    def descend(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Extend each set's `paths` and attach a 1-bit MinHash sketch of a few of its tokens.

        A bucket has 1 / threshold children on average. Its path determines both the children and the sketched tokens.
        """
        min_children, extra_child_prob = divmod(1 / self.threshold, 1)
        for batch in batches:
            signatures = _to_signature_matrix(batch["tokens"], np.uint32)
            paths, counts = flatten_lists(batch["paths"])
            rows = group_indices(counts)[0]
            paths = paths.view(np.uint64)
            for _ in range(_LEVELS_PER_SHUFFLE):
                path_hashes = splitmix64(paths)
                parents, branches = group_indices(
                    int(min_children) + (path_hashes / 2.0**64 < extra_child_prob)
                )
                rows = rows[parents]
                branch_hashes = splitmix64(
                    path_hashes[parents] + branches.astype(np.uint64)
                )
                paths = splitmix64(
                    branch_hashes
                    ^ signatures[rows, branch_hashes % np.uint64(_NUM_MINHASHES)]
                )
            sketches = np.packbits(signatures & 1, axis=1).view(np.int8)
            columns = [
                paths.view(np.int64),
                sketches[rows, paths % np.uint64(_NUM_MINHASHES // _SKETCH_BITS)],
            ]
            nodes = batch.select(["node", "size"]).take(rows)
            yield pa.record_batch(
                nodes.columns + columns, ["node", "size", "path", "bits"]
            )

    def screen(self, tile: pa.Table) -> pa.Table:
        """Filter a tile to rows in a candidate pair, based on the agreement of their sketches (one byte per token)."""
        sketches = _to_signature_matrix(tile["sketch"], np.uint8)
        left, right = np.nonzero(_owned_pair_mask(tile))
        is_candidate = np.zeros(tile.num_rows, bool)
        for start in range(0, len(left), _PAIRS_PER_BATCH):
            a = left[start : start + _PAIRS_PER_BATCH]
            b = right[start : start + _PAIRS_PER_BATCH]
            is_match = (sketches[a] == sketches[b]).sum(axis=1) >= self.min_agreement
            is_candidate[a[is_match]] = is_candidate[b[is_match]] = True
        return tile.drop_columns("sketch").filter(is_candidate)

    def verify(self, tile: pa.Table) -> pa.Table:
        """Verify a tile's pairs by exact Jaccard similarity on the full texts and summarise the resulting links."""
        shingle_sets = build_shingle_sets(
            tile["text"].combine_chunks(), self.shingle_words
        )
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        left, right = np.nonzero(_owned_pair_mask(tile))
        intersections = pairwise_intersection_sizes(
            np.concatenate(shingle_sets), sizes
        )[left, right]
        is_similar = (
            intersections / (sizes[left] + sizes[right] - intersections)
            >= self.threshold
        )
        return summarize_tile(
            tile["node"].to_numpy(),
            tile["copies"].to_numpy(),
            left[is_similar],
            right[is_similar],
        )


def _to_signature_matrix(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(
        -1, _NUM_MINHASHES
    )


def _owned_pair_mask(tile: pa.Table) -> np.ndarray:
    """Return a mask of the pairs assigned to this tile: those across its two slices that share no `earlier` bucket."""
    slices = tile["slice"].to_numpy()
    spans_slices = (slices[:, None] != slices) | (tile["low"][0] == tile["high"][0])
    return np.triu(
        spans_slices
        & (pairwise_intersection_sizes(*flatten_lists(tile["earlier"])) == 0),
        1,
    )


def near_duplicates(
    docs: DataFrame, join: ChosenPathJoin = ChosenPathJoin()
) -> DataFrame:
    """Cluster near-duplicates and return `doc_id`, `class_id`, `n_links` and `kept` for each row of `docs`.

    Two rows are linked if their sets of lowercased word shingles are equal, or are found to have a Jaccard similarity
    of at least the threshold; there are no false positives. `n_links` counts directly linked rows, `class_id` is the
    smallest ID in the connected component (nulls first), and `kept` marks the component's representative.

    Null texts and texts without words are never linked. Fully duplicated rows link to each other like any other exact
    match. Other columns are ignored, and empty input returns no rows.
    """
    return _cluster_documents(docs, join).selectExpr(
        "key.doc_id", "leader.doc_id AS class_id", "n_links", "key = leader AS kept"
    )


def deduplicate_documents(
    docs: DataFrame, join: ChosenPathJoin = ChosenPathJoin()
) -> DataFrame:
    """Keep exactly one row per `near_duplicates` cluster, with all its columns, even if that row is duplicated."""
    key_counts_df = (
        _cluster_documents(docs, join)
        .groupBy("key", F.expr("key = leader AS leads"))
        .count()
    )
    duplicate_keys_df = stored(
        key_counts_df.filter("NOT leads OR count > 1").select("key", "leads")
    )
    keyed_df = docs.select(row_key().alias("key"), F.struct("*").alias("row"))
    deduped_df = keyed_df.join(
        broadcast_if_small(duplicate_keys_df), "key", "left_anti"
    )
    if not (duplicate_leaders_df := duplicate_keys_df.filter("leads")).isEmpty():
        deduped_df = deduped_df.union(
            first_per_key(
                keyed_df.join(
                    broadcast_if_small(duplicate_leaders_df), "key", "left_semi"
                ),
                ["key"],
                ["key"],
            )
        )
    return deduped_df.select("row.*")


def _cluster_documents(docs: DataFrame, join: ChosenPathJoin) -> DataFrame:
    """Return each row's `key`, `n_links` and `leader` (the key of its cluster's representative)."""
    texts_df = docs.select(row_key().alias("key"), "text")
    with Scratch(docs.sparkSession) as scratch:
        embedded_df = scratch.save(
            texts_df.mapInArrow(join.embed, _embedded_schema(texts_df))
        )
        by_digest = embedded_df.filter("size > 0").groupBy("digest", "size", "tokens")
        nodes_df = by_digest.agg(
            F.min("key").alias("first"), F.count("*").alias("copies")
        )
        nodes_df = scratch.save(
            nodes_df.withColumn("node", F.monotonically_increasing_id())
        )

        tiles_df = _assign_tiles(nodes_df, _build_leaf_buckets(nodes_df, join, scratch))
        candidates_df = scratch.save(
            apply_to_tiles(
                tiles_df, _TILE_KEYS, join.screen, tiles_df.drop("sketch").schema
            )
        )

        candidate_keys_df = nodes_df.join(
            candidates_df, "node", "left_semi"
        ).selectExpr("first AS key", "node", "copies")
        node_texts_df = first_per_key(
            texts_df.join(
                broadcast_if_small(scratch.save(candidate_keys_df)), "key"
            ).drop("key"),
            ["node"],
            ["node"],
        )
        tile_texts_df = candidates_df.join(node_texts_df.hint("merge"), "node")
        summaries_df = scratch.save(
            apply_to_tiles(tile_texts_df, _TILE_KEYS, join.verify, TILE_SUMMARY_SCHEMA)
        )

        clusters_df = join_lookup(
            embedded_df.select("key", "digest"),
            cluster_nodes(nodes_df, summaries_df),
            ["digest"],
        )
        return stored(
            clusters_df.selectExpr(
                "key",
                "coalesce(n_links, 0) AS n_links",
                "coalesce(leader, key) AS leader",
            )
        )


def _embedded_schema(texts_df: DataFrame) -> str:
    return f"key {texts_df.schema['key'].dataType.simpleString()}, digest binary, size long, tokens binary"


def _estimate_mean_similarity() -> Column:
    """Estimate a bucket's mean similarity from bit sums. Sets with similarity J match on a bit with probability (1 + J) / 2."""
    bit_biases = (
        2 * F.sum(F.getbit("bits", F.lit(bit))) / F.count("*") - 1
        for bit in range(_SKETCH_BITS)
    )
    return sum(bias**2 for bias in bit_biases) / _SKETCH_BITS


def _build_leaf_buckets(
    nodes_df: DataFrame, join: ChosenPathJoin, scratch: Scratch
) -> DataFrame:
    """Return the `node`s of each leaf bucket (`path`) to compare, and the number of `slices` to split it into."""
    roots = F.array(
        *(F.xxhash64(F.lit(join.seed), F.lit(run)) for run in range(join.runs))
    )
    frontier_df = nodes_df.withColumn("paths", roots)
    leaf_dfs = []
    for num_shuffles in range(1, join.max_shuffles + 1):
        frontier_df = frontier_df.select("node", "size", "tokens", "paths")
        entries_df = scratch.save(
            frontier_df.mapInArrow(
                join.descend, "node long, size long, path long, bits byte"
            )
        )
        slices_needed = F.greatest(
            F.count("*") / join.slice_sets, F.sum("size") / join.slice_shingles
        )
        buckets_df = entries_df.groupBy("path").agg(
            F.count("*").alias("sets"),
            F.least(F.ceil(slices_needed), F.count("*")).alias("slices"),
            F.bit_xor(F.xxhash64("node")).alias("membership"),
            F.min("node").alias("least_node"),
            (_estimate_mean_similarity() >= _DENSE_FRACTION * join.threshold).alias(
                "is_dense"
            ),
        )
        is_leaf = (
            (F.col("sets") <= join.small_bucket)
            | F.col("is_dense")
            | F.lit(num_shuffles == join.max_shuffles)
        )
        buckets_df = buckets_df.filter("sets > 1").withColumn(
            "open_path", F.when(~is_leaf, F.col("path"))
        )
        # Near-duplicates collide on many paths, so deduplicate leaves that have the same members.
        buckets_df = buckets_df.groupBy(
            "membership", "least_node", "slices", "open_path"
        ).agg(F.min("path").alias("path"))
        bucket_status_df = buckets_df.select(
            "path", "slices", F.isnull("open_path").alias("is_leaf")
        )
        assignments_df = scratch.save(
            entries_df.select("node", "path").join(bucket_status_df, "path")
        )
        leaf_dfs.append(assignments_df.filter("is_leaf"))
        if (non_leaf_df := assignments_df.filter("NOT is_leaf")).isEmpty():
            break
        frontier_df = (
            non_leaf_df.groupBy("node")
            .agg(F.collect_list("path").alias("paths"))
            .join(nodes_df, "node")
        )
    return reduce(DataFrame.union, leaf_dfs)


def _assign_tiles(nodes_df: DataFrame, leaves_df: DataFrame) -> DataFrame:
    """Replicate each node to every tile of its slice, with its sketch and the `earlier` buckets that contain it."""

    @F.arrow_udf("binary")
    def build_sketch(signatures: pa.Array) -> pa.Array:
        return pa.array(
            map(bytes, _to_signature_matrix(signatures, np.uint32).astype(np.uint8)),
            pa.binary(),
        )

    node_leaves_df = leaves_df.groupBy("node").agg(
        F.sort_array(F.collect_list(F.struct("path", "slices"))).alias("leaves")
    )
    sketches_df = node_leaves_df.join(
        nodes_df.select("node", build_sketch("tokens").alias("sketch")), "node"
    )
    node_slice = F.pmod(F.xxhash64("node"), F.col("leaf.slices"))
    other_slice = F.explode(F.sequence(F.lit(0).cast("long"), F.col("leaf.slices") - 1))
    return (
        sketches_df.select("*", F.posexplode("leaves").alias("place", "leaf"))
        .select("*", node_slice.alias("slice"), other_slice.alias("other"))
        .select(
            "leaf.path",
            F.least("slice", "other").alias("low"),
            F.greatest("slice", "other").alias("high"),
            "slice",
            "node",
            F.slice("leaves.path", 1, F.col("place")).alias("earlier"),
            "sketch",
        )
    )
