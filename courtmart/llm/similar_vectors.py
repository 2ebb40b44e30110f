"""Near-duplicate embedding detection using a self-join over a product-quantised inverted index (IVF-PQ)."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtmart.llm.batches import group_indices, flatten_lists
from courtmart.llm.frames import apply_to_tiles, repartition_by_keys
from courtmart.llm.links import TILE_SUMMARY_SCHEMA, cluster_nodes, summarize_tile
from courtmart.llm.quantiser import Quantiser, to_unit_vectors
from courtmart.operators.joins import join_lookup
from courtmart.scratch import Scratch, stored

_TILE_KEYS = ["list_no", "width", "entry_slice", "query_slice"]
_ROWS_PER_BATCH = 1024
_SAMPLE_PER_LIST = 16
# Allows for rounding error in the single-precision distance tables.
_ROUNDING_TOLERANCE = 1e-4


@dataclass(frozen=True)
class VectorIndex:
    """Configuration for the similarity self-join."""

    threshold: float = 0.95
    # Target recall for pairs exactly at the threshold. Determines how many inverted lists are probed.
    recall: float = 0.999
    subspaces: int = 16
    # Maximum number of scalar values in the training sample, the only vectors collected to the driver. The index uses
    # sqrt(row count) inverted lists, capped by what the sample supports; increase this for billions of rows.
    sample_values: int = 1 << 22
    # Approximate number of list entries, and of queries, compared in each tile.
    slice_vectors: int = 1024


def find_near_duplicate_vectors(
    vectors_df: DataFrame, index: VectorIndex = VectorIndex()
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each row of `vectors_df` (`vec_id`, `embedding`).

    Every distinct vector is both indexed and used as a query. Candidates are selected by PQ distance, allowing for
    each code's quantisation error, then verified by exact cosine similarity in double precision. No link is therefore
    below the threshold, and a link is only missed if neither vector probes the other's list. `component_id` is the
    minimum id in the connected component.

    Null, empty and zero vectors, and those with a null or non-finite element, have no links. Vectors of different
    dimensions are never linked. Duplicate rows are linked like any identical vectors, and a null id is the minimum
    only if the component has no other id. Other columns are ignored, and empty input returns no rows.
    """
    digest = F.struct(
        F.xxhash64("embedding").alias("high"),
        F.xxhash64(F.lit(1), "embedding").alias("low"),
    )
    hashed_df = vectors_df.select("vec_id", "embedding").withColumn(
        "digest", F.when(_is_valid_embedding(), digest)
    )
    with Scratch(vectors_df.sparkSession) as scratch:
        grouped = hashed_df.filter("digest IS NOT NULL").groupBy("digest", "embedding")
        nodes_df = grouped.agg(
            F.min("vec_id").alias("first"), F.count("*").alias("copies")
        )
        nodes_df = scratch.save(
            nodes_df.withColumn("node", F.monotonically_increasing_id())
        )
        clusters_df = cluster_nodes(
            nodes_df, scratch.save(_search_all_tiles(nodes_df, index, scratch))
        )
        result_df = join_lookup(
            hashed_df.drop("embedding"), clusters_df, ["digest"]
        ).selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(leader, vec_id) AS component_id",
        )
        return stored(result_df.withColumn("kept", F.expr("vec_id <=> component_id")))


def measure_recall(
    vectors_df: DataFrame, result_df: DataFrame, threshold: float, queries: int = 2048
) -> float:
    """Estimate the link recall of `result_df` against a brute-force search for a sample of `queries` rows.

    Returns 1 if the sampled rows have no true links. Ids must be unique.
    """
    valid_df = vectors_df.select("vec_id", "embedding").filter(_is_valid_embedding())
    if (dim := _get_most_common_dimension(valid_df)) is None:
        return 1.0
    valid_df = valid_df.filter(F.size("embedding") == dim)
    sample_df = valid_df.orderBy(F.xxhash64("vec_id")).limit(queries)
    query_table = (
        result_df.join(F.broadcast(sample_df), "vec_id")
        .select("embedding", "n_links")
        .toArrow()
    )
    queries_bc = vectors_df.sparkSession.sparkContext.broadcast(
        to_unit_vectors(*flatten_lists(query_table["embedding"]), dim)
    )

    def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            similarities = (
                to_unit_vectors(*flatten_lists(batch["embedding"]), dim)
                @ queries_bc.value.T
            )
            yield pa.record_batch({"close": [int((similarities >= threshold).sum())]})

    num_matches = (
        valid_df.select("embedding")
        .mapInArrow(count_matches, "close long")
        .agg(F.sum("close"))
        .first()[0]
    )
    num_true_links = num_matches - query_table.num_rows
    return (
        pc.sum(query_table["n_links"]).as_py() / num_true_links
        if num_true_links > 0
        else 1.0
    )


def _is_valid_embedding() -> Column:
    all_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    return all_finite & F.exists("embedding", lambda value: value != 0)


def _get_most_common_dimension(vectors_df: DataFrame) -> int | None:
    return vectors_df.agg(F.mode(F.size("embedding"), deterministic=True)).first()[0]


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, _ROWS_PER_BATCH)
        for batch in batches
        for start in range(0, len(batch), _ROWS_PER_BATCH)
    )


def _fit_quantiser(nodes_df: DataFrame, dim: int, index: VectorIndex) -> Quantiser:
    shuffled_df = (
        nodes_df.filter(F.size("embedding") == dim)
        .orderBy("digest")
        .select("embedding")
    )
    sample = to_unit_vectors(
        *flatten_lists(
            shuffled_df.limit(max(1, index.sample_values // dim)).toArrow()["embedding"]
        ),
        dim,
    )
    num_lists = max(
        1, min(math.isqrt(nodes_df.count()), len(sample) // _SAMPLE_PER_LIST)
    )
    return Quantiser.fit(
        sample, num_lists, index.subspaces, index.threshold, index.recall
    )


def _search_all_tiles(
    nodes_df: DataFrame, index: VectorIndex, scratch: Scratch
) -> DataFrame:
    """Search every tile for similar pairs and return the tile summaries."""
    spark = nodes_df.sparkSession
    if (dim := _get_most_common_dimension(nodes_df)) is None:
        return spark.range(0).selectExpr("id AS node", "id AS links", "id AS root")
    # Broadcast only the quantiser's arrays, since executors may not be able to import the class.
    quantiser_bc = spark.sparkContext.broadcast(
        vars(_fit_quantiser(nodes_df, dim, index))
    )
    encoded_df = scratch.save(
        _encode_vectors(
            repartition_by_keys(nodes_df.select("node", "copies", "embedding"), "node"),
            quantiser_bc,
        )
    )

    def search_tile(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, Quantiser(**quantiser_bc.value), index.threshold)

    return apply_to_tiles(
        _assign_tiles(encoded_df, index.slice_vectors),
        _TILE_KEYS,
        search_tile,
        TILE_SUMMARY_SCHEMA,
    )


def _encode_vectors(nodes_df: DataFrame, quantiser_bc: Broadcast[dict]) -> DataFrame:
    encoding_schema = StructType.fromDDL("lists array<long>, code binary, error double")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        quantiser = Quantiser(**quantiser_bc.value)
        for batch in _split_batches(batches):
            probe_lists, codes, errors = quantiser.encode(
                to_unit_vectors(*flatten_lists(batch["embedding"]), quantiser.width)
            )
            columns = [probe_lists, pa.array(map(bytes, codes)), errors]
            yield pa.record_batch(
                batch.columns + columns, batch.schema.names + encoding_schema.names
            )

    return nodes_df.mapInArrow(
        encode, StructType(nodes_df.schema.fields + encoding_schema.fields)
    )


def _assign_tiles(encoded_df: DataFrame, slice_size: int) -> DataFrame:
    """Replicate each vector to the tiles where it is an entry, a query or both. Large lists span a grid of tiles."""
    probes_df = encoded_df.select("*", F.posexplode("lists").alias("probe", "list_no"))
    # Safe to broadcast: one row per inverted list, and there are fewer lists than sampled vectors.
    grids_df = probes_df.groupBy("list_no").agg(
        F.ceil(F.count_if(F.col("probe") == 0) / slice_size).alias("entry_slices"),
        F.ceil(F.count("*") / slice_size).alias("query_slices"),
    )
    entry_slice, query_slice = (
        F.pmod(F.xxhash64(F.lit(name), "node"), F.col(name))
        for name in grids_df.columns[1:]
    )

    def build_tile_key(entry: Column, query: Column) -> Column:
        return F.struct(entry.alias("entry_slice"), query.alias("query_slice"))

    def list_slice_ids(count_col: str) -> Column:
        return F.sequence(F.lit(0).cast("long"), F.col(count_col) - 1)

    is_primary_list = F.col("probe") == 0
    query_tiles = F.transform(
        list_slice_ids("entry_slices"), lambda entry: build_tile_key(entry, query_slice)
    )
    entry_tiles = F.transform(
        list_slice_ids("query_slices"), lambda query: build_tile_key(entry_slice, query)
    )
    is_entry = is_primary_list & (F.col("entry_slice") == entry_slice)
    return (
        probes_df.join(F.broadcast(grids_df.filter("entry_slices > 0")), "list_no")
        .select(
            "*",
            F.inline(
                F.when(
                    is_primary_list, F.array_union(query_tiles, entry_tiles)
                ).otherwise(query_tiles)
            ),
        )
        .withColumns(
            {
                "width": F.size("embedding"),
                "is_query": F.col("query_slice") == query_slice,
            }
        )
        .withColumn("entry", F.when(is_entry, F.struct("lists", "code", "error")))
        .select(
            *_TILE_KEYS,
            "node",
            "copies",
            "embedding",
            F.col("lists")[0].alias("home"),
            "is_query",
            "entry",
        )
    )


def _search_tile(tile: pa.Table, quantiser: Quantiser, threshold: float) -> pa.Table:
    node_ids, copy_counts, primary_lists = (
        tile[name].to_numpy() for name in ("node", "copies", "home")
    )
    entries = np.flatnonzero(tile["entry"].is_valid())
    queries = np.flatnonzero(tile["is_query"])
    if not len(entries) or not len(queries):
        return summarize_tile(node_ids, copy_counts, entries[:0], queries[:0])
    probe_lists, codes, errors = tile["entry"].drop_null().flatten()
    codes = np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(
        len(entries), -1
    )
    values, dims = flatten_lists(tile["embedding"])
    vectors = to_unit_vectors(values, dims, dims[0])
    resized = (
        vectors
        if dims[0] == quantiser.width
        else to_unit_vectors(values, dims, quantiser.width)
    )

    # By the triangle inequality, a true neighbour's code is within the search radius plus its quantisation error.
    max_sq_dist = (
        math.sqrt(2 - 2 * threshold) + errors.to_numpy()
    ) ** 2 + _ROUNDING_TOLERANCE
    candidates = (
        quantiser.squared_distances(tile["list_no"][0].as_py(), codes, resized[queries])
        <= max_sq_dist[:, None]
    )

    # Vectors that probe each other's list are compared twice; keep only the pair whose query has the lower node id.
    is_probed = np.zeros((len(entries), len(quantiser.centroids)), bool)
    list_ids, probe_counts = flatten_lists(probe_lists)
    is_probed[group_indices(probe_counts)[0], list_ids] = True
    candidates &= (node_ids[queries] < node_ids[entries, None]) | ~is_probed[
        :, primary_lists[queries]
    ]

    row_mask = candidates.any(axis=1)
    col_mask = candidates.any(axis=0)
    entries = entries[row_mask]
    queries = queries[col_mask]
    left, right = np.nonzero(
        candidates[row_mask][:, col_mask]
        & (vectors[entries] @ vectors[queries].T >= threshold)
    )
    return summarize_tile(node_ids, copy_counts, entries[left], queries[right])
