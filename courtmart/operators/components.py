"""Distributed connected components for graphs of any size and topology."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtmart.scratch import Scratch, checkpoint_eagerly

# A high-degree node takes its minimum neighbour's label, so reusing the hash order merges all its other neighbours
# into it in the next iteration.
_STEPS_PER_ORDER = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every `node` of the undirected edges `(a, b)` with a `component`. Nodes with only self-loops are omitted.

    Each iteration merges every node into the minimum of itself and its neighbours, ordered by hash. The graph shrinks by
    a constant fraction with each new order, even if it is one long path (Bögeholz, Brand and Todor, "In-database connected
    component analysis", 2020). Iterations use only aggregations and joins, so high-degree nodes are not a bottleneck.
    """
    with Scratch(edges.sparkSession) as scratch:
        symmetric_edges = F.array(
            F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
        )
        edges = scratch.save(edges.filter("a != b").select(F.inline(symmetric_edges)))
        mappings: list[DataFrame] = []
        while not mappings or not edges.isEmpty():
            mappings.append(
                scratch.save(
                    _find_min_neighbours(edges, order=len(mappings) // _STEPS_PER_ORDER)
                )
            )
            edges = scratch.save(_contract_edges(edges, mappings[-1]))

        labels = mappings.pop()
        for mapping in reversed(mappings):
            joined = mapping.join(
                labels.toDF("component", "final"), "component", "left"
            )
            labels = joined.selectExpr(
                "node", "coalesce(final, component) AS component"
            )
        return checkpoint_eagerly(labels)


def _find_min_neighbours(edges: DataFrame, order: int) -> DataFrame:
    def build_sort_key(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(order), node_col).alias("rank"),
            F.col(node_col).alias("node"),
        )

    min_neighbour = F.min(F.least(build_sort_key("a"), build_sort_key("b")))
    return edges.groupBy(F.col("a").alias("node")).agg(
        min_neighbour["node"].alias("component")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    relabeled_edges = edges.join(mapping.toDF("a", "new_a"), "a").join(
        mapping.toDF("b", "new_b"), "b"
    )
    return (
        relabeled_edges.filter("new_a != new_b")
        .selectExpr("new_a AS a", "new_b AS b")
        .distinct()
    )
