"""Cluster the rows linked by a similarity join without materializing the full edge list.

Identical rows are first collapsed into one `node` with a `copies` count. Each pair of nodes is compared in at most
one tile of bounded size, and a tile emits one row per linked node, regardless of how many links it contains.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtmart.operators.components import connected_components
from courtmart.operators.joins import join_lookup
from courtmart.scratch import stored

TILE_SUMMARY_SCHEMA = "node long, links long, root long"


def summarize_tile(
    nodes: np.ndarray, copies: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.Table:
    """Return each linked node's copy-weighted degree and smallest connected node, given `left`-`right` row pairs."""
    link_counts = np.bincount(left, copies[right], len(nodes)) + np.bincount(
        right, copies[left], len(nodes)
    )
    order = np.argsort(nodes)
    roots = np.argsort(order)
    while (roots[left] != roots[right]).any():
        min_roots = np.minimum(roots[left], roots[right])
        max_roots = np.maximum(roots[left], roots[right])
        np.minimum.at(roots, order[max_roots], min_roots)
        roots = roots[order[roots]]
    return pa.table(
        {
            "node": nodes,
            "links": link_counts.astype(np.int64),
            "root": nodes[order[roots]],
        }
    ).filter(link_counts > 0)


def cluster_nodes(nodes_df: DataFrame, summaries_df: DataFrame) -> DataFrame:
    """Cluster materialized nodes (`node`, `digest`, `copies`, `first`) and return `digest`, `n_links` and `leader`.

    `n_links` includes the node's other copies. `leader` is the minimum `first` in the node's connected component.
    """
    link_counts_df = summaries_df.groupBy("node").agg(F.sum("links").alias("links"))
    components_df = connected_components(
        summaries_df.selectExpr("node AS a", "root AS b").distinct()
    )
    labelled_df = stored(
        nodes_df.join(
            link_counts_df.join(components_df, "node"), "node", "left"
        ).selectExpr(
            "digest",
            "first",
            "copies - 1 + coalesce(links, 0) AS n_links",
            "coalesce(component, node) AS component",
        )
    )
    leaders_df = labelled_df.groupBy("component").agg(F.min("first").alias("leader"))
    return join_lookup(labelled_df, leaders_df, ["component"], "inner").select(
        "digest", "n_links", "leader"
    )
