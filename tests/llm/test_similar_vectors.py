from __future__ import annotations

import math

import numpy as np
import pytest

from courtmart.llm.quantiser import Quantiser
from courtmart.llm.similar_vectors import (
    VectorIndex,
    measure_recall,
    find_near_duplicate_vectors,
)
from tests.llm.graphs import find_connected_components
from tests.support import assert_same_rows, make_df

COLUMNS = "vec_id long, embedding array<double>, digest string, node string"


def brute_force_clusters(points: np.ndarray) -> list[tuple]:
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    return find_connected_components(
        len(points),
        np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= 0.95, 1)).tolist(),
    )


def test_oversized_inverted_list_is_tiled_and_links_are_counted_once(spark):
    rng = np.random.default_rng(1)
    base_points = rng.normal(size=(400, 32))
    dense_cluster = base_points[0] + rng.normal(0, 0.12, (200, 32))
    points = rng.permutation(
        np.vstack(
            [base_points, dense_cluster, base_points[:30], 3 * base_points[20:60]]
        )
    )
    clusters_df = find_near_duplicate_vectors(
        make_df(spark, COLUMNS, enumerate(points.tolist())),
        VectorIndex(slice_vectors=60),
    )
    assert_same_rows(clusters_df, brute_force_clusters(points))


def test_finds_pairs_near_threshold_without_false_positives(spark):
    rng = np.random.default_rng(2)
    base_points = rng.normal(size=(1500, 64))
    points = np.vstack(
        [base_points, base_points + rng.normal(0, 0.33, base_points.shape)]
    )
    vectors_df = make_df(spark, COLUMNS, enumerate(points.tolist()))
    clusters_df = find_near_duplicate_vectors(vectors_df)
    links, true_links = (
        np.array([row[1] for row in sorted(rows)])
        for rows in (clusters_df.collect(), brute_force_clusters(points))
    )
    assert (
        1000 < true_links.sum() < 2000
        and (links <= true_links).all()
        and links.sum() >= 0.99 * true_links.sum()
    )
    assert measure_recall(vectors_df, clusters_df, 0.95, queries=3000) == pytest.approx(
        links.sum() / true_links.sum()
    )


def test_probes_few_lists_but_covers_all_pairs_in_dense_cluster():
    rng = np.random.default_rng(3)
    points = rng.normal(size=(9000, 64))
    in_cluster = rng.random(9000) < 1 / 3
    points[in_cluster] = rng.normal(size=64) + 0.1 * points[in_cluster]
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    probed_lists = Quantiser.fit(points, 95, 4, 0.95, 0.999).encode(points)[0]
    cluster_probes = probed_lists.filter(in_cluster).to_pylist()
    primary_lists = {probes[0] for probes in cluster_probes}
    assert all(primary_lists <= set(probes) for probes in cluster_probes)
    assert len(probed_lists.flatten()) < 4 * len(points)


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (22, [1.0, 1.0, 0.0]),
        (23, [2.0, 2.0, 0.1]),
    ]
    rows += [(24, [1.0, -1.0]), (24, [1.0, -1.0]), (None, [-1.0, 0.0])]
    linked = [
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 1, 22, True),
        (23, 1, 22, False),
        *[(24, 1, 24, True)] * 2,
    ]
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in (*range(len(invalid_vectors)), None)
    ]
    assert_same_rows(
        find_near_duplicate_vectors(make_df(spark, COLUMNS, rows)), linked + singletons
    )
    assert find_near_duplicate_vectors(make_df(spark, COLUMNS, [])).isEmpty()
