"""Brute-force reference implementation of connected components."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable


def find_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[tuple]:
    """Return (node, degree, root, is_root) for each node, where root is the smallest node ID in its component."""
    labels, degrees = list(range(num_nodes)), Counter()
    for src, dst in edges:
        degrees.update((src, dst))
        min_label, max_label = sorted((labels[src], labels[dst]))
        if min_label != max_label:
            labels = [min_label if label == max_label else label for label in labels]
    return [
        (node, degrees[node], label, node == label) for node, label in enumerate(labels)
    ]
