"""An inverted-file product quantiser (IVF-PQ; Jégou, Douze and Schmid, 2011), fitted on a bounded sample."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from courtmart.llm.batches import group_indices, unflatten_lists, group_offsets

_CODEBOOK_SIZE = 256
_ROWS_PER_BATCH = 1024
_KMEANS_ITERATIONS = 8
_POINTS_PER_CENTRE = 64
_CALIBRATION_PAIRS = 4096


def to_unit_vectors(values: np.ndarray, sizes: np.ndarray, width: int) -> np.ndarray:
    """L2-normalise flattened non-zero vectors as float64, then truncate or zero-pad them to `width`.

    Truncation and padding never increase the distance between vectors.
    """
    rows, columns = group_indices(sizes)
    values = values.astype(np.float64)
    # Scale by the largest component first to avoid overflow or underflow when squaring.
    values /= np.maximum.reduceat(np.abs(values), group_offsets(sizes))[rows]
    values /= np.sqrt(np.add.reduceat(values**2, group_offsets(sizes)))[rows]
    matrix = np.zeros((len(sizes), width))
    in_bounds = columns < width
    matrix[rows[in_bounds], columns[in_bounds]] = values[in_bounds]
    return matrix


def _distance_scores(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return half the squared distance from each point (rows) to each centre, omitting the per-point constant."""
    return (centres**2).sum(axis=1) / 2 - points @ centres.T


def _find_nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centre for each point."""
    batches = np.split(points, range(_ROWS_PER_BATCH, len(points), _ROWS_PER_BATCH))
    return np.concatenate(
        [_distance_scores(batch, centres).argmin(axis=1) for batch in batches]
    )


def _boundary_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return each point's distance to the bisecting hyperplane between its nearest centre and each centre."""
    scores = _distance_scores(points, centres)
    nearest = centres[scores.argmin(axis=1)]
    squared_spacing = 2 * _distance_scores(nearest, centres) + (nearest**2).sum(
        axis=1, keepdims=True
    )
    return (scores - scores.min(axis=1, keepdims=True)) / np.sqrt(
        np.maximum(squared_spacing, 1e-24)
    )


def _l2_normalize(points: np.ndarray) -> np.ndarray:
    return points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1e-12)


def _fit_kmeans(points: np.ndarray, num_clusters: int) -> np.ndarray:
    """Run k-means and return the cluster centres. `points` must already be in random order."""
    points = points[: num_clusters * _POINTS_PER_CENTRE]
    centres = points[:num_clusters].copy()
    for _ in range(_KMEANS_ITERATIONS):
        labels = _find_nearest_centres(points, centres)
        sums = np.zeros_like(centres)
        sizes = np.bincount(labels, minlength=len(centres))
        np.add.at(sums, labels, points)
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


@dataclass(frozen=True)
class Quantiser:
    """An IVF-PQ quantiser with one centroid per inverted list and one codebook per residual subspace.

    A vector probes every list whose boundary with its assigned list is within `margin`, so a vector far from all
    boundaries probes only its assigned list.
    """

    centroids: np.ndarray
    codebooks: list[np.ndarray]
    margin: float

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        num_lists: int,
        num_subspaces: int,
        threshold: float,
        recall: float,
    ) -> Quantiser:
        """Fit on randomly ordered unit vectors, calibrating the probe margin for `recall` at the cosine `threshold`."""
        centroids = _deduplicate_centroids(_fit_kmeans(sample, num_lists), threshold)
        residuals = sample - centroids[_find_nearest_centres(sample, centroids)]
        parts = np.array_split(residuals, min(num_subspaces, sample.shape[1]), axis=1)
        margin = _calibrate_probe_margin(
            sample[-_CALIBRATION_PAIRS:], centroids, threshold, recall
        )
        return cls(
            centroids, [_fit_kmeans(part, _CODEBOOK_SIZE) for part in parts], margin
        )

    @property
    def width(self) -> int:
        return self.centroids.shape[1]

    def _subspaces(self, residuals: np.ndarray) -> zip:
        return zip(
            np.array_split(residuals, len(self.codebooks), axis=1), self.codebooks
        )

    def encode(
        self, vectors: np.ndarray
    ) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
        """Return each vector's lists to probe (assigned list first), PQ code and L2 reconstruction error."""
        distances = _boundary_distances(vectors, self.centroids)
        rows, list_ids = np.nonzero(distances <= self.margin)
        probe_lists = unflatten_lists(
            list_ids[np.lexsort((distances[rows, list_ids], rows))], np.bincount(rows)
        )
        codes, squared_error = [], np.zeros(len(vectors))
        for part, codebook in self._subspaces(
            vectors - self.centroids[distances.argmin(axis=1)]
        ):
            codes.append(_find_nearest_centres(part, codebook))
            squared_error += ((part - codebook[codes[-1]]) ** 2).sum(axis=1)
        return (
            probe_lists,
            np.stack(codes, axis=1).astype(np.uint8),
            np.sqrt(squared_error),
        )

    def squared_distances(
        self, list_id: int, codes: np.ndarray, queries: np.ndarray
    ) -> np.ndarray:
        """Return squared distances from a list's codes (rows) to unquantised queries (columns).

        Uses asymmetric distance computation, with one table lookup per subspace.
        """
        total = np.zeros((len(codes), len(queries)), np.float32)
        residuals = (queries - self.centroids[list_id]).astype(np.float32)
        for subspace_codes, (part, codebook) in zip(
            codes.T, self._subspaces(residuals)
        ):
            codebook = codebook.astype(np.float32)
            lookup_table = (-2 * codebook) @ part.T + (codebook**2).sum(axis=1)[:, None]
            total += lookup_table[subspace_codes]
        return total + (residuals**2).sum(axis=1)


def _deduplicate_centroids(centroids: np.ndarray, threshold: float) -> np.ndarray:
    """Drop each centroid that is a near duplicate of an earlier one, since their vectors would all probe both."""
    directions = _l2_normalize(centroids)
    return centroids[
        [
            not (directions[:i] @ direction >= threshold).any()
            for i, direction in enumerate(directions)
        ]
    ]


def _calibrate_probe_margin(
    sample: np.ndarray, centroids: np.ndarray, threshold: float, recall: float
) -> float:
    """Estimate the probe margin needed to reach `recall` on synthetic neighbour pairs.

    Each neighbour is a sample vector rotated towards another until its cosine similarity to the original is `threshold`.
    """
    others = np.roll(sample, 1, axis=0)
    orthogonal = _l2_normalize(
        others - (others * sample).sum(axis=1, keepdims=True) * sample
    )
    rotated = threshold * sample + math.sqrt(1 - threshold**2) * orthogonal
    sample_dists = _boundary_distances(sample, centroids)
    rotated_dists = _boundary_distances(rotated, centroids)
    rows = np.arange(len(sample))
    margins = np.minimum(
        sample_dists[rows, rotated_dists.argmin(axis=1)],
        rotated_dists[rows, sample_dists.argmin(axis=1)],
    )
    return float(np.quantile(margins, recall, method="higher"))
