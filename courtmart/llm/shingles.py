"""Task-local helpers for word shingling, MinHash signatures and set intersections."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from courtmart.llm.batches import group_indices, splitmix64, hash_words

_CHUNK_SIZE = 2048


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes. A text under `shingle_size` words is one shingle."""
    word_hashes, word_counts = hash_words(texts)
    text_indices, positions = group_indices(word_counts)
    remaining = word_counts[text_indices] - positions
    shingles = np.zeros_like(word_hashes)
    for offset in range(shingle_size):
        shingles = splitmix64(shingles) + np.where(
            remaining > offset, np.roll(word_hashes, -offset), np.uint64(0)
        )
    is_shingle_start = (remaining >= shingle_size) | (positions == 0)
    ends = np.cumsum(
        np.bincount(text_indices[is_shingle_start], minlength=len(word_counts))
    )
    return [
        _deduplicate_sorted(hashes)
        for hashes in np.split(shingles[is_shingle_start], ends[:-1])
    ]


def _deduplicate_sorted(hashes: np.ndarray) -> np.ndarray:
    hashes = np.sort(hashes)
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def compute_minhash_signature(
    shingles: np.ndarray, multipliers: np.ndarray
) -> np.ndarray:
    """Return the minimum shingle hash under each odd 32-bit multiplier.

    The probability that two signatures match at a given position is the Jaccard similarity of their sets.
    """
    hashes32 = shingles.astype(np.uint32)[:, None]
    signature = np.full(len(multipliers), np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(hashes32), _CHUNK_SIZE):
        np.minimum(
            signature,
            (hashes32[start : start + _CHUNK_SIZE] * multipliers).min(axis=0),
            out=signature,
        )
    return signature


def pairwise_intersection_sizes(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the intersection size of every pair of sets, given their concatenated `values` and their `sizes`.

    Values that occur in only one set are excluded from the matrix multiplication.
    """
    order = np.argsort(values)
    values = values[order]
    set_indices = group_indices(sizes)[0][order]
    equals_previous = np.zeros(len(values) + 1, bool)
    equals_previous[1:-1] = values[1:] == values[:-1]
    is_shared = equals_previous[:-1] | equals_previous[1:]
    set_indices = set_indices[is_shared]
    columns = np.cumsum(~equals_previous[:-1][is_shared]) - 1
    counts = np.zeros((len(sizes), len(sizes)), np.int32)
    for first_column in range(0, columns.max(initial=-1) + 1, _CHUNK_SIZE):
        start, end = np.searchsorted(
            columns, [first_column, first_column + _CHUNK_SIZE]
        )
        membership = np.zeros(
            (len(sizes), columns[end - 1] - first_column + 1), np.float32
        )
        membership[set_indices[start:end], columns[start:end] - first_column] = 1
        counts += (membership @ membership.T).astype(np.int32)
    return counts
