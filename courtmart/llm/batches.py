"""Array helpers for the Arrow batches of one task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_SLICE_BYTES = 1 << 20


def rebatch_by_text_size(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Recut batches to about a megabyte of `text`, which bounds the arrays made from them. No row is split."""
    for batch in batches:
        if batch.num_rows:
            megabyte = (
                np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy())
                // _SLICE_BYTES
            )
            for start, end in pairwise(
                [0, *np.flatnonzero(np.diff(megabyte)) + 1, batch.num_rows]
            ):
                yield batch.slice(start, end - start)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """The bytes of each text; none for null."""
    return texts.fill_null("").cast(pa.large_binary()).to_pylist()


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each lower-cased word of all texts in order, and each text's number of words."""
    split = pc.ascii_split_whitespace(pc.utf8_lower(texts.fill_null("")))
    is_word = pc.not_equal(split.flatten(), "")
    words = split.flatten().filter(is_word).dictionary_encode()
    distinct = np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_utf8_bytes(words.dictionary)), np.uint64
    )
    owners = pc.list_parent_indices(split).filter(is_word).to_numpy()
    return distinct[words.indices.to_numpy()], np.bincount(owners, minlength=len(texts))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit values put through SplitMix64, whose published constants these are."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def group_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of consecutive groups of these sizes begins."""
    return np.cumsum(sizes) - sizes


def group_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each member of consecutive groups of these sizes, its group and its place in that group."""
    groups = np.repeat(np.arange(len(sizes)), sizes)
    return groups, np.arange(len(groups)) - group_offsets(sizes)[groups]


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of all lists in order, and each list's size."""
    return pc.list_flatten(lists).to_numpy(), pc.list_value_length(lists).to_numpy()


def unflatten_lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """The inverse of `unnested`."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sizes)).astype(np.int32), values.ravel()
    )
