"""Split texts into passages and extract a fixed-length feature vector for each passage."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from courtmart.llm.batches import (
    group_indices,
    group_offsets,
    to_utf8_bytes,
    hash_words,
)

# Byte classes. Unlisted bytes, mostly those of non-ASCII letters, fall into class 0.
_BYTE_CLASSES = [
    " \t\v\f\r",
    "\n",
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    string.ascii_uppercase,
    string.digits,
]
_BYTE_CLASSES += string.punctuation
_BYTE_TO_CLASS = np.array(
    [
        next((n for n, c in enumerate(_BYTE_CLASSES, 1) if chr(byte) in c), 0)
        for byte in range(256)
    ]
)
_IS_SPACE = np.isin(_BYTE_TO_CLASS, [1, 2])
_WORD_LENGTH_BINS = 16
_WORD_BUCKETS = 64

NUM_FEATURES = len(_BYTE_CLASSES) + 1 + _WORD_LENGTH_BINS + _WORD_BUCKETS + 3


def extract_passage_features(
    texts: pa.Array, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage in input order, and the passage count of each text.

    Each text is split evenly into passages of at most `passage_words` words; a text with no words yields one empty
    passage. The features are the square roots of the normalised histograms of byte classes, word lengths and word
    hashes, the fractions of words that repeat the previous word or any earlier word, and the passage's fill ratio.
    """
    hashes, word_counts = hash_words(texts)
    passage_counts = np.maximum(1, -(-word_counts // passage_words))
    text_ids, positions = group_indices(word_counts)
    passage_ids = (
        group_offsets(passage_counts)[text_ids]
        + positions * passage_counts[text_ids] // word_counts[text_ids]
    )
    num_passages = int(passage_counts.sum())

    def build_histograms(
        rows: np.ndarray, bins: np.ndarray, num_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            rows * num_bins + bins, minlength=num_passages * num_bins
        ).reshape(num_passages, num_bins)
        return counts / np.maximum(1, counts.sum(axis=1, keepdims=True))

    # Assign each word's bytes and trailing whitespace to that word's passage.
    data = np.frombuffer(
        b"".join(
            text + b" " for text in map(bytes.strip, to_utf8_bytes(texts)) if text
        ),
        np.uint8,
    )
    word_starts, word_ends = (
        np.flatnonzero(np.diff(_IS_SPACE[data], prepend=True)).reshape(-1, 2).T
    )
    byte_passage_ids = np.repeat(passage_ids, np.diff(word_starts, append=len(data)))

    word_keys = passage_ids << 32 | (hashes >> np.uint64(32)).astype(np.int64)
    features = [
        build_histograms(
            byte_passage_ids, _BYTE_TO_CLASS[data], len(_BYTE_CLASSES) + 1
        ),
        build_histograms(
            passage_ids,
            np.minimum(word_ends - word_starts, _WORD_LENGTH_BINS) - 1,
            _WORD_LENGTH_BINS,
        ),
        build_histograms(passage_ids, word_keys % _WORD_BUCKETS, _WORD_BUCKETS),
        build_histograms(passage_ids, np.diff(word_keys, prepend=-1) == 0, 2)[:, 1:],
        build_histograms(passage_ids, np.diff(np.sort(word_keys), prepend=-1) == 0, 2)[
            :, 1:
        ],
        np.bincount(passage_ids, minlength=num_passages)[:, None] / passage_words,
    ]
    return np.sqrt(np.hstack(features), dtype=np.float32), passage_counts
