"""Character 4-gram language model trained on a full corpus."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtmart.llm.batches import rebatch_by_text_size, to_utf8_bytes

NGRAM_ORDER = 4
ALPHABET_SIZE = 32
NUM_CONTEXTS = ALPHABET_SIZE ** (NGRAM_ORDER - 1)


def _encode_byte(byte: int) -> int:
    """Map a byte to a symbol: 0 for whitespace, 1-26 for letters, 27 for digits, 28 for other ASCII, else 29-31."""
    character = chr(byte).lower()
    if byte >= 0x80:
        return 29 if byte >= 0xC0 else 30 + byte % 2
    if character in string.ascii_lowercase:
        return 1 + string.ascii_lowercase.index(character)
    return (
        0
        if character in string.whitespace
        else 27 if character in string.digits else 28
    )


_BYTE_TO_SYMBOL = bytes(map(_encode_byte, range(256)))


def encode_symbols(text: bytes) -> bytes:
    """Encode UTF-8 text in the model's small fixed alphabet, which keeps the model size independent of the corpus."""
    return text.translate(_BYTE_TO_SYMBOL)


def next_context(context: int, symbol: int) -> int:
    """Return the context after consuming `symbol`. Each word starts from the empty context 0."""
    return (context * ALPHABET_SIZE + symbol) % NUM_CONTEXTS if symbol else 0


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(NUM_CONTEXTS * ALPHABET_SIZE, np.int64)
    for batch in rebatch_by_text_size(batches):
        symbols = np.frombuffer(
            encode_symbols(b" ".join([*to_utf8_bytes(batch["text"]), b""])), np.uint8
        )
        ngrams = symbols.astype(np.int32)
        in_word = np.ones(len(symbols), bool)
        for lag in range(1, NGRAM_ORDER):
            lagged = np.roll(symbols, lag)
            in_word &= lagged > 0
            ngrams += (lagged * in_word).astype(np.int32) * ALPHABET_SIZE**lag
        counts += np.bincount(ngrams, minlength=len(counts))
    # Skip n-gram 0, which represents consecutive whitespace.
    observed = np.flatnonzero(counts[1:]) + 1
    yield pa.record_batch({"gram": observed, "n": counts[observed]})


def fit_costs(docs: DataFrame) -> np.ndarray:
    """Fit on all `text` in `docs` and return the negative log probability of each symbol (column) per context (row).

    N-gram orders are interpolated with Witten-Bell smoothing. An empty corpus gives a uniform distribution.
    """
    partial_counts_df = docs.select("text").mapInArrow(
        _count_ngrams, "gram long, n long"
    )
    totals = partial_counts_df.groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(NUM_CONTEXTS * ALPHABET_SIZE)
    counts[totals["gram"].to_numpy()] = totals["n"].to_numpy()
    probs = np.full((1, ALPHABET_SIZE), 1 / ALPHABET_SIZE)
    for context_length in range(NGRAM_ORDER):
        order_counts = counts.reshape(
            -1, ALPHABET_SIZE**context_length, ALPHABET_SIZE
        ).sum(axis=0)
        num_distinct = np.maximum(1, (order_counts > 0).sum(axis=1, keepdims=True))
        lower_order_probs = np.tile(probs, (len(order_counts) // len(probs), 1))
        probs = (order_counts + num_distinct * lower_order_probs) / (
            order_counts.sum(axis=1, keepdims=True) + num_distinct
        )
    return -np.log(probs).astype(np.float32)
