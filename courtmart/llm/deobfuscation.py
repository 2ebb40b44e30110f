"""Deobfuscate leetspeak, inserted separators and repeated letters with a noisy channel model.

Each character in a suspected span has a few candidate decodings, each with a channel cost. The Viterbi algorithm finds
the path through this lattice that minimises the combined channel and character language model cost.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtmart.llm.batches import rebatch_by_text_size
from courtmart.llm.character_model import next_context, encode_symbols

# Candidate letters for each leetspeak symbol. An asterisk masks a vowel.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "(": "c",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
}
SEPARATORS = " .-_*/~"

# Channel costs in nats. Leaving a character unchanged has zero cost.
_LOOKALIKE_COST = 1.0
_SEPARATOR_COST = 1.0
_REPEAT_COST = 1.0

_MAX_CACHED_SPANS = 50_000
_MAX_CACHED_SPAN_LENGTH = 64


def _build_obfuscation_pattern() -> re.Pattern:
    """Build a regex matching spans that look obfuscated. Text outside these spans is not decoded."""
    letter = r"[^\W\d_]"
    symbol = f"[{re.escape(''.join(LOOKALIKES))}]"
    separator = f"[{re.escape(SEPARATORS)}]"
    single_char = f"(?:{letter}|{symbol})"
    spaced_chars = rf"{single_char}(?:{separator}{single_char}(?!\w)){{2,}}"
    inner_symbol = f"{symbol}{letter}"
    trailing_symbols = rf"[\d$@+](?<={letter}.)[\d$@+]?(?![\d$@+])"
    repeated_letter = rf"({letter})\1\1"
    return re.compile(
        rf"(?<!\S)(?:{spaced_chars}|\S*?(?:{inner_symbol}|{trailing_symbols}|{repeated_letter})\S*)"
    )


_OBFUSCATION_PATTERN = _build_obfuscation_pattern()


def get_decoding_candidates(span: str, index: int) -> list[tuple[str, float]]:
    """Return (candidate, channel cost) pairs for the character at `index`. An empty candidate deletes it."""
    character = span[index]
    candidates = [
        (character, 0.0),
        *((letter, _LOOKALIKE_COST) for letter in LOOKALIKES.get(character, "")),
    ]
    if index and character == span[index - 1]:
        # Further repeats are likely once a character is doubled, so only deleting the first repeat is penalised.
        candidates.append(
            ("", 0.0 if span.endswith(character * 2, 0, index) else _REPEAT_COST)
        )
    elif character in SEPARATORS and 0 < index < len(span) - 1:
        candidates.append(("", _SEPARATOR_COST))
    return candidates


class Decoder:
    """Viterbi decoder that deobfuscates text using the `costs` from `character_model.fit_costs`."""

    def __init__(self, costs: np.ndarray) -> None:
        self._costs = costs
        self._remembered = lru_cache(_MAX_CACHED_SPANS)(self.decode)

    def restore(self, text: str | None) -> str:
        """Return the most likely original text, in lowercase."""
        return _OBFUSCATION_PATTERN.sub(self._restored, (text or "").lower())

    def _restored(self, match: re.Match) -> str:
        # Leave trailing sentence punctuation unchanged.
        span = match[0].rstrip(".,;:!?")
        decode = (
            self._remembered if len(span) <= _MAX_CACHED_SPAN_LENGTH else self.decode
        )
        return decode(span) + match[0][len(span) :]

    def decode(self, span: str) -> str:
        """Return the lowest-cost decoding of a span, assuming whitespace on both sides."""
        # Map each language model context to the best path ending in it, as (cost, linked list of backpointers).
        paths: dict[int, tuple[float, tuple | None]] = {0: (0.0, None)}
        for index in range(len(span) + 1):
            next_paths: dict[int, tuple[float, tuple | None]] = {}
            for candidate, channel_cost in (
                get_decoding_candidates(span, index)
                if index < len(span)
                else [(" ", 0.0)]
            ):
                symbols = encode_symbols(candidate.encode())
                for context, (cost, path) in paths.items():
                    cost += channel_cost
                    for symbol in symbols:
                        cost = cost + self._costs.item(context, symbol)
                        context = next_context(context, symbol)
                    if context not in next_paths or cost < next_paths[context][0]:
                        next_paths[context] = (cost, (path, candidate))
            paths = next_paths
        decoded, (path, _) = [], paths[0][1]
        while path:
            path, candidate = path
            decoded.append(candidate)
        return "".join(reversed(decoded))


def deobfuscate_batches(
    batches: Iterator[pa.RecordBatch], costs: Broadcast[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Yield batches with the `text` column deobfuscated."""
    decoder = Decoder(costs.value)
    for batch in rebatch_by_text_size(batches):
        restored = pa.array(
            map(decoder.restore, batch["text"].to_pylist()), batch["text"].type
        )
        yield batch.set_column(batch.schema.get_field_index("text"), "text", restored)


def restore(docs: DataFrame, costs: Broadcast[np.ndarray]) -> DataFrame:
    """Return `doc_id` and the deobfuscated, lowercased `text` for each row. Null text becomes an empty string."""
    texts_df = docs.select("doc_id", F.col("text").cast("string"))
    return texts_df.mapInArrow(
        lambda batches: deobfuscate_batches(batches, costs), texts_df.schema
    )
