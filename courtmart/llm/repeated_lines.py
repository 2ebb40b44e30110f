"""Corpus-wide line and paragraph deduplication that keeps the first occurrence."""

from __future__ import annotations

import operator
import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from courtmart.llm.batches import group_indices, rebatch_by_text_size
from courtmart.llm.frames import WORD, row_key
from courtmart.operators.winners import first_per_key

# Blocks and sentences include their trailing delimiter so that the matches cover the entire text.
LINES = r"[^\n]*\n|[^\n]+"
PARAGRAPHS = r"(?s).+?(?:\n\s*\n|\Z)"
_SENTENCE = re.compile(r"[^.!?。！？]*+[.!?。！？]++\s*+|[^.!?。！？]++")
_SPACED_WORD = re.compile(r"\s*+\S++\s*+")
_LINE_BREAK = re.compile(r"\r?\n")

_REMOVAL_SCHEMA = "text string, removed array<struct<start: long, end: long>>"


class _Unit(NamedTuple):
    start: int
    end: int
    normal: str


@dataclass(frozen=True)
class UnitSplitter:
    """Splits text into units to hash for deduplication. Lengths are in characters after normalisation.

    A unit is a whole block (`LINES` or `PARAGRAPHS`) of at least `min_chars`; shorter blocks repeat by chance. Pasting
    a passage into the middle of a block changes the block's digest, so its sentences are also hashed as units. For the
    same reason, sentences longer than `max_part_words` are split into parts by content-defined chunking. Sentences and
    parts are only removed in runs of at least `min_passage_chars`, which preserves common phrases.
    """

    blocks: str = LINES
    min_chars: int = 20
    min_passage_chars: int = 80
    max_part_words: int = 16

    def digests(self, text: str) -> list[bytes]:
        """Return the 128-bit digest of each unit, ordered by unit index."""
        return [
            xxhash.xxh3_128_digest(unit.normal.encode())
            for unit in self._hashed(self._split(text))
        ]

    def removals(self, text: str, first_indices: set[int]) -> list[tuple[int, int]]:
        """Return the sorted, disjoint spans to remove, given the indices of the units that are first occurrences."""
        blocks = self._split(text)
        duplicates = {
            unit
            for index, unit in enumerate(self._hashed(blocks))
            if index not in first_indices
        }
        spans = [(block.start, block.end) for block, _ in blocks if block in duplicates]
        flagged = [
            (part, block in duplicates or part in duplicates)
            for block, parts in blocks
            for part in parts
        ]
        for is_duplicate, group in groupby(flagged, key=lambda pair: pair[1]):
            run = [part for part, _ in group]
            if (
                is_duplicate
                and sum(len(part.normal) for part in run) >= self.min_passage_chars
            ):
                spans += _exclude_line_break(text, run[0].start, run[-1].end)
        return _merge_spans(spans)

    def _split(self, text: str) -> list[tuple[_Unit, list[_Unit]]]:
        """Return each block with its sentences or sentence parts. A part under `min_chars` is merged into the next."""
        blocks = []
        for block in re.finditer(self.blocks, text):
            parts, pending, start = [], [], block.start()
            ends = [
                end
                for sentence in _SENTENCE.finditer(text, *block.span())
                for end in self._part_ends(sentence)
            ]
            for begin, end in pairwise([start, *ends]):
                pending.append(_normalize_text(text[begin:end]))
                if len(pending[-1]) >= self.min_chars or end == block.end():
                    parts.append(_Unit(start, end, " ".join(pending)))
                    pending, start = [], end
            blocks.append(
                (_Unit(*block.span(), " ".join(part.normal for part in parts)), parts)
            )
        return blocks

    def _part_ends(self, sentence: re.Match[str]) -> Iterator[int]:
        """Yield each part's end offset, splitting at the word pair with the lowest hash in its window (last on ties).

        Boundaries depend on content, so two copies of a passage quickly align regardless of the preceding text.
        """
        words = sentence[0].split()
        if len(words) > self.max_part_words:
            normalized = (
                unicodedata.normalize("NFKC", "\n".join(words))
                .casefold()
                .encode()
                .split(b"\n")
            )
            bigram_hashes = list(
                map(
                    xxhash.xxh3_64_intdigest,
                    map(operator.add, normalized, normalized[1:]),
                )
            )
            word_ends = list(accumulate(map(len, _SPACED_WORD.findall(sentence[0]))))
            boundary = -1
            while boundary + self.max_part_words < len(bigram_hashes):
                boundary = min(
                    range(boundary + self.max_part_words, boundary, -1),
                    key=bigram_hashes.__getitem__,
                )
                yield sentence.start() + word_ends[boundary]
        yield sentence.end()

    def _hashed(self, blocks: list[tuple[_Unit, list[_Unit]]]) -> list[_Unit]:
        units = (
            unit
            for block, parts in blocks
            for unit in ([block, *parts] if len(parts) > 1 else [block])
        )
        return [unit for unit in units if len(unit.normal) >= self.min_chars]


def _normalize_text(text: str) -> str:
    return " ".join(unicodedata.normalize("NFKC", text).casefold().split())


def _exclude_line_break(text: str, start: int, end: int) -> list[tuple[int, int]]:
    """Split a span that starts mid-line around its first line break, so that the break is preserved."""
    line_break = (
        start and text[start - 1] != "\n" and _LINE_BREAK.search(text, start, end)
    )
    spans = (
        [(start, line_break.start()), (line_break.end(), end)]
        if line_break
        else [(start, end)]
    )
    return [span for span in spans if span[0] < span[1]]


def _merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def remove_repeats(
    docs: DataFrame, splitter: UnitSplitter = UnitSplitter(), rank: Column | None = None
) -> DataFrame:
    """Return `doc_id`, the deduplicated `text`, the `removed` spans and `removed_chars` for each row of `docs`.

    Units are duplicates if they differ only in case, whitespace or Unicode compatibility forms. The first occurrence
    is kept, ordered by the optional document `rank`, then `doc_id`, then position in the text, with nulls first. Spans
    are half-open code point offsets into the original text.

    Null and empty texts are returned unchanged. Rows with the same id and text are treated as one document and get
    the same result. Other columns are ignored, and empty input returns no rows.
    """
    deduped_df = _remove_duplicate_spans(docs, splitter, rank, F.struct("doc_id"))
    removed_chars = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return deduped_df.select(
        "carried.doc_id", "text", "removed", removed_chars.alias("removed_chars")
    )


def deduplicate_text_units(
    docs: DataFrame, splitter: UnitSplitter = UnitSplitter(), rank: Column | None = None
) -> DataFrame:
    """Return `docs` with `text` deduplicated as in `remove_repeats`, dropping documents that lose all their words."""
    deduped_df = _remove_duplicate_spans(
        docs, splitter, rank, F.struct("*").withField("text", F.lit(""))
    )
    retained_df = deduped_df.where((F.size("removed") == 0) | F.col("text").rlike(WORD))
    return retained_df.select(
        F.col("carried").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def _find_first_occurrences(
    docs: DataFrame, splitter: UnitSplitter, rank: Column | None
) -> DataFrame:
    """Return the indices of the units that are first occurrences, grouped by document `key`.

    Returning first occurrences rather than duplicates avoids any join on the digest, and a line that appears in
    every document produces only one output row per task.
    """
    rank_cols = [] if rank is None else [rank.alias("rank")]
    texts_df = docs.select(
        *rank_cols,
        row_key()["doc_id"].alias("doc_id"),
        row_key()["text_hash"].alias("text_hash"),
        "text",
    )
    order_cols = texts_df.columns[:-1]

    def hash_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            digests = [
                splitter.digests(text or "") for text in batch["text"].to_pylist()
            ]
            row_indices, unit_indices = group_indices(
                np.array([len(doc_digests) for doc_digests in digests])
            )
            high, low = (
                np.frombuffer(b"".join(map(b"".join, digests)), np.int64)
                .reshape(-1, 2)
                .T
            )
            doc_columns = batch.select(order_cols).take(row_indices).columns
            yield pa.record_batch(
                [*doc_columns, unit_indices, high, low],
                [*order_cols, "unit", "high", "low"],
            )

    schema = StructType(
        texts_df.schema.fields[:-1]
        + StructType.fromDDL("unit long, high long, low long").fields
    )
    first_units_df = first_per_key(
        texts_df.mapInArrow(hash_units, schema), ["high", "low"], [*order_cols, "unit"]
    )
    grouped_df = first_units_df.groupBy("doc_id", "text_hash").agg(
        F.collect_list("unit").alias("firsts")
    )
    return grouped_df.select(F.struct("doc_id", "text_hash").alias("key"), "firsts")


def _remove_duplicate_spans(
    docs: DataFrame, splitter: UnitSplitter, rank: Column | None, passthrough: Column
) -> DataFrame:
    texts_df = docs.select(row_key().alias("key"), passthrough.alias("carried"), "text")
    text_type, spans_type = to_arrow_schema(StructType.fromDDL(_REMOVAL_SCHEMA)).types

    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            deduped_texts, removed_spans = [], []
            for text, first_indices in zip(
                batch["text"].to_pylist(), batch["firsts"].to_pylist()
            ):
                spans = splitter.removals(text or "", set(first_indices or ()))
                bounds = [0, *(offset for span in spans for offset in span), None]
                deduped_texts.append(
                    text
                    and "".join(
                        text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
                    )
                )
                removed_spans.append(spans)
            columns = [
                batch["carried"],
                pa.array(deduped_texts, text_type),
                pa.array(removed_spans, spans_type),
            ]
            yield pa.record_batch(columns, ["carried", "text", "removed"])

    joined_df = texts_df.join(
        _find_first_occurrences(docs, splitter, rank).hint("shuffle_hash"),
        "key",
        "left",
    ).drop("key")
    return joined_df.mapInArrow(
        remove_spans,
        StructType([texts_df.schema["carried"], *StructType.fromDDL(_REMOVAL_SCHEMA)]),
    )
