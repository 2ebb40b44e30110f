"""Tokenize documents into chunks that fit a training sequence."""

from __future__ import annotations

import re
import struct
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from courtmart.llm.batches import rebatch_by_text_size, to_utf8_bytes

ID_BYTES = 4

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_MAX_CACHED_WORDS = 690_000
_MAX_CACHED_WORD_BYTES = 32
_PLAIN_WORD = re.compile(rb"([A-Za-z]+)([.,;:!?]*)")
_PROBE_TEXT = "The  quick\tBrown fox's paws,\n\nJUMPED over 1,024 naïve dogs?! Unquestionably. \r\n".encode()


def pack_token_ids(ids: Sequence[int]) -> bytes:
    """Pack token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class _WordTokenCache(dict):
    """Caches packed token ids per word, as most words repeat. The tokenizer must ignore case and whitespace."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._model = tokenizer.model

    def whole(self, text: bytes) -> bytes:
        return pack_token_ids(
            self._tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            ).ids
        )

    def word_by_word(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))

    def __missing__(self, word: bytes) -> bytes:
        if word.isalpha() and word.islower():
            ids = pack_token_ids(
                [token.id for token in self._model.tokenize(word.decode())]
            )
        elif match := _PLAIN_WORD.fullmatch(word):
            ids = self[match[1].lower()] + self[match[2]]
        else:
            ids = self.whole(word)
        if len(self) < _MAX_CACHED_WORDS and len(word) <= _MAX_CACHED_WORD_BYTES:
            self[word] = ids
        return ids


def build_encoder(tokenizer_json: str) -> Callable[[bytes], bytes]:
    """Build a function that encodes UTF-8 text as packed token ids.

    Uses the per-word cache if it reproduces the tokenizer's output on a probe text; otherwise encodes whole texts.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    cache = _WordTokenCache(tokenizer)
    return (
        cache.word_by_word
        if cache.word_by_word(_PROBE_TEXT) == cache.whole(_PROBE_TEXT)
        else cache.whole
    )


def tokenize_documents(
    docs: DataFrame, tokenizer_path: str, eos_token_id: int, max_length: int
) -> DataFrame:
    """Tokenize each document, append `eos_token_id` and split the result into chunks of at most `max_length` tokens.

    Each chunk has `doc_id`, `start` (its token offset in the document), `length`, `doc_tokens` and `ids`, packed by
    `pack_token_ids`. A null or empty text yields only `eos_token_id`, and duplicate rows each yield their own chunks.
    Other columns are ignored. `tokenizer_path` points to a `tokenizers` JSON file and is only read on the driver.
    """
    # Python workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )
    schema = to_arrow_schema(StructType.fromDDL(_PIECE_SCHEMA))

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encode" not in tokenizer_bc.value:
            tokenizer_bc.value["encode"] = build_encoder(
                tokenizer_bc.value["definition"]
            )
        encode = tokenizer_bc.value["encode"]
        eos_bytes = pack_token_ids([eos_token_id])
        for batch in rebatch_by_text_size(batches):
            chunks = []
            for doc_id, text in zip(
                batch["doc_id"].to_pylist(), to_utf8_bytes(batch["text"])
            ):
                ids = encode(text) + eos_bytes
                num_tokens = len(ids) // ID_BYTES
                for start in range(0, num_tokens, max_length):
                    chunk = ids[start * ID_BYTES : (start + max_length) * ID_BYTES]
                    chunks.append(
                        (doc_id, start, len(chunk) // ID_BYTES, num_tokens, chunk)
                    )
            yield pa.record_batch(
                [list(column) for column in zip(*chunks)], schema=schema
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_batches, _PIECE_SCHEMA
    )
