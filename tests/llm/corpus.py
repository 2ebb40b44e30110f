"""Small test corpora of synthetic text in an artificial language."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that collide with operators' output or internal columns, or that require quoting.
CONFLICTING_COLUMNS = "key row size position length count rank score kept node digest shard slot identity copies a.b".split()
_STOP_WORDS = "the of and to a in is that it for".split()
_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo lo er st an".split()


def generate_text(seed: int, num_words: int = 80) -> str:
    """Generate a single line of random ten-word sentences, deterministic for a given seed."""
    rng = random.Random(seed)
    tokens = [
        (
            rng.choice(_STOP_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for _ in range(num_words)
    ]
    return " ".join(
        " ".join(tokens[start : start + 10]).capitalize() + "."
        for start in range(0, num_words, 10)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def row(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "xx",
    source: str | None = "web",
) -> tuple:
    return doc_id, text, lang, source, text and len(text) or None


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential IDs starting at 0, in up to three partitions."""
    return make_df(
        spark, COLUMNS, [row(*id_and_text) for id_and_text in enumerate(texts)]
    ).coalesce(3)


EDGE_CASE_ROWS = [
    row(1, None),
    row(2, ""),
    row(3, " \t\r\n\v\f"),
    row(4, "İß 𝒜 김 é \0 <|endoftext|> Don't!"),
    row(5, generate_text(5, 20_000)),
    row(6, "x" * 50_000),
    row(7, generate_text(7), None, None),
    row(8, generate_text(8)),
    row(8, generate_text(8)),
    row(8, generate_text(9)),
    row(None, generate_text(10)),
    row(None, None, None, None),
]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build a DataFrame with nulls, empty and long texts, duplicate rows and IDs, and conflicting column names."""
    return (
        make_df(spark, COLUMNS, EDGE_CASE_ROWS)
        .coalesce(2)
        .withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})
    )
