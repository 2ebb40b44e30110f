"""Build packed training sequences from raw documents: filter, deduplicate documents and lines, mix and pack.

Each stage consumes the previous stage's output, and all but the last preserve the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtmart.llm import chosen_path, mixing, quality_rules, queries, repeated_lines
from courtmart.scratch import stored


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, empty, short, repetitive or atypical of their language."""
    return quality_rules.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. Texts with no words are never clustered."""
    return chosen_path.deduplicate_documents(docs)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen lines and passages, drop documents that lose all their words, and recompute `n_chars`."""
    return repeated_lines.deduplicate_text_units(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents to the training mix, up to three copies with the same id. Drop those with no words."""
    return mixing.resample_documents(docs, queries.build_training_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of every row, including duplicates, into sequences. Null text yields only the end token."""
    return queries.build_packing_manifest(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_lines", cut_repeated_lines),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each result as Parquet to the shared checkpoint directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
