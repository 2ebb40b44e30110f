"""Queries that run the corpus operators with production settings on full tables in a Parquet directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtmart.llm import (
    attention,
    chosen_path,
    mixing,
    packing,
    quality_rules,
    repeated_lines,
    sharding,
    similar_vectors,
    tokens,
    toxicity,
)
from courtmart.llm.frames import text

SEQUENCE_TOKENS = 4096
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
SHARDS = 24


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Flag the 20% of documents whose labels are held out from classifier training."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False)
    )


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    return (
        read_table(spark, data_dir, "labels")
        .filter(~held_out())
        .select("doc_id", F.col(label_col).alias("label"))
    )


def _build_predictions(
    scores: DataFrame, threshold: float, *extra_cols: Column | str
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scores.select(
        "doc_id", held_out().alias("held_out"), "score", predicted, *extra_cols
    )


def build_training_mix(docs: DataFrame) -> mixing.MixResult:
    """Build a mix with as many words as `docs`, source weights cycling through 1, 2 and 3, and at most three epochs."""
    return mixing.build_mix(docs, mixing.cycling_weights(3), share=1.0, max_epochs=3)


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenise and pack `docs`, returning each piece's placement with a checksum instead of its token IDs."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokens.tokenize_documents(
        docs, tokenizer_path, EOS_TOKEN_ID, SEQUENCE_TOKENS
    )
    with_checksums = pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.pack_pieces(with_checksums, SEQUENCE_TOKENS)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, distances from its language's reference profile, and verdict."""
    return quality_rules.evaluate_quality(read_table(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with previously seen lines and passages removed, along with the removed spans."""
    return repeated_lines.remove_repeats(read_table(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence ID and offset of each piece of the tokenised documents."""
    return build_packing_manifest(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier and return each document's score and highest-attention passage."""
    docs = read_table(spark, data_dir, "documents")
    scores = attention.fit(
        docs, _read_training_labels(spark, data_dir, "quality")
    ).score(docs)
    top_passage = F.array_position("attention", F.array_max("attention")) - 1
    return _build_predictions(
        scores,
        0.3,
        F.size("attention").alias("n_passages"),
        top_passage.alias("top_passage"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and first slot in the training mix."""
    return build_training_mix(read_table(spark, data_dir, "documents")).documents.drop(
        "text_hash"
    )


def text_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return chosen_path.near_duplicates(read_table(spark, data_dir, "documents"))


def vector_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links and connected component, plus overall recall against a brute-force search."""
    vectors = read_table(spark, data_dir, "embeddings")
    index = similar_vectors.VectorIndex()
    results = similar_vectors.find_near_duplicate_vectors(vectors, index)
    return results.withColumn(
        "measured_recall",
        F.lit(similar_vectors.measure_recall(vectors, results, index.threshold)),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, co-locating identical texts as far as balanced row counts allow."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text()).cast("long") + 8).alias("size"),
        F.crc32(text().cast("binary")).alias("text_crc32"),
        F.xxhash64("text").alias("content"),
        F.lit("rows").alias("law"),
    )
    assigned = sharding.assign_shards(docs, "content", SHARDS).drop("content")
    return assigned.withColumn("grown_shard", F.lit(None).cast("int"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the toxicity classifier and score each document, normalising leetspeak, spacing and repeated letters."""
    docs = read_table(spark, data_dir, "documents")
    scores = toxicity.fit(docs, _read_training_labels(spark, data_dir, "toxic")).score(
        docs
    )
    return _build_predictions(scores, 0.5)
