"""Edit-distance matching with equi-joins, which finds every match without comparing all pairs."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import reduce
from itertools import combinations, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtmart.operators.joins import salted_join
from courtmart.scratch import checkpoint_eagerly

_SIGNATURES_PER_TASK = 2_000_000
_ALIGNMENT = "array<struct<first: int, second: int, first_shift: int, second_shift: int, growth: int>>"


def find_nearest_entries(
    texts_df: DataFrame, entries_df: DataFrame, max_edits: int
) -> DataFrame:
    """Find the nearest `entry` within `max_edits` of each `text`, breaking ties by lowest `rank`.

    Returns `text`, `rank` and `edits` for matched texts. The distance threshold increases with each pass, and only
    texts that are still unmatched go through the later, less selective passes.
    """
    entries_df = checkpoint_eagerly(
        entries_df.dropna(subset=["entry"])
        .groupBy("entry")
        .agg(F.min("rank").alias("rank"))
    )
    unmatched_df = texts_df.select("text").dropna().distinct()
    exact_df = entries_df.select(
        F.col("entry").alias("text"), "rank", F.lit(0).alias("edits")
    )
    pass_dfs = [checkpoint_eagerly(unmatched_df.join(exact_df, "text", "left"))]
    entry_count = entries_df.count()
    for threshold in sorted({min(2, max_edits), max_edits} - {0}):
        unmatched_df = pass_dfs[-1].filter("edits IS NULL").select("text")
        if text_count := unmatched_df.count():
            nearest_df = _find_nearest_within(
                unmatched_df, text_count, entries_df, entry_count, threshold
            )
            pass_dfs.append(
                checkpoint_eagerly(unmatched_df.join(nearest_df, "text", "left"))
            )
    return reduce(DataFrame.unionByName, pass_dfs).filter("edits IS NOT NULL")


def _find_nearest_within(
    texts_df: DataFrame,
    text_count: int,
    entries_df: DataFrame,
    entry_count: int,
    max_edits: int,
) -> DataFrame:
    """Generate candidates by joining on segment pairs, then compute the Levenshtein distance only for those.

    If an entry is split into `max_edits + 2` segments, any text within `max_edits` of it contains two of them
    unchanged, near their original positions. This extends Li, Deng, Wang and Feng, "Pass-Join" (2011), from one segment
    to two, since single segments of a name are too short to be selective.
    """
    alignments = list(_generate_alignments(max_edits))
    unshifted = [
        a
        for a in alignments
        if not (a["first_shift"] or a["second_shift"] or a["growth"])
    ]
    # Each text explodes into hundreds of signatures, so size partitions by signature count rather than input bytes.
    signature_count = text_count * len(alignments) + entry_count * len(unshifted)
    num_partitions = max(
        texts_df.sparkSession.sparkContext.defaultParallelism,
        signature_count // _SIGNATURES_PER_TASK,
    )
    probes_df = _build_signatures(
        texts_df.repartition(num_partitions, "text"), "text", alignments, max_edits + 2
    )
    candidates_df = salted_join(
        probes_df,
        _build_signatures(entries_df, "entry", unshifted, max_edits + 2),
        "signature",
        num_partitions,
    )
    matches_df = candidates_df.withColumn(
        "edits", F.levenshtein("text", "entry", max_edits)
    ).filter("edits >= 0")
    return (
        matches_df.groupBy("text")
        .agg(F.min(F.struct("edits", "rank")).alias("best"))
        .select("text", "best.*")
    )


def _generate_alignments(max_edits: int) -> Iterator[dict[str, int]]:
    """Yield each pair of unchanged segments with their shifts and the length difference (text minus entry).

    The pair can always be chosen so that the spans before, between and after it have no more edits than segments.
    """
    for first, second in combinations(range(max_edits + 2), 2):
        span_sizes = (first, second - first - 1, max_edits + 1 - second)
        for before, between, after in product(
            *(range(-size, size + 1) for size in span_sizes)
        ):
            yield {
                "first": first,
                "second": second,
                "first_shift": before,
                "second_shift": before + between,
                "growth": before + between + after,
            }


def _build_signatures(
    df: DataFrame, text_column: str, alignments: list[dict[str, int]], num_segments: int
) -> DataFrame:
    """Explode to one row per alignment, hashing its implied entry length and its two segments of `text_column`."""
    entry_length = F.length(text_column) - F.col("growth")

    def extract_segment(index_column: str) -> Column:
        start, end = (
            ((F.col(index_column) + offset) * entry_length / num_segments).cast("int")
            for offset in (0, 1)
        )
        return F.substring(
            text_column, start + F.col(f"{index_column}_shift") + 1, end - start
        )

    aligned_df = df.select(
        "*", F.inline(F.from_json(F.lit(json.dumps(alignments)), _ALIGNMENT))
    )
    signature = F.xxhash64(
        entry_length,
        "first",
        "second",
        extract_segment("first"),
        extract_segment("second"),
    )
    return aligned_df.filter(entry_length >= 0).select(
        *df.columns, signature.alias("signature")
    )


def build_one_edit_edges(items_df: DataFrame) -> DataFrame:
    """Build edges `(a, b)` that connect each `item` to those in its `scope` whose `text` is at most one edit away.

    Each text gets one blocking key per wildcard position: every character and every insertion point. Texts that share
    a key are all within one edit of each other, so linking each to the minimum item avoids generating all pairs.
    """
    distinct_texts_df = checkpoint_eagerly(
        items_df.groupBy("scope", "text").agg(F.min("item").alias("a"))
    )
    exact_edges_df = items_df.join(distinct_texts_df, ["scope", "text"]).select(
        "a", F.col("item").alias("b")
    )

    length = F.length("text")
    prefix_end = F.floor(F.col("blank") / 2).cast("int")
    suffix_start = F.ceil(F.col("blank") / 2).cast("int")
    blocking_keys_df = distinct_texts_df.withColumn(
        "blank", F.explode(F.sequence(F.lit(0), length * 2))
    ).select(
        "scope",
        "a",
        F.substring("text", 1, prefix_end).alias("head"),
        F.substring("text", suffix_start + 1, length).alias("tail"),
    )
    # Texts that share a key differ only at the wildcard, so the alphabet size bounds each window partition.
    fuzzy_edges_df = blocking_keys_df.select(
        "a", F.min("a").over(Window.partitionBy("scope", "head", "tail")).alias("b")
    )
    return exact_edges_df.unionByName(fuzzy_edges_df).filter("a != b")
