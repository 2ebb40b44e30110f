"""Quality rules that compare each document with its language's reference profile. Uses only built-in expressions."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtmart.functions.arrays import bind_once
from courtmart.llm.frames import SPACE, WORD, row_key, broadcast_if_small, text
from courtmart.operators.winners import top_per_key
from courtmart.scratch import stored

CHARACTER_CLASSES = ["space", "lower", "stop", "upper", "digit", "symbol", "other"]
# Patterns used to count the classes, applied in order. The first is cheap to match and removes most of the text.
_PATTERNS = {
    "plain": f"a-z{SPACE}",
    "stop": ".,",
    "upper": r"\p{Lu}\p{Lt}",
    "lower": r"\p{Ll}\p{Lo}\p{Lm}\p{M}",
    "digit": r"\p{N}",
    "symbol": "#*$%&|<>",
}
BASE_METRICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for `evaluate_quality`. Distances are base-2 Jensen-Shannon distances, from 0 to 1."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_character_distance: float = 0.24
    max_word_distance: float = 0.25
    # Short texts are noisier, so this multiple of the expected sampling noise is added to the squared thresholds.
    noise_allowance: float = 2.5
    common_words: int = 16
    # Languages with fewer usable documents get no reference profile.
    min_reference_documents: int = 10


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    trusted: DataFrame | None = None,
) -> DataFrame:
    """Return quality metrics and a verdict for each row of `docs` (`doc_id`, `text`, `lang`; other columns are ignored).

    `base_failed` flags texts that are too short to evaluate or consist mostly of repeated word trigrams. The rest are
    `kept` if their character class and common word histograms are close to their language's reference profile: the
    two distances, each divided by its threshold, must lie within the unit circle. Reference profiles are built from
    all of `trusted`, which defaults to `docs`.

    Null text counts as zero words. If the language is null or has no reference profile, the distances are null and
    only the base rules apply. Duplicate rows and rows with null IDs each get a verdict. Empty input returns no rows.
    """
    distance_cols = [
        "character_distance",
        "character_limit",
        "word_distance",
        "word_limit",
    ]
    return _compute_verdicts(docs, rules, trusted).select(
        "key.doc_id", *BASE_METRICS, "base_failed", "kept", *distance_cols
    )


def filter_by_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    trusted: DataFrame | None = None,
) -> DataFrame:
    """Return the rows of `docs` that pass `evaluate_quality`, preserving all columns."""
    verdicts = _compute_verdicts(docs, rules, trusted)
    rejected = broadcast_if_small(
        stored(
            verdicts.filter(~F.col("kept")).select(
                F.struct("key", "lang").alias("document")
            )
        )
    )
    return docs.join(
        rejected,
        F.struct(row_key().alias("key"), "lang") == rejected["document"],
        "left_anti",
    )


def _compute_verdicts(
    docs: DataFrame, rules: QualityRules, trusted: DataFrame | None
) -> DataFrame:
    vocabularies = broadcast_if_small(
        stored(_build_vocabularies(docs if trusted is None else trusted, rules))
    )
    profiles = stored(_profile_documents(docs, vocabularies, rules))
    examples = (
        profiles
        if trusted is None
        else stored(_profile_documents(trusted, vocabularies, rules))
    )
    # Deduplicate so identical texts count once, then re-estimate without the outliers found by the first pass.
    examples = examples.filter(~F.col("base_failed") & F.col("words").isNotNull())
    examples = examples.select(
        "lang", "key.text_hash", "characters", "words"
    ).distinct()
    initial = _build_reference_profiles(examples, rules.min_reference_documents)
    refined = _build_reference_profiles(
        _compare_to_references(examples, initial, rules).filter("typical"), 1
    )
    references = refined.unionByName(initial.join(refined, "lang", "left_anti"))
    passes_rules = ~F.col("base_failed") & F.coalesce("typical", F.lit(True))
    return _compare_to_references(profiles, references, rules).withColumn(
        "kept", passes_rules
    )


def _fields() -> Column:
    """Split the text on each whitespace character, keeping empty fields. This is faster than matching `WORD`."""
    return F.split(F.regexp_replace(text(), r"[\x09-\x0D]", " "), " ")


def _build_vocabularies(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Select each language's top words by document frequency, so repetition within one text cannot skew the result."""
    doc_words = docs.filter("lang IS NOT NULL").select(
        "lang", F.explode(F.array_distinct(_fields())).alias("word")
    )
    doc_frequencies = doc_words.filter("word != ''").groupBy("lang", "word").count()
    top_words = top_per_key(
        doc_frequencies, ["lang"], [F.desc("count"), "word"], rules.common_words
    )
    vocabulary = F.sort_array(F.collect_list("word")).alias("vocabulary")
    return top_words.groupBy("lang").agg(
        vocabulary, F.max(F.octet_length("word")).alias("longest")
    )


def _profile_documents(
    docs: DataFrame, vocabularies: DataFrame, rules: QualityRules
) -> DataFrame:
    """Compute all per-document metrics and histograms without a shuffle."""

    def compute_word_metrics(words: Column) -> Column:
        return F.struct(
            F.size(words).alias("n_words"),
            _count_repeated_words(words).alias("n_repeat_words"),
            _count_common_words(words).alias("words"),
        )

    def compute_field_metrics(fields: Column) -> Column:
        return F.struct(
            (F.size(fields) - 1).alias("spaces"),
            bind_once(F.array_remove(fields, ""), compute_word_metrics).alias("of"),
        )

    lines = F.filter(F.split(text(), "\n"), lambda line: line.rlike(WORD))
    metrics = (
        docs.select("doc_id", "text", "lang")
        .join(vocabularies, "lang", "left")
        .select(
            row_key().alias("key"),
            "lang",
            bind_once(
                lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
            ).alias("n_dup_lines"),
            _count_character_classes(text(), list(_PATTERNS.values())).alias("classes"),
            F.inline_outer(F.transform(F.array(_fields()), compute_field_metrics)),
        )
        .select("*", "of.*")
    )
    counts = {name: F.col("classes")[i] for i, name in enumerate([*_PATTERNS, "other"])}
    counts |= {
        "space": F.col("spaces"),
        "lower": counts["lower"] + counts["plain"] - F.col("spaces"),
    }
    characters = F.array(*(counts[name] for name in CHARACTER_CLASSES))
    word_chars = _array_sum(F.col("classes")) - F.col("spaces")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    return (
        metrics.withColumns(
            {
                "characters": characters,
                "n_symbols": counts["symbol"],
                "word_chars": word_chars,
            }
        )
        .select(
            "key",
            "lang",
            "characters",
            "words",
            *(F.col(name).cast("long") for name in BASE_METRICS),
        )
        .withColumn("base_failed", (F.col("n_words") < rules.min_words) | is_repetitive)
    )


def _find_duplicate_values(
    values: Column, is_equal: Callable[[Column, Column], Column]
) -> Column:
    """Find duplicates by sorting `values` and comparing neighbours with `is_equal`. Elements may be returned twice."""

    def find_adjacent_duplicates(sorted_values: Column) -> Column:
        indices = F.sequence(F.lit(1), F.greatest(F.size(sorted_values), F.lit(1)))
        match_indices = F.filter(
            indices,
            lambda i: is_equal(
                F.try_element_at(sorted_values, i), F.get(sorted_values, i)
            ),
        )
        return F.flatten(
            F.transform(
                match_indices, lambda i: F.array(sorted_values[i - 1], sorted_values[i])
            )
        )

    return bind_once(F.sort_array(values), find_adjacent_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Trigrams are first sorted as integer keys, with the hash in the high bits and the position in the low bits. Only
    those with matching hashes are compared as strings.
    """

    def trigram_at(pos: Column) -> list[Column]:
        return [words[pos], words[pos + 1], words[pos + 2]]

    def decode_trigram(key: Column) -> Column:
        pos = key.bitwiseAND(0x7FFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *trigram_at(pos)).alias("words"), pos.alias("at")
        )

    starts = F.when(
        F.size(words) > 2, F.sequence(F.lit(0), F.size(words) - 3)
    ).otherwise(F.array())
    keys = F.transform(
        starts, lambda pos: F.shiftleft(F.xxhash64(*trigram_at(pos)), 32).bitwiseOR(pos)
    )
    candidates = F.array_distinct(
        _find_duplicate_values(
            keys, lambda a, b: F.shiftright(a.bitwiseXOR(b), 32) == 0
        )
    )
    repeated = _find_duplicate_values(
        F.transform(candidates, decode_trigram), lambda a, b: a["words"] == b["words"]
    )["at"]
    covered = F.transform(
        F.array_distinct(repeated), lambda pos: F.array(pos, pos + 1, pos + 2)
    )
    return F.size(F.array_distinct(F.flatten(covered)))


def _count_character_classes(remaining: Column, classes: list[str]) -> Column:
    """Count the characters in each class, then the unmatched ones. Each class scans only what earlier ones left."""
    if not classes:
        return F.array(F.length(remaining))
    return bind_once(
        F.regexp_replace(remaining, f"[{classes[0]}]+", ""),
        lambda rest: F.concat(
            F.array(F.length(remaining) - F.length(rest)),
            _count_character_classes(rest, classes[1:]),
        ),
    )


def _count_common_words(words: Column) -> Column:
    """Return the count of each `vocabulary` word, followed by the out-of-vocabulary count."""

    def build_histogram(word_ids: Column) -> Column:
        counts = F.transform(
            "vocabulary",
            lambda _, i: F.size(word_ids) - F.size(F.array_remove(word_ids, i + 1)),
        )
        return F.concat(counts, F.array(F.size(words) - F.size(word_ids)))

    candidates = F.filter(words, lambda word: F.octet_length(word) <= F.col("longest"))
    word_ids = F.transform(
        candidates, lambda word: F.array_position("vocabulary", word).cast("int")
    )
    return bind_once(F.array_remove(word_ids, 0), build_histogram)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _normalize_counts(counts: Column) -> Column:
    return bind_once(
        _array_sum(counts),
        lambda total: F.transform(
            counts, lambda count: count / F.greatest(total, F.lit(1))
        ),
    )


def _build_reference_profiles(examples: DataFrame, min_documents: int) -> DataFrame:
    """Average both histograms per language, normalising first so documents have equal weight regardless of length."""
    frequencies = F.concat(
        _normalize_counts(F.col("characters")), _normalize_counts(F.col("words"))
    )
    bins = examples.select(
        "lang", F.posexplode(frequencies).alias("bin", "share")
    ).groupBy("lang", "bin")
    means = bins.agg(F.avg("share").alias("share"), F.count("*").alias("n")).filter(
        F.col("n") >= min_documents
    )
    references = means.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("bin", "share")))["share"].alias("shares")
    )
    num_classes = len(CHARACTER_CLASSES)
    return stored(
        references.select(
            "lang",
            F.slice("shares", 1, num_classes).alias("usual_characters"),
            F.slice("shares", num_classes + 1, F.size("shares")).alias("usual_words"),
        )
    )


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the base-2 Jensen-Shannon distance between two arrays of probabilities."""

    def term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q)) / 2).otherwise(0.0)

    return F.sqrt(
        F.abs(_array_sum(F.zip_with(left, right, lambda p, q: term(p, q) + term(q, p))))
    )


def _compare_to_references(
    profiles: DataFrame, references: DataFrame, rules: QualityRules
) -> DataFrame:
    columns = {}
    for unit, threshold in (
        ("character", rules.max_character_distance),
        ("word", rules.max_word_distance),
    ):
        counts = F.col(f"{unit}s")
        # Expected divergence of a sample from its own distribution, using the chi-squared approximation.
        noise = (F.array_size(counts) - 1) / (
            8 * math.log(2) * F.greatest(_array_sum(counts), F.lit(1))
        )
        columns[f"{unit}_distance"] = jensen_shannon_distance(
            _normalize_counts(counts), F.col(f"usual_{unit}s")
        )
        columns[f"{unit}_limit"] = F.sqrt(threshold**2 + rules.noise_allowance * noise)
    with_distances = profiles.join(
        broadcast_if_small(references), "lang", "left"
    ).withColumns(columns)
    outlier_score = F.expr(
        "hypot(character_distance / character_limit, word_distance / word_limit)"
    )
    return with_distances.withColumn("typical", outlier_score <= 1)
