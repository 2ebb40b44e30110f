from __future__ import annotations

import random

from pyspark.sql import functions as F

from courtmart.llm.repeated_lines import (
    PARAGRAPHS,
    UnitSplitter,
    remove_repeats,
    deduplicate_text_units,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_same_rows


def test_line_deduplication_matches_sequential_scan(spark):
    rng = random.Random(1)
    line_pool = [f"𝒜é {generate_text(seed, 7)}" for seed in range(25)] + [
        "",
        "Short.",
        "  ",
    ]
    line_pool += [f"  {line.upper()}\r" for line in line_pool[:10]]
    texts = ["\n".join(rng.choices(line_pool, k=rng.randrange(6))) for _ in range(40)]
    seen, expected = set(), []
    for doc_id, text in enumerate(texts):
        deduped_text = ""
        removed_offsets = set()
        start = 0
        for line in text.splitlines(keepends=True):
            if (normalized := " ".join(line.lower().split())) in seen and len(
                normalized
            ) >= 20:
                removed_offsets |= set(range(start, start + len(line)))
            else:
                deduped_text += line
            seen.add(normalized)
            start += len(line)
        expected.append(
            (doc_id, deduped_text, sorted(removed_offsets), len(removed_offsets))
        )
    rows = remove_repeats(documents(spark, texts)).collect()
    actual = [
        (
            r.doc_id,
            r.text,
            [offset for span in r.removed for offset in range(*span)],
            r.removed_chars,
        )
        for r in rows
    ]
    assert_same_rows(actual, expected)


def test_removes_inline_duplicate_passage_but_keeps_common_phrase(spark):
    passage = generate_text(1, 60)
    phrase = "Thank you for your attention."
    next_line = f"\n{generate_text(5)} {phrase}"
    texts = [
        f"{generate_text(2)} {passage} {generate_text(3)} {phrase}",
        f"{generate_text(4)} {passage}{next_line}",
    ]
    deduped_df = remove_repeats(documents(spark, texts)).select("text")
    assert_same_rows(deduped_df, [(texts[0],), (f"{generate_text(4)} {next_line}",)])


def generate_unpunctuated_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{seed}é{rng.randrange(1000)}" for _ in range(num_words))


def test_removes_duplicate_passage_in_long_sentence_and_keeps_surrounding_text(spark):
    passage = generate_unpunctuated_text(0, 80)
    contexts = [
        (
            generate_unpunctuated_text(seed, seed),
            generate_unpunctuated_text(100 + seed, 40 - seed),
        )
        for seed in range(1, 40)
    ]
    texts = [
        f"{prefix} {passage.upper() if i % 2 else passage} {suffix}"
        for i, (prefix, suffix) in enumerate(contexts)
    ]
    first_row, *other_rows = (
        remove_repeats(documents(spark, texts)).orderBy("doc_id").collect()
    )
    assert first_row.text == texts[0]
    for row, (prefix, suffix) in zip(other_rows, contexts[1:], strict=True):
        assert row.text.startswith(prefix) and row.text.endswith(suffix)
        assert row.removed_chars > len(passage) / 2


def test_truncates_long_run_of_repeated_word(spark):
    deduped_text = remove_repeats(documents(spark, ["echoes " * 100_000])).first().text
    assert 0 < len(deduped_text.split()) <= 2 * UnitSplitter().max_part_words


def test_paragraph_deduplication_ignores_line_wrapping_and_respects_rank(spark):
    docs = documents(
        spark,
        [
            "one paragraph\nin two lines",
            "Intro\n\none paragraph in\ntwo lines",
            "Other\n\nwords",
        ],
    )
    deduped_df = deduplicate_text_units(
        docs, UnitSplitter(PARAGRAPHS), rank=-F.col("doc_id")
    )
    assert_same_rows(deduped_df, docs.filter("doc_id > 0"))


def test_edge_case_rows_without_repeats_are_unchanged(spark):
    assert_same_rows(
        remove_repeats(make_edge_case_documents(spark)),
        [(*edge_case[:2], [], 0) for edge_case in EDGE_CASE_ROWS],
    )
    assert remove_repeats(documents(spark, [])).isEmpty()
