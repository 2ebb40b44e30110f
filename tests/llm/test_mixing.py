from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from courtmart.llm.mixing import (
    cycling_weights,
    golden_ratio_stride,
    build_mix,
    resample_documents,
)
from tests.llm.corpus import (
    COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
    row,
    split_words,
)
from tests.support import assert_same_rows, make_df

# Word count per source. In this order, the source weights are 1, 2, 3, 1 and 2.
SIZES = {"B": 3000, "a": 20, "b": 400, "é": 0, None: 1600}
# Sources a and b are capped at three times their size; the remaining 3,760 words are split 1:2.
TARGETS = {"B": 3760 / 3, "a": 60, "b": 1200, "é": 0, None: 7520 / 3}


@pytest.fixture(scope="module")
def docs(spark):
    sources = [source for source, size in SIZES.items() for _ in range(size // 20)]
    rows = [
        row(doc_id, generate_text(doc_id, 20), source=source)
        for doc_id, source in enumerate(sources)
    ]
    return make_df(spark, COLUMNS, [*rows, row(-1, None, source="é")])


@pytest.fixture(scope="module")
def mixed(docs):
    return build_mix(docs, cycling_weights(3), block_size=16)


def test_mix_meets_source_targets_and_is_deterministic(docs, mixed):
    assert dict(mixed.sources.select("source", "target").collect()) == pytest.approx(
        TARGETS
    )
    rows = mixed.documents.collect()
    words_by_source = Counter()
    for document in rows:
        assert (
            document.source_size == SIZES[document.source]
            and document.taken <= 3 * document.size
        )
        words_by_source[document.source] += document.taken
    assert words_by_source == Counter(
        {source: round(target) for source, target in TARGETS.items()}
    )
    assert_same_rows(
        build_mix(docs.repartition(5), cycling_weights(3), block_size=16).documents,
        rows,
    )


def test_blocks_are_equal_sized_and_sources_are_evenly_interleaved(mixed):
    slot_sizes = Counter()
    source_by_slot = {}
    position_counts = Counter()
    for span in sorted(mixed.spans.collect()):
        assert (
            span.offset == slot_sizes[span.slot]
            and source_by_slot.setdefault(span.slot, span.source) == span.source
        )
        slot_sizes[span.slot] += span.length
        position_counts.update(
            (span.doc_id, span.epoch, span.start + i) for i in range(span.length)
        )
    assert list(slot_sizes) == list(range(len(slot_sizes))) and len(
        position_counts
    ) == position_counts.total() == sum(SIZES.values())
    assert sum(size != 16 for size in slot_sizes.values()) < len(SIZES)
    block_counts = Counter(source_by_slot.values())
    running_counts = Counter()
    for slot, source in source_by_slot.items():
        running_counts[source] += 1
        assert all(
            abs(running_counts[name] - (slot + 1) * count / len(slot_sizes)) < 4
            for name, count in block_counts.items()
        )


def test_golden_ratio_stride_is_coprime_with_slot_count():
    assert all(
        math.gcd(golden_ratio_stride(num_slots), num_slots) == 1
        for num_slots in [*range(1, 200), 30030, 10**12]
    )


def test_size_proportional_weights_sample_each_nonempty_edge_case_row_once(spark):
    docs = make_edge_case_documents(spark)
    mix = build_mix(docs, F.col("source_size"))
    assert_same_rows(
        mix.documents.select("doc_id", "taken"),
        [
            (edge_case[0], len(split_words(edge_case[1])))
            for edge_case in EDGE_CASE_ROWS
        ],
    )
    assert_same_rows(
        resample_documents(docs, mix),
        [doc for doc in docs.collect() if split_words(doc.text)],
    )
    assert build_mix(documents(spark, []), F.lit(1)).documents.isEmpty()
