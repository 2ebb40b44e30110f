from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from courtmart.llm import queries
from courtmart.llm.cutting_stock import (
    solve_knapsack,
    solve_lp_relaxation,
    build_integer_plan,
    bucket_lengths,
)
from courtmart.llm.packing import pack_pieces, build_sequences
from courtmart.llm.tokens import build_encoder, pack_token_ids, tokenize_documents
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_same_rows, make_df


def get_tokenizer_path(name: str = queries.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def count_tokens_per_sequence(packed_df) -> dict[int, int]:
    """Return the token count per sequence, asserting that its pieces are contiguous."""
    token_counts = defaultdict(int)
    for sequence_id, offset, length in sorted(
        packed_df.select("sequence_id", "offset", "length").collect()
    ):
        assert offset == token_counts[sequence_id]
        token_counts[sequence_id] += length
    assert list(token_counts) == list(range(len(token_counts)))
    return token_counts


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    tokenizer_json = Path(get_tokenizer_path(name)).read_text("utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encode = build_encoder(tokenizer_json)
    fragments = [
        *" \n\t\v\x1c\x85 ́'.,!?-7ΣİßéaZ",
        "'s",
        "'LL",
        "The",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]

    @settings(max_examples=1000, deadline=None)
    @given(st.lists(st.sampled_from(fragments)).map("".join) | st.text())
    def assert_same_token_ids(text):
        assert encode(text.encode()) == pack_token_ids(
            tokenizer.encode(text, add_special_tokens=False).ids
        )

    assert_same_token_ids()


@settings(deadline=None)
@given(st.dictionaries(st.integers(2, 20), st.integers(-3, 30), min_size=1, max_size=4))
def test_knapsack_finds_max_value_pattern(items):
    sizes, prices = map(np.array, zip(*sorted(items.items())))
    feasible_patterns = (
        counts
        for counts in product(*(range(20 // size + 1) for size in sizes))
        if sizes @ counts <= 20
    )
    pattern = solve_knapsack(sizes, prices / 7, 20)
    assert sizes @ pattern <= 20 and prices @ pattern == max(
        prices @ counts for counts in feasible_patterns
    )


def test_column_generation_reaches_known_optimum():
    sizes = np.array([14, 31, 36, 45])
    demands = np.array([211, 395, 610, 97])
    patterns, pattern_counts = solve_lp_relaxation(sizes, demands, 100, gap=0)
    assert pattern_counts.sum() == pytest.approx(
        452.25
    ) and pattern_counts @ patterns == pytest.approx(demands)


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 10**12), min_size=1))
def test_integer_plan_meets_every_demand_exactly(histogram):
    sizes, demands = bucket_lengths(histogram, 12)
    plan = build_integer_plan(sizes, demands, 64, 1e-4)
    assert all(sizes @ pattern <= 64 for pattern, _ in plan) and demands.sum() == sum(
        histogram.values()
    )
    assert (sum(pattern * count for pattern, count in plan) == demands).all()


def test_each_token_of_edge_case_rows_is_in_exactly_one_piece(spark):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = []
    for doc_id, text, *_ in EDGE_CASE_ROWS:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for start in range(0, len(token_ids), 4096):
            piece = token_ids[start : start + 4096]
            expected.append(
                (
                    doc_id,
                    start,
                    len(piece),
                    zlib.crc32(np.array(piece, "<u4").tobytes()),
                    len(token_ids),
                )
            )
    packed_df = queries.build_packing_manifest(make_edge_case_documents(spark))
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    assert max(count_tokens_per_sequence(packed_df).values()) <= 4096
    assert queries.build_packing_manifest(documents(spark, [])).isEmpty()


def test_padding_stays_low_with_skewed_lengths(spark):
    lengths = [700] * 3000 + np.random.default_rng(1).integers(1, 3000, 6000).tolist()
    pieces_df = make_df(
        spark, "doc_id long, length long, start long", enumerate(lengths)
    )
    token_counts = count_tokens_per_sequence(pack_pieces(pieces_df, max_classes=128))
    assert max(token_counts.values()) <= 4096 and sum(token_counts.values()) == sum(
        lengths
    ) > 0.985 * 4096 * len(token_counts)
    with pytest.raises(ValueError, match="no length"):
        pack_pieces(pieces_df, capacity=100)


def test_pieces_round_trip_through_packed_sequences(spark):
    pieces_df = tokenize_documents(
        documents(spark, [generate_text(seed, seed * 3) for seed in range(12)]),
        get_tokenizer_path(),
        2,
        32,
    )
    unpacked_pieces = Counter()
    for _, token_bytes, lengths in build_sequences(
        pack_pieces(pieces_df, 32), 32, pad_id=9
    ).collect():
        *parts, padding = np.split(
            np.frombuffer(token_bytes, "<u4"), np.cumsum(lengths)
        )
        assert len(token_bytes) == 128 and (padding == 9).all()
        unpacked_pieces.update(part.tobytes() for part in parts)
    assert unpacked_pieces == Counter(bytes(piece.ids) for piece in pieces_df.collect())
