from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from courtmart.llm.chosen_path import ChosenPathJoin, near_duplicates
from courtmart.llm.links import summarize_tile
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    split_words,
)
from tests.llm.graphs import find_connected_components
from tests.support import assert_same_rows


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


def brute_force_clusters(texts: list[str]) -> list[tuple]:
    shingle_sets = []
    for words in (split_words(text.lower()) for text in texts):
        shingle_sets.append(
            {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
        )
    pairs = combinations(enumerate(shingle_sets), 2)
    return find_connected_components(
        len(texts),
        [(i, j) for (i, a), (j, b) in pairs if 5 * len(a & b) >= 4 * len(a | b)],
    )


@pytest.mark.parametrize(
    "join",
    [ChosenPathJoin(), ChosenPathJoin(small_bucket=3, max_shuffles=2, slice_sets=25)],
)
def test_links_and_clusters_match_brute_force(spark, join):
    rng = random.Random(3)
    texts = [
        apply_random_edits(generate_text(0, 120), rng.randrange(4), rng)
        for _ in range(130)
    ]
    texts += [
        apply_random_edits(generate_text(seed, 150), rng.randrange(5), rng)
        for seed in range(1, 40)
        for _ in range(3)
    ]
    texts += [
        f"{generate_text(99, 40)} {generate_text(seed, 30)}" for seed in range(100, 180)
    ]
    # Add a chain where only adjacent texts match (exactly at the threshold), and texts shorter than a shingle.
    texts += [
        " ".join(generate_text(200, 200).split()[start : start + 49])
        for start in range(0, 100, 5)
    ]
    texts += ["Two words", "two\nWORDS ", "two words more"]
    rng.shuffle(texts)
    clusters_df = near_duplicates(documents(spark, texts), join)
    assert_same_rows(
        clusters_df.select("doc_id", "n_links", "class_id", "kept"),
        brute_force_clusters(texts),
    )


def test_edge_case_rows_link_only_to_duplicates(spark):
    singletons = [
        (doc_id, doc_id, 0, True) for doc_id in (1, 2, 3, 4, 5, 6, 7, 8, None, None)
    ]
    assert_same_rows(
        near_duplicates(make_edge_case_documents(spark)),
        singletons + [(8, 8, 1, True)] * 2,
    )
    assert near_duplicates(documents(spark, [])).isEmpty()


def test_higher_recall_requires_more_runs():
    assert (
        ChosenPathJoin(threshold=1).runs
        == 1
        < ChosenPathJoin(recall=0.9).runs
        < ChosenPathJoin().runs
    )
    with pytest.raises(ValueError, match="recall"):
        ChosenPathJoin(recall=1)


@settings(deadline=None)
@given(
    st.permutations(range(12)),
    st.sets(st.sampled_from(list(combinations(range(12), 2))), max_size=14),
)
def test_tile_summary_labels_components_by_min_node(nodes, edges):
    left, right = np.array(list(edges), int).reshape(-1, 2).T
    summary = summarize_tile(np.array(nodes), np.ones(12), left, right)
    expected = find_connected_components(12, [(nodes[a], nodes[b]) for a, b in edges])
    assert_same_rows(
        zip(*summary.to_pydict().values()), [row[:3] for row in expected if row[1]]
    )
