"""Tests for the quality and toxicity classifiers. The insults, obfuscations and low-quality text are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest

from courtmart.llm import attention, queries, toxicity
from courtmart.llm.character_model import next_context, encode_symbols
from courtmart.llm.deobfuscation import Decoder, get_decoding_candidates, restore
from courtmart.llm.passages import NUM_FEATURES
from courtmart.llm.training import sample_labelled_documents
from courtmart.scratch import Scratch
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_same_rows, make_df, get_test_data_path

LABEL_SCHEMA = "doc_id long, label int"
OBFUSCATED_SPELLINGS = {
    "idiot": ["1d10t", "i d i o t", "idiooooot", "!d!ot", "idio7"],
    "loser": ["l0s3r", "1oser", "l.o.s.e.r", "l 0 s 3 r", "LOOOSERRR"],
    "worthless": ["w*rthless", "worthle$$", "worthlesssss"],
}


def make_labels_df(spark, labels):
    return make_df(spark, LABEL_SCHEMA, enumerate(labels))


def collect_scores(model, docs) -> list[float]:
    return [row.score for row in sorted(model.score(docs).collect())]


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rng = random.Random(2)
    insults = [
        " ".join(rng.sample(list(OBFUSCATED_SPELLINGS), 2)) if seed % 5 == 0 else ""
        for seed in range(200)
    ]
    docs = documents(
        spark,
        [
            f"{generate_text(seed, 40)} {words} {generate_text(-seed, 40)}"
            for seed, words in enumerate(insults)
        ],
    )
    return toxicity.fit(
        docs, make_labels_df(spark, [int(bool(words)) for words in insults])
    )


@pytest.fixture(scope="module")
def quality_model(spark):
    texts = [
        generate_text(seed, 320)
        + " "
        + (generate_text(-seed, 64).upper() if seed % 3 == 0 else "")
        for seed in range(90)
    ]
    labels = make_labels_df(spark, [int(seed % 3 > 0) for seed in range(90)])
    return attention.fit(documents(spark, texts), labels, steps=300)


@pytest.mark.parametrize(
    "query, label",
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_predicts_both_classes_on_held_out_documents(spark, query, label):
    data_dir = str(get_test_data_path("sf0.1"))
    scored_df = (
        query(spark, data_dir)
        .filter("held_out")
        .join(queries.read_table(spark, data_dir, "labels"), "doc_id")
    )
    positive_rates = dict(scored_df.groupBy(label).avg("predicted").collect())
    assert positive_rates[0] < 0.05 and positive_rates[1] > 0.9


def test_attention_locates_low_quality_passage_in_long_text(spark, quality_model):
    texts = [
        generate_text(500, 1920),
        f"{generate_text(501, 1280)} {generate_text(502, 64).upper()} {generate_text(503, 576)}",
    ]
    clean, corrupted = sorted(quality_model.score(documents(spark, texts)).collect())
    assert clean.score > 0.7 and corrupted.score < 0.3
    assert np.argmax(corrupted.attention) == 20 and sum(
        corrupted.attention
    ) == pytest.approx(1)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.3, value.shape)
        for name, value in attention.init_weights(rng).items()
    }
    passages = rng.normal(0, 0.3, (9, NUM_FEATURES))
    sizes = np.array([1, 5, 3])
    labels = np.array([1, 0, 1])

    def loss(name, delta):
        score = attention.forward(
            weights | {name: weights[name] + delta}, passages, sizes
        ).score
        return -np.log(np.where(labels, score, 1 - score)).mean()

    for name, gradient in attention.backward(weights, passages, sizes, labels).items():
        eps = rng.normal(0, 1e-6, gradient.shape)
        assert (loss(name, eps) - loss(name, -eps)) / 2 == pytest.approx(
            (gradient * eps).sum(), rel=1e-4
        )


def test_deobfuscation_restores_words_and_preserves_plain_text(spark, toxicity_model):
    cases = [
        (f"The {variant}!", f"the {word}!")
        for word, variants in OBFUSCATED_SPELLINGS.items()
        for variant in variants
    ]
    cases += [
        (text, text.lower())
        for text in (generate_text(900), "It is 2024, and $5 for 100.")
    ]
    restored_df = restore(
        documents(spark, [text for text, _ in cases]), toxicity_model.costs
    )
    assert_same_rows(restored_df, enumerate(expected for _, expected in cases))


@pytest.mark.parametrize("stretch", ["l0 5 3r", "1*1*1", "baaa-d3é"])
def test_viterbi_finds_min_cost_path(toxicity_model, stretch):
    costs, paths = toxicity_model.costs.value, [("", 0.0)]
    for pos in range(len(stretch)):
        paths = [
            (text + suffix, cost + penalty)
            for text, cost in paths
            for suffix, penalty in get_decoding_candidates(stretch, pos)
        ]

    def compute_path_cost(path):
        cost, context = path[1], 0
        for symbol in encode_symbols(f"{path[0]} ".encode()):
            cost = cost + costs[context, symbol]
            context = next_context(context, symbol)
        return cost

    assert Decoder(costs).decode(stretch) == min(paths, key=compute_path_cost)[0]
    assert np.exp(-costs).sum(axis=1) == pytest.approx(1, abs=1e-4)


def test_detects_obfuscated_insults_at_end_of_text(spark, toxicity_model):
    texts = [
        f"{generate_text(700, 300)} {suffix}"
        for suffix in ("", "idiot loser", "1d10t l.o.s.e.r")
    ]
    clean_score, plain_score, obfuscated_score = collect_scores(
        toxicity_model, documents(spark, texts)
    )
    assert clean_score < 0.5 < plain_score == pytest.approx(obfuscated_score)


@pytest.mark.parametrize("model", ["quality_model", "toxicity_model"])
def test_scores_every_edge_case_row(spark, request, model):
    model = request.getfixturevalue(model)
    scored_df = model.score(make_edge_case_documents(spark)).filter(
        "score BETWEEN 0 AND 1"
    )
    assert_same_rows(
        scored_df.select("doc_id"), [edge_case[:1] for edge_case in EDGE_CASE_ROWS]
    )
    assert len(set(collect_scores(model, documents(spark, [None, "", " "])))) == 1
    assert model.score(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("fit", [attention.fit, toxicity.fit])
def test_fit_handles_empty_and_single_class_labels(spark, fit):
    docs = documents(spark, [generate_text(1)])
    assert (
        collect_scores(fit(documents(spark, []), make_labels_df(spark, [])), docs)[0]
        <= 0.5
    )
    assert (
        collect_scores(
            fit(
                make_edge_case_documents(spark),
                make_labels_df(spark, [1, None, 7] + [0] * 9),
            ),
            docs,
        )[0]
        < 0.5
    )


def test_sample_respects_row_and_size_limits(spark):
    docs = documents(spark, [f"{i:10d}" for i in range(50)])
    labels = make_labels_df(spark, [0] * 500)
    with Scratch(spark) as scratch:
        assert [
            sample_labelled_documents(docs, labels, 20, max_size, scratch).count()
            for max_size in (1000, 75)
        ] == [20, 7]
