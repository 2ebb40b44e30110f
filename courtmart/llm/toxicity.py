"""Toxicity scoring for deobfuscated text.

There is no built-in word list. The labels are used to select *cues*: words or word prefixes that occur in toxic texts
and rarely elsewhere. Each word takes the score of its strongest cue, and a logistic regression combines a text's top
word scores with its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtmart.llm.batches import (
    group_indices,
    unflatten_lists,
    splitmix64,
    rebatch_by_text_size,
    flatten_lists,
    to_utf8_bytes,
)
from courtmart.llm.character_model import fit_costs
from courtmart.llm.deobfuscation import deobfuscate_batches
from courtmart.llm.training import sample_labelled_documents, sigmoid
from courtmart.scratch import Scratch

Counts = TypeVar("Counts", np.ndarray, Column)

_PREFIX_LENGTHS = range(4, 17)
_HASH_SPACE_SIZE = 1 << 42
_LETTERS_ONLY = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else 0 for byte in range(256)
)
# Cap the votes (occurrences) per text and prefix, so that a single text cannot create a cue by repeating a word.
_MAX_VOTES = 5
_CONFIDENCE_Z = 3.0
_TOP_WORDS = 4
_NUM_FEATURES = _TOP_WORDS + 2
_L2_PENALTY = 0.1
_NEWTON_STEPS = 30


def _hash_word_prefixes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash each word's prefixes, up to the whole word, and return the hashes with their text and word indices."""
    cleaned = [text.translate(_LETTERS_ONLY) + b"\0" for text in to_utf8_bytes(texts)]
    data = np.frombuffer(b"".join(cleaned), np.uint8)
    starts, ends = np.flatnonzero(np.diff(data > 0, prepend=False)).reshape(-1, 2).T
    word_indices = np.arange(len(starts))
    hashes = np.zeros(len(starts), np.uint64)
    prefixes = []
    for offset in range(_PREFIX_LENGTHS.stop - 1):
        # Hash the trailing delimiter as the last byte, to distinguish a whole word from a prefix of a longer one.
        in_bounds = (ends - starts)[word_indices] >= offset
        word_indices = word_indices[in_bounds]
        hashes = splitmix64(hashes[in_bounds] ^ data[starts[word_indices] + offset])
        if offset + 1 in _PREFIX_LENGTHS:
            prefixes.append(
                (hashes.view(np.int64) & (_HASH_SPACE_SIZE - 1), word_indices)
            )
    grams, word_indices = map(np.concatenate, zip(*prefixes))
    return (
        grams,
        np.searchsorted(np.cumsum([len(text) for text in cleaned]), starts, "right")[
            word_indices
        ],
        word_indices,
    )


def _pack_text_gram_keys(grams: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    return text_indices * _HASH_SPACE_SIZE + grams


def _count_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        keys, counts = np.unique_counts(
            _pack_text_gram_keys(*_hash_word_prefixes(batch["text"])[:2])
        )
        (text_indices, grams), votes = np.divmod(keys, _HASH_SPACE_SIZE), np.minimum(
            counts, _MAX_VOTES
        )
        table = pa.table(
            {
                "gram": grams,
                "votes": votes,
                "toxic": votes * batch["label"].to_numpy()[text_indices],
            }
        )
        totals = table.group_by("gram", use_threads=False).aggregate(
            [("votes", "sum"), ("toxic", "sum")]
        )
        yield from totals.select(["gram", "votes_sum", "toxic_sum"]).rename_columns(
            table.column_names
        ).to_batches()


def _wilson_lower_bound(positives: Counts, total: Counts) -> Counts:
    """Return the Wilson lower bound on the toxic rate. The interval is wide because very many prefixes are tested."""
    z = _CONFIDENCE_Z
    return (
        positives
        + z**2 / 2
        - z * (positives * (total - positives) / (total + 1e-9) + z**2 / 4) ** 0.5
    ) / (total + z**2)


@dataclass(frozen=True)
class ToxicityCues:
    """Prefix hashes (`grams`) that indicate toxicity, with their `toxic` and total `votes`.

    `usual` is the base rate: the fraction of all votes that come from toxic texts.
    """

    grams: np.ndarray
    toxic: np.ndarray
    votes: np.ndarray
    usual: float

    def features(self, texts: pa.Array, labels: np.ndarray | None = None) -> np.ndarray:
        """Return a feature vector for each text: its top word scores, its log-scaled length and a bias term.

        Pass `labels` for training examples to exclude each text's own votes (leave-one-out) and avoid target leakage.
        """
        grams, text_indices, word_indices = _hash_word_prefixes(texts)
        features = np.zeros((len(texts), _NUM_FEATURES))
        features[:, -2], features[:, -1] = (
            np.log1p(np.bincount(text_indices, minlength=len(texts)) / 1000),
            1,
        )

        cue_indices = pc.index_in(grams, pa.array(self.grams)).fill_null(-1).to_numpy()
        hits = np.flatnonzero(cue_indices >= 0)
        hits = hits[np.argsort(word_indices[hits])]
        text_indices = text_indices[hits]
        toxic_votes = self.toxic[cue_indices[hits]]
        votes = self.votes[cue_indices[hits]]
        if labels is not None:
            unique_keys = np.unique_all(_pack_text_gram_keys(grams[hits], text_indices))
            own_votes = np.minimum(
                unique_keys.counts[unique_keys.inverse_indices], _MAX_VOTES
            )
            toxic_votes = toxic_votes - own_votes * labels[text_indices]
            votes = votes - own_votes
        # Log ratio of the overall non-toxic rate to the upper bound on the cue's non-toxic rate, clipped at zero.
        scores = np.log(
            np.maximum(
                1, (1 - self.usual) / (1 - _wilson_lower_bound(toxic_votes, votes))
            )
        )

        group_starts = np.flatnonzero(np.diff(word_indices[hits], prepend=-1))
        scores = np.maximum.reduceat(scores, group_starts)
        text_indices = text_indices[group_starts]
        rows, ranks = group_indices(np.bincount(text_indices, minlength=len(texts)))
        is_top = ranks < _TOP_WORDS
        features[rows[is_top], ranks[is_top]] = scores[
            np.lexsort((-scores, text_indices))
        ][is_top]
        return features


def _select_cues(sample_df: DataFrame, max_cues: int, scratch: Scratch) -> ToxicityCues:
    partial_df = sample_df.mapInArrow(_count_votes, "gram long, votes long, toxic long")
    counts_df = scratch.save(
        partial_df.groupBy("gram").agg(
            F.sum("toxic").alias("toxic"), F.sum("votes").alias("votes")
        )
    )
    base_rate = (
        counts_df.agg(F.try_divide(F.sum("toxic"), F.sum("votes"))).first()[0] or 0.0
    )
    lower_bound = _wilson_lower_bound(F.col("toxic"), F.col("votes"))
    cues_df = (
        counts_df.filter((F.col("toxic") > 0) & (lower_bound > base_rate))
        .orderBy(lower_bound.desc(), "gram")
        .limit(max_cues)
    )
    return ToxicityCues(
        *(column.to_numpy() for column in cues_df.toArrow().columns), base_rate
    )


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    weights = np.zeros(_NUM_FEATURES)
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(features @ weights)
        hessian = features.T * (probs * (1 - probs)) @ features + _L2_PENALTY * np.eye(
            _NUM_FEATURES
        )
        weights -= np.linalg.solve(
            hessian, (probs - labels) @ features + _L2_PENALTY * weights
        )
    return weights


@dataclass(frozen=True)
class ToxicityClassifier:
    """A fitted classifier: a language model for deobfuscation, plus the cues and weights used for scoring."""

    costs: Broadcast[np.ndarray]
    cues: ToxicityCues
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and a toxicity `score` between 0 and 1 for each row.

        Texts are scored in full, without a shuffle. Null and empty texts are scored as having no cues, and identical
        texts get the same score. Other columns are ignored, and empty input returns no rows.
        """

        def score_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in deobfuscate_batches(batches, self.costs):
                scores = sigmoid(
                    (self.cues.features(batch["text"]) * self.weights).sum(axis=1)
                )
                yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

        return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            score_texts, "doc_id long, score double"
        )


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_bytes: int = 128 << 20,
    max_cues: int = 8192,
) -> ToxicityClassifier:
    """Fit the language model on all of `docs`, then train a classifier to predict `label` from deobfuscated text only.

    The training set is the bounded sample from `training.sample_labelled_documents`, plus the empty text as a
    non-toxic example. If there are no toxic examples, all scores are below 0.5.
    """
    costs_bc = docs.sparkSession.sparkContext.broadcast(fit_costs(docs))
    with Scratch(docs.sparkSession) as scratch:
        sample_df = sample_labelled_documents(
            docs, labels, max_examples, max_bytes, scratch
        )
        sample_df = scratch.save(
            sample_df.mapInArrow(
                lambda batches: deobfuscate_batches(batches, costs_bc), sample_df.schema
            )
        )
        cues = _select_cues(sample_df, max_cues, scratch)

        def extract_features(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_text_size(batches):
                vectors = unflatten_lists(
                    cues.features(batch["text"], batch["label"].to_numpy()),
                    np.full(len(batch), _NUM_FEATURES),
                )
                yield batch.select(["draw", "label"]).append_column("features", vectors)

        examples = (
            sample_df.mapInArrow(
                extract_features, "draw long, label int, features array<double>"
            )
            .toArrow()
            .sort_by("draw")
        )
    features = np.vstack(
        [
            flatten_lists(examples["features"])[0].reshape(-1, _NUM_FEATURES),
            cues.features(pa.array([""])),
        ]
    )
    return ToxicityClassifier(
        costs_bc,
        cues,
        _fit_logistic_regression(features, np.append(examples["label"].to_numpy(), 0)),
    )
