"""Document quality classifier using multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

Each document is a bag of passages, labelled only at the bag level. The network learns an attention weight per passage,
so a long document is scored on its most informative passages rather than on an average or a truncated prefix.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtmart.llm.batches import (
    group_indices,
    unflatten_lists,
    group_offsets,
    rebatch_by_text_size,
    flatten_lists,
)
from courtmart.llm.passages import NUM_FEATURES, extract_passage_features
from courtmart.llm.training import (
    Weights,
    sample_labelled_documents,
    minimize_with_adam,
    sigmoid,
)
from courtmart.scratch import Scratch

_HIDDEN_DIM = 32
_ATTENTION_DIM = 16
_BAGS_PER_BATCH = 96
_WEIGHT_DECAY = 3e-4


class ForwardPass(NamedTuple):
    """Activations from one forward pass. The first four fields have one row per passage, the rest one row per bag."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    score: np.ndarray


def init_weights(rng: np.random.Generator) -> Weights:
    shapes = {
        "encoder": (NUM_FEATURES, _HIDDEN_DIM),
        "content": (_HIDDEN_DIM, _ATTENTION_DIM),
        "gate": (_HIDDEN_DIM, _ATTENTION_DIM),
        "attention": (_ATTENTION_DIM,),
    }
    weights = {
        name: rng.normal(0, shape[0] ** -0.5, shape) for name, shape in shapes.items()
    }
    return weights | {
        "encoder_bias": np.zeros(_HIDDEN_DIM),
        "output": np.zeros(_HIDDEN_DIM),
        "output_bias": np.zeros(1),
    }


def forward(
    weights: Weights, passages: np.ndarray, bag_sizes: np.ndarray
) -> ForwardPass:
    bag_ids = group_indices(bag_sizes)[0]
    offsets = group_offsets(bag_sizes)
    encoded = np.tanh(passages @ weights["encoder"] + weights["encoder_bias"])
    content = np.tanh(encoded @ weights["content"])
    gate = sigmoid(encoded @ weights["gate"])
    logits = (content * gate) @ weights["attention"]
    exp_logits = np.exp(logits - np.maximum.reduceat(logits, offsets)[bag_ids])
    attention = exp_logits / np.add.reduceat(exp_logits, offsets)[bag_ids]
    pooled = np.add.reduceat(attention[:, None] * encoded, offsets)
    return ForwardPass(
        encoded,
        content,
        gate,
        attention,
        pooled,
        sigmoid(pooled @ weights["output"] + weights["output_bias"]),
    )


def backward(
    weights: Weights, passages: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradients of the mean cross-entropy loss over the bags."""
    encoded, content, gate, attention, pooled, score = forward(
        weights, passages, bag_sizes
    )
    bag_ids = group_indices(bag_sizes)[0]
    error = (score - labels) / len(labels)
    d_pooled = np.outer(error, weights["output"])[bag_ids]
    d_logits = attention * ((encoded - pooled[bag_ids]) * d_pooled).sum(axis=1)
    d_gated = np.outer(d_logits, weights["attention"])
    d_content = d_gated * gate * (1 - content**2)
    d_gate = d_gated * content * gate * (1 - gate)
    d_encoded = (
        attention[:, None] * d_pooled
        + d_content @ weights["content"].T
        + d_gate @ weights["gate"].T
    )
    d_encoded *= 1 - encoded**2
    return {
        "encoder": passages.T @ d_encoded,
        "encoder_bias": d_encoded.sum(axis=0),
        "content": encoded.T @ d_content,
        "gate": encoded.T @ d_gate,
        "attention": d_logits @ (content * gate),
        "output": error @ pooled,
        "output_bias": error.sum(keepdims=True),
    }


@dataclass(frozen=True)
class AttentionClassifier:
    """A trained network and the mean feature vector used to centre its inputs."""

    weights: Weights
    centre: np.ndarray
    passage_words: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, a `score` from 0 to 1 and per-passage `attention` weights for each row.

        All passages are processed, without a shuffle. Null or empty text is scored as one empty passage, identical
        texts get the same score, other columns are ignored, and empty input returns no rows.
        """

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_text_size(batches):
                passages, bag_sizes = extract_passage_features(
                    batch["text"], self.passage_words
                )
                result = forward(self.weights, passages - self.centre, bag_sizes)
                attention = unflatten_lists(
                    result.attention.astype(np.float32), bag_sizes
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "score": result.score,
                        "attention": attention,
                    }
                )

        texts_df = docs.select(F.col("doc_id").cast("long"), "text")
        return texts_df.mapInArrow(
            score_batches, "doc_id long, score double, attention array<float>"
        )


def fit(
    docs: DataFrame,
    labels: DataFrame,
    passage_words: int = 64,
    max_examples: int = 8192,
    max_bytes: int = 32 << 20,
    steps: int = 1200,
    seed: int = 0,
) -> AttentionClassifier:
    """Train a classifier to predict `label` from `text` on a bounded sample (see `training.sample_labelled_documents`).

    With no training examples, the classifier scores every document 0.5.
    """

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            passages, bag_sizes = extract_passage_features(batch["text"], passage_words)
            yield batch.select(["draw", "label"]).append_column(
                "bag", unflatten_lists(passages, bag_sizes * NUM_FEATURES)
            )

    with Scratch(docs.sparkSession) as scratch:
        sample_df = sample_labelled_documents(
            docs, labels, max_examples, max_bytes, scratch
        )
        bags = (
            sample_df.mapInArrow(
                extract_features, "draw long, label int, bag array<float>"
            )
            .toArrow()
            .sort_by("draw")
        )
    rng = np.random.default_rng(seed)
    if not bags.num_rows:
        return AttentionClassifier(
            init_weights(rng), np.zeros(NUM_FEATURES), passage_words
        )
    values, lengths = flatten_lists(bags["bag"])
    passages = values.reshape(-1, NUM_FEATURES)
    sizes = lengths // NUM_FEATURES
    targets = bags["label"].to_numpy()
    mean = passages.mean(axis=0, dtype=np.float64)
    offsets = group_offsets(sizes)

    def compute_gradients(weights: Weights) -> Weights:
        minibatch = rng.integers(len(sizes), size=_BAGS_PER_BATCH)
        bag_ids, positions = group_indices(sizes[minibatch])
        grads = backward(
            weights,
            passages[offsets[minibatch][bag_ids] + positions] - mean,
            sizes[minibatch],
            targets[minibatch],
        )
        return {
            name: grad + _WEIGHT_DECAY * weights[name] for name, grad in grads.items()
        }

    return AttentionClassifier(
        minimize_with_adam(init_weights(rng), compute_gradients, steps, rate=0.02),
        mean,
        passage_words,
    )
