"""Shared training utilities for the document classifiers: bounded sampling of labelled texts and an optimiser."""

from __future__ import annotations

from collections.abc import Callable
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtmart.llm.frames import repartition_by_keys, text
from courtmart.operators.winners import first_per_key
from courtmart.scratch import Scratch

Weights = dict[str, np.ndarray]


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int,
    max_bytes: int,
    scratch: Scratch,
) -> DataFrame:
    """Return a deterministic sample of untruncated texts with `draw` (a pseudorandom sort key), `text` and `label`.

    `labels` must have `doc_id` and `label`. Rows with a label other than 0 or 1, or with no matching document, are
    ignored, and an id with both labels is labelled 1. The sample is capped at `max_examples` texts and `max_bytes`
    bytes. Texts are deduplicated so that a frequently repeated one cannot dominate the sample.
    """
    valid_df = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
    )
    selected_df = (
        valid_df.join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    texts_df = docs.select("doc_id", text().alias("text")).join(
        F.broadcast(scratch.save(selected_df)), "doc_id"
    )
    hashed_df = texts_df.select(
        F.xxhash64("text").alias("draw"),
        F.octet_length("text").alias("bytes"),
        "text",
        "label",
    )
    deduped_df = first_per_key(
        hashed_df.filter(F.col("bytes") <= max_bytes), ["draw"], [F.desc("label")]
    )
    sample_df = scratch.save(repartition_by_keys(deduped_df, "draw"))
    sizes = sorted(sample_df.select("draw", "bytes").collect())
    keys_in_budget = [
        row.draw
        for row, total in zip(sizes, accumulate(row.bytes for row in sizes))
        if total <= max_bytes
    ]
    return sample_df.filter(F.col("draw") <= max(keys_in_budget, default=0)).drop(
        "bytes"
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def minimize_with_adam(
    weights: Weights, grad_fn: Callable[[Weights], Weights], num_steps: int, rate: float
) -> Weights:
    """Run Adam (Kingma and Ba, 2015) with default betas and epsilon, decaying the learning rate linearly to zero."""
    weights = {name: value.copy() for name, value in weights.items()}
    exp_avg = {name: np.zeros_like(value) for name, value in weights.items()}
    exp_avg_sq = {name: np.zeros_like(value) for name, value in weights.items()}
    for step in range(1, num_steps + 1):
        for name, gradient in grad_fn(weights).items():
            exp_avg[name] += 0.1 * (gradient - exp_avg[name])
            exp_avg_sq[name] += 0.001 * (gradient**2 - exp_avg_sq[name])
            direction = (
                exp_avg[name]
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq[name] / (1 - 0.999**step)) + 1e-8)
            )
            weights[name] -= rate * (1 - (step - 1) / num_steps) * direction
    return weights
