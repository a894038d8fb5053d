"""Shared training utilities for the classifiers: bounded sampling of labelled texts, and an optimiser."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.corpus import text_or_empty
from tickframe.session import materialize

Parameters = dict[str, np.ndarray]


def labelled_sample(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_characters: int
) -> DataFrame:
    """Return (lot, text, label) for a deterministic, hash-based sample of distinct texts within both limits.

    `labels` has `doc_id` and a `label` of 0 or 1. Null ids and other labels are ignored, and conflicts resolve to 1.
    """
    labelled = materialize(
        labels.filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    # Pre-filter by hash to about twice the sample size, to bound the rows that the limit sends to a single task.
    hash_fraction = F.xxhash64("doc_id") / 2.0**64 + 0.5
    candidates = labelled.filter(
        hash_fraction * labelled.count() <= 2 * max_documents + 100
    )
    sampled_labels = candidates.orderBy(hash_fraction, "doc_id").limit(max_documents)
    sample = materialize(
        docs.select("doc_id", F.make_valid_utf8(text_or_empty()).alias("text"))
        .join(F.broadcast(materialize(sampled_labels)), "doc_id")
        .filter(F.length("text") <= max_characters)
        .groupBy("text")
        .agg(F.max("label").alias("label"))
        .select(F.xxhash64("text").alias("lot"), "text", "label")
    )
    hashes, lengths = (
        sample.select("lot", F.length("text")).toArrow().sort_by("lot").columns
    )
    cutoff_index = np.searchsorted(
        np.cumsum(lengths.to_numpy(), dtype=np.int64), max_characters, side="right"
    )
    return (
        sample.filter(F.col("lot") < hashes[cutoff_index].as_py())
        if cutoff_index < len(hashes)
        else sample
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def minimise(
    initial: Parameters,
    grad_fn: Callable[[Parameters], Parameters],
    steps: int,
    rate: float,
) -> Parameters:
    """Optimise the parameters with Adam (Kingma and Ba, 2015), decaying the learning rate linearly to zero."""
    params = {name: value.copy() for name, value in initial.items()}
    first_moment, second_moment = (
        {name: np.zeros_like(value) for name, value in initial.items()}
        for _ in range(2)
    )
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - step / (steps + 1)) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        )
        for name, grad in grad_fn(params).items():
            first_moment[name] += 0.1 * (grad - first_moment[name])
            second_moment[name] += 0.001 * (grad * grad - second_moment[name])
            params[name] -= (
                step_size * first_moment[name] / (np.sqrt(second_moment[name]) + 1e-8)
            )
    return params
