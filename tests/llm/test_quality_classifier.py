"""Tests for the attention-based quality classifier: gradients, full-document scoring and held-out accuracy."""

import random
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    collect_dicts,
    documents,
    make_labels_df,
    make_edge_case_rows,
    random_text,
    make_document_rows,
    read_parquet_rows,
)
from tests.support import make_arrow_table, collect_tuples
from tickframe.llm import queries
from tickframe.llm.corpus import SCHEMAS
from tickframe.llm.learning import labelled_sample
from tickframe.llm.quality_classifier import (
    AttentionPass,
    Bags,
    QualityClassifier,
    initial_weights,
)
from tickframe.llm.tokens import Words

# Synthetic spam text.
SPAM = "BUY!!! NOW$$$ " * 30


def test_gradient_matches_finite_differences():
    np_rng = np.random.default_rng(0)
    rng = random.Random(0)
    bags = Bags.of(pa.array([random_text(rng, 150) + SPAM, None, random_text(rng, 99)]))
    targets = np.array([0, 1, 1])
    weight_templates = initial_weights(bags.features.shape[1], np_rng)
    weights = {
        name: np_rng.normal(0, 0.4, value.shape)
        for name, value in weight_templates.items()
    }

    def compute_loss(name: str, delta: np.ndarray) -> float:
        scores = AttentionPass({**weights, name: weights[name] + delta}, bags).scores
        return -np.log(np.where(targets, scores, 1 - scores)).mean()

    for name, grad in AttentionPass(weights, bags).gradient(targets).items():
        delta = np_rng.normal(0, 1e-6, grad.shape)
        assert (
            compute_loss(name, delta) - compute_loss(name, -delta)
        ) / 2 == pytest.approx((grad * delta).sum(), rel=1e-4)


@pytest.mark.parametrize("n_texts", [0, 1, 300])
def test_chunked_bags_match_unchunked_bags(n_texts):
    rng = random.Random(3)
    texts = [
        *(row["text"] for row in make_edge_case_rows()),
        *(random_text(rng, rng.randint(0, 400)) for _ in range(300)),
    ]
    unchunked, chunked = (
        factory(pa.array(texts[:n_texts], pa.string()))
        for factory in (Bags.of, Bags.of_many)
    )
    assert np.array_equal(unchunked.offsets, chunked.offsets) and np.array_equal(
        unchunked.features, chunked.features
    )


def reference_score(weights: dict, text: str) -> float:
    """Compute the expected score one passage at a time. Assumes words are separated by single spaces."""

    def sqrt_frequencies(bucket_ids: list[int], n_buckets: int) -> list[float]:
        return [
            (Counter(bucket_ids)[bucket] / max(len(bucket_ids), 1)) ** 0.5
            for bucket in range(n_buckets)
        ]

    def encode(words: list[str]) -> np.ndarray:
        hashes = Words.of(pa.array([" ".join(words)])).hashes().tolist()
        utf8_bytes = f"{' '.join(words)} ".encode()
        features = [
            *sqrt_frequencies(
                [byte if byte < 128 else 120 + byte // 16 for byte in utf8_bytes], 136
            ),
            *sqrt_frequencies([min(len(word.encode()), 16) - 1 for word in words], 16),
            *sqrt_frequencies([(value >> 32) * 96 >> 32 for value in hashes], 96),
            *sqrt_frequencies(
                [previous == current for previous, current in pairwise([None, *words])],
                2,
            ),
            *sqrt_frequencies([word in words[:i] for i, word in enumerate(words)], 2),
            len(words) / 48,
        ]
        return np.tanh(features @ weights["encoder"] + weights["encoder_bias"])

    words = text.split()
    n_passages = max(-(-len(words) // 48), 1)
    embeddings = [
        encode(
            [word for i, word in enumerate(words) if i * n_passages // len(words) == k]
        )
        for k in range(n_passages)
    ]
    gated = [
        np.tanh(embedding @ weights["content"])
        / (1 + np.exp(-embedding @ weights["gate"]))
        for embedding in embeddings
    ]
    pooled = np.average(
        embeddings, axis=0, weights=np.exp(np.array(gated) @ weights["salience"])
    )
    return 1 / (1 + np.exp(-pooled @ weights["output"] - weights["output_bias"][0]))


def test_scores_match_reference_implementation(spark):
    np_rng = np.random.default_rng(1)
    rng = random.Random(1)
    weights = {
        name: np_rng.normal(0, 0.4, value.shape)
        for name, value in initial_weights(253, np_rng).items()
    }
    texts = [
        None,
        "",
        SPAM.strip(),
        *(random_text(rng, n_words) for n_words in (1, 47, 48, 49, 96, 97, 500)),
    ]
    for row in collect_dicts(
        QualityClassifier(weights).score(documents(spark, make_document_rows(texts)))
    ):
        assert row["score"] == pytest.approx(
            reference_score(weights, row["text"] or ""), abs=1e-5
        )
        assert row["kept"] == row["label"] == "extra"


@pytest.mark.parametrize(
    ("report", "folds", "fold"),
    [(queries.quality_scores, 4, 2), (queries.toxicity_scores, 3, 1)],
)
def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path, report, folds, fold):
    rng = random.Random(2)
    rows = make_document_rows(
        f"{random_text(rng, 40)} {'glorpish' * (n % 5 == 0)}" for n in range(300)
    )

    def compute_scores(flip_held_out: bool) -> list[tuple]:
        labels = [
            int(
                (n % 5 == 0)
                ^ (flip_held_out and zlib.crc32(str(n).encode()) % folds == fold)
            )
            for n in range(300)
        ]
        label_rows = [
            {"doc_id": n, "quality": label, "toxic": label}
            for n, label in enumerate(labels)
        ]
        (data_dir := tmp_path / str(flip_held_out)).mkdir()
        for name, table_rows in (("documents", rows), ("labels", label_rows)):
            pq.write_table(
                make_arrow_table(SCHEMAS[name], table_rows),
                data_dir / f"{name}.parquet",
            )
        return collect_tuples(report(spark, str(data_dir)), "doc_id", "score")

    baseline = compute_scores(flip_held_out=False)
    assert (
        baseline == compute_scores(flip_held_out=True)
        and len({score for _, score in baseline}) > 1
    )


def test_attention_detects_single_spam_passage(spark):
    rng = random.Random(0)

    def make_text(is_clean: bool) -> str:
        prefix = random_text(rng, rng.randint(0, 300))
        suffix = random_text(rng, rng.randint(9, 300))
        return f"{prefix} {suffix}" if is_clean else f"{prefix} {SPAM} {suffix}"

    train_df = documents(
        spark,
        make_document_rows(make_text(n % 2) for n in range(200))
        + make_edge_case_rows(),
    )
    model = QualityClassifier.fit(
        train_df, make_labels_df(spark, [(n, n % 2) for n in range(200)]), steps=300
    )

    long_text = random_text(rng, 3000)
    rows = (
        make_document_rows(
            [*(make_text(n % 2) for n in range(40)), f"{long_text} {SPAM}", long_text]
        )
        + make_edge_case_rows()
    )
    scored = collect_dicts(model.score(documents(spark, rows)), "doc_id", "score")
    assert len(scored) == len(rows) and all(0 <= row["score"] <= 1 for row in scored)
    assert all(
        (row["score"] >= 0.7) == row["doc_id"] % 2
        for row in scored
        if row["doc_id"] in range(42)
    )
    assert (
        AttentionPass(model.weights, Bags.of(pa.array([f"{long_text} {SPAM}"])))
        .attention[-2:]
        .sum()
        > 0.5
    )


def test_labelled_sample_respects_limits_and_ignores_invalid_labels(spark):
    docs_df = documents(
        spark,
        make_document_rows(
            [*(f"text {n:03}" for n in range(50)), "x" * 500, "text 000"]
        ),
    )
    labels_df = make_labels_df(
        spark,
        [
            (0, 0),
            (0, 1),
            (1, None),
            (None, 1),
            (2, 5),
            (777, 1),
            *((n, 0) for n in range(3, 52)),
        ],
    )
    label_by_text = {
        row["text"]: row["label"]
        for row in collect_dicts(labelled_sample(docs_df, labels_df, 100, 499))
    }
    assert label_by_text == {"text 000": 1, **{f"text {n:03}": 0 for n in range(3, 50)}}
    assert labelled_sample(docs_df, labels_df, 100, 85).count() == 10
    assert labelled_sample(docs_df, labels_df, 7, 10_000).count() == 7


def test_scores_default_to_half_without_labels(spark):
    model = QualityClassifier.fit(documents(spark, []), make_labels_df(spark, []))
    assert collect_dicts(model.score(documents(spark, []))) == []
    assert {
        row["score"]
        for row in collect_dicts(model.score(documents(spark, make_edge_case_rows())))
    } == {0.5}


def test_report_predicts_held_out_labels(spark, sample_dir):
    report = {
        row["doc_id"]: row
        for row in collect_dicts(queries.quality_scores(spark, sample_dir))
    }
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in report.items()
    )
    held_out = [
        row
        for row in read_parquet_rows(sample_dir, "labels")
        if report[row["doc_id"]]["held_out"]
    ]
    assert (
        sum(report[row["doc_id"]]["predicted"] == row["quality"] for row in held_out)
        >= 0.97 * len(held_out)
        > 0
    )
