"""Test that the stored model matches a pure-Python Katz backoff model and its probabilities sum to 1."""

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    ascii_lower,
    collect_dicts,
    documents,
    make_edge_case_rows,
    random_text,
    make_document_rows,
    read_parquet_rows,
    split_words,
)
from tickframe.llm import language_model, queries
from tickframe.llm.language_model import KatzModel, good_turing_discounts

END = None


def extract_ngrams(text: str | None, length: int) -> list[tuple]:
    tokens = [END] * (length - 1) + split_words(ascii_lower(text)) + [END]
    return [
        tuple(tokens[start : start + length])
        for start in range(len(tokens) - length + 1)
    ]


def reference_katz(texts: list[str | None], order: int):
    """Fit an in-memory Katz model and return a function mapping an n-gram to P(last word | context)."""
    counts_by_context = defaultdict(dict)
    discounts = {}
    for length in range(1, order + 1):
        counts = Counter(
            ngram for text in texts for ngram in extract_ngrams(text, length)
        )
        discounts[length] = good_turing_discounts(Counter(counts.values()))
        for ngram, count in counts.items():
            counts_by_context[ngram[:-1]][ngram[-1]] = count

    @cache
    def distribution(context: tuple) -> tuple[dict, float]:
        counts = counts_by_context[context]
        discounted = {
            word: count * discounts[len(context) + 1][min(count, 6)]
            for word, count in counts.items()
        }
        total = sum(counts.values()) + (discounted == counts)
        lower_order_mass = (
            sum(probability((*context[1:], word)) for word in counts) if context else 0
        )
        return {word: mass / total for word, mass in discounted.items()}, (
            1 - sum(discounted.values()) / total
        ) / (1 - lower_order_mass)

    def probability(ngram: tuple) -> float:
        seen_probs, backoff_weight = distribution(ngram[:-1])
        return seen_probs.get(ngram[-1]) or backoff_weight * (
            probability(ngram[1:]) if ngram[1:] else 1
        )

    return probability


def load_stored_katz(spark, model: KatzModel):
    """Return a probability function over word IDs and a word-to-ID mapping, using only the stored tables."""
    seen_probs, backoff_weights = {}, {}
    for length in range(model.order, 0, -1):
        word_cols, ngrams = [f"w{n + 1}" for n in range(length)], collect_dicts(
            model.probabilities(spark, length)
        )
        seen_probs |= {
            tuple(map(row.get, word_cols)): row["probability"] for row in ngrams
        }
        contexts = pq.read_table(f"{model.folder}/contexts/order={length}").to_pylist()
        backoff_weights |= {
            tuple(map(row.get, word_cols[:-1])): row["weight"] for row in contexts
        }

    def probability(ngram: tuple) -> float:
        return seen_probs.get(ngram) or backoff_weights.get(ngram[:-1], 1) * (
            probability(ngram[1:]) if ngram[1:] else 1
        )

    return probability, {row["word"]: row["w1"] for row in ngrams}


def expected_scores(
    train_texts: list[str | None], rows: list[dict], order: int
) -> list[dict]:
    probability = reference_katz(train_texts, order)
    counts = Counter(token for text in train_texts for token in extract_ngrams(text, 1))
    smoothed_total = counts.total() + len(counts) + 1
    return [
        {
            "doc_id": row["doc_id"],
            "n_tokens": len(tokens := extract_ngrams(row["text"], 1)),
            "n_known": sum(token in counts for token in tokens),
            "base_score": pytest.approx(
                sum(
                    math.log10((counts[token] + 1) / smoothed_total) for token in tokens
                ),
                rel=1e-9,
            ),
            "score": pytest.approx(
                sum(
                    map(
                        math.log10, map(probability, extract_ngrams(row["text"], order))
                    )
                ),
                rel=1e-9,
            ),
        }
        for row in rows
    ]


def sort_rows(rows: list[dict]) -> list[dict]:
    return sorted(rows, key=lambda row: (str(row["doc_id"]), row["n_tokens"]))


def test_discounted_mass_equals_singleton_count():
    frequencies = {1: 1000, 2: 300, 3: 140, 4: 80, 5: 50, 6: 35, 40: 3}
    discounts = good_turing_discounts(frequencies)
    assert discounts[1] == pytest.approx((0.6 - 0.21) / 0.79) and discounts[6] == 1
    assert sum(
        (1 - discounts[count]) * count * frequencies[count] for count in range(1, 6)
    ) == pytest.approx(1000)
    assert (
        set(good_turing_discounts({}))
        == set(good_turing_discounts({1: 3, 2: 50, 7: 1}))
        == {1}
    )


@pytest.mark.parametrize(("order", "max_broadcast"), [(1, 0), (2, 10_000), (3, 20)])
def test_stored_model_scores_match_reference(
    spark, tmp_path, settings, monkeypatch, order, max_broadcast
):
    monkeypatch.setattr(language_model, "_HOT_TOKENS", 300)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 50})
    rng = random.Random(0)
    texts = [
        random_text(rng, rng.randint(0, 80)).replace(" ", " the ", 30)
        for _ in range(900)
    ]
    train_rows = make_document_rows([*texts[:800], None, "", "A a"])
    rows = make_document_rows(texts[780:]) + make_edge_case_rows()
    KatzModel.fit(documents(spark, train_rows), order, str(tmp_path), max_broadcast)
    model = KatzModel.load(spark, str(tmp_path))
    expected = expected_scores([row["text"] for row in train_rows], rows, order)
    assert sort_rows(collect_dicts(model.score(documents(spark, rows)))) == sort_rows(
        expected
    )

    probability, word_ids = load_stored_katz(spark, model)
    for context in [
        ngram[:-1] for ngram in extract_ngrams(texts[0] + " unknown the", order)[-6:]
    ]:
        context_ids = tuple(word_ids.get(word, -1) for word in context)
        assert sum(
            probability((*context_ids, word_id)) for word_id in [*word_ids.values(), -1]
        ) == pytest.approx(1, abs=1e-12)


def test_counts_and_backoff_weights_are_stored_as_columns(spark, tmp_path):
    texts = ["a b a b", "A c", None]
    model = KatzModel.fit(documents(spark, make_document_rows(texts)), 2, str(tmp_path))
    unigrams, bigrams = (
        collect_dicts(model.probabilities(spark, length)) for length in (1, 2)
    )
    contexts = collect_dicts(spark.read.parquet(str(tmp_path / "contexts/order=2")))
    assert spark.read.parquet(str(tmp_path / "ngrams/order=2")).columns == [
        "w1",
        "w2",
        "count",
    ]
    word_by_id = {row["w1"]: row["word"] for row in unigrams}
    probability = reference_katz(texts, 2)
    counts = Counter(ngram for text in texts for ngram in extract_ngrams(text, 2))
    assert {
        (word_by_id[row["w1"]], word_by_id[row["w2"]]): (
            row["count"],
            row["probability"],
        )
        for row in bigrams
    } == {
        ngram: (count, pytest.approx(probability(ngram)))
        for ngram, count in counts.items()
    }
    assert {word_by_id[row["w1"]]: row["weight"] for row in contexts} == {
        first: pytest.approx(
            probability((first, "unknown")) / probability(("unknown",))
        )
        for first, _ in counts
    }


def test_fit_and_score_accept_empty_input(spark):
    model = KatzModel.fit(documents(spark, []))
    assert collect_dicts(model.score(documents(spark, []))) == []
    (row,) = collect_dicts(model.score(documents(spark, make_document_rows(["a b"]))))
    assert row == {
        "doc_id": 0,
        "n_tokens": 3,
        "n_known": 0,
        "base_score": 0,
        "score": 0,
    }


def test_report_fits_on_training_folds_only(spark, sample_dir):
    rows = read_parquet_rows(sample_dir, "documents")
    train_texts = {
        row["doc_id"]: row["text"]
        for row in rows
        if zlib.crc32(str(row["doc_id"]).encode()) % 7 != 2
    }
    n_tokens = sum(len(extract_ngrams(text, 1)) for text in train_texts.values())
    expected = [
        {**row, "held_out": row["doc_id"] not in train_texts, "train_tokens": n_tokens}
        for row in expected_scores(list(train_texts.values()), rows, 2)
    ]
    assert sort_rows(
        collect_dicts(queries.language_model_scores(spark, sample_dir))
    ) == sort_rows(expected)
