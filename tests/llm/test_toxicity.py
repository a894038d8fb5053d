"""Tests for the toxicity model: fuzzy matching, quotation handling and learning the lexicon from labels.

The insults in this module are synthetic test data.
"""

import math
import random
import zlib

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
from tickframe.llm import queries
from tickframe.llm.toxicity import CUES, PRIOR_WEIGHTS, ToxicityModel


def classify_texts(spark, model: ToxicityModel, texts) -> dict:
    scored = collect_dicts(
        model.score(documents(spark, make_document_rows(texts), partitions=1)),
        "text",
        "score",
    )
    return {row["text"]: row["score"] >= 0.7 for row in scored}


def test_context_distinguishes_quotation_from_abuse(spark):
    model = ToxicityModel.fit(
        documents(spark, []), make_labels_df(spark, []), terms=["Idiot", "worthless"]
    )
    cases = {
        "What an idiot.": True,
        "you id!ot": True,
        "You 1DIOT!!!": True,
        "you are wrthles": True,
        "you idoit": True,
        'The sign read "no idiot may enter" in red.': False,
        "Le mot « idiot » vient du grec.": False,
        "He was called an idiot by the crowd.": False,
        "That is not worthless at all.": False,
        '"Hello," came the reply. Idiot. "Goodbye"': True,
        'An unclosed "quote hardly excuses an idiot': True,
        "A plain sentence that somebody said": False,
        "idiot": True,
        "filler " * 50_000 + "idiot": True,
        "": False,
        None: False,
    }
    assert classify_texts(spark, model, cases) == cases
    assert collect_dicts(model.score(documents(spark, []))) == []


def test_hits_report_match_details_and_abuse_scores(spark):
    model = ToxicityModel.fit(
        documents(spark, []), make_labels_df(spark, []), terms=["idiot"]
    )
    texts = [
        None,
        'He said "idiot" once.' + " and so on" * 5 + " You Idoit!",
        "all calm",
    ]
    null_row, toxic_row, clean_row = collect_dicts(
        model.score(documents(spark, make_document_rows(texts), partitions=1)).orderBy(
            "doc_id"
        )
    )
    assert null_row["hits"] == clean_row["hits"] == [] and toxic_row["n_hits"] == 2
    quoted_hit, abusive_hit = toxic_row["hits"]
    assert (quoted_hit["word"], quoted_hit["edits"], quoted_hit["quoted"]) == (
        "idiot",
        0,
        True,
    )
    assert (abusive_hit["word"], abusive_hit["edits"], abusive_hit["quoted"]) == (
        "idoit",
        1,
        False,
    )
    assert quoted_hit["abuse"] < 0.1 and 0.9 < abusive_hit["abuse"] < toxic_row["score"]


def test_learns_toxic_terms_and_benign_near_matches(spark):
    rng = random.Random(0)

    def add_context(word: str) -> str:
        return f"{random_text(rng, 20)} {word} {random_text(rng, 20)}"

    duplicated_text = add_context("glorpish bystander")
    toxic = [add_context(rng.choice(["glorpish", "snarfle"])) for _ in range(40)] + [
        f"{duplicated_text} {n}" for n in range(20)
    ]
    clean = [add_context(rng.choice(["snaffle", "tulip", "river"])) for _ in range(400)]
    docs_df = documents(
        spark, make_document_rows(toxic + clean) + make_edge_case_rows()
    )
    labels = [(n, int(n < len(toxic))) for n in range(460)] + [
        (9000, 0),
        (9004, 0),
        (9005, None),
        (None, 1),
    ]
    model = ToxicityModel.fit(docs_df, make_labels_df(spark, labels))
    assert model.lexicon.terms == ["glorpish", "snarfle"]

    cases = {
        "a snarfle": True,
        "a glorpsh": True,
        "a snaffle": False,
        "a bystander": False,
    }
    assert classify_texts(spark, model, cases) == cases
    scored = collect_dicts(model.score(documents(spark, make_edge_case_rows())))
    assert len(scored) == len(make_edge_case_rows()) and all(
        0 < row["score"] < 0.1 for row in scored
    )


def test_large_lexicon_matches_all_terms_including_long_term(spark):
    rng = random.Random(1)
    terms = [
        "".join(rng.choices("bcdfghjkwxz", k=30 if n == 0 else 8)) for n in range(2100)
    ]
    toxic = [" ".join(rng.sample(terms, len(terms))) for _ in range(14)]
    clean = [random_text(rng, 1000) for _ in range(300)]
    labels_df = make_labels_df(spark, [(n, int(n < len(toxic))) for n in range(314)])
    model = ToxicityModel.fit(
        documents(spark, make_document_rows(toxic + clean)), labels_df
    )
    assert model.lexicon.terms == sorted(set(terms)) and len(model.spellings) == len(
        set(terms)
    )
    assert {
        row["n_hits"]
        for row in collect_dicts(
            model.score(documents(spark, make_document_rows(terms))), "n_hits"
        )
    } == {1}


def test_scores_match_reference_implementation(spark):
    edit_distances = {"idiot": 0, "idoit": 1, "idiots": 1, "worthless": 0, "wrthles": 2}

    def reference_score(text: str) -> float:
        raw_words = text.split()
        words = [word.strip("«»").lower() for word in raw_words]
        clean_prob = 1 / (1 + math.exp(-4))
        for pos in (pos for pos, word in enumerate(words) if word in edit_distances):
            context = words[max(pos - 3, 0) : pos + 4]
            quote_start = max(
                (n for n in range(pos + 1) if raw_words[n].startswith("«")),
                default=math.inf,
            )
            quote_end = min(
                (
                    n
                    for n, word in enumerate(raw_words)
                    if n >= quote_start and word.endswith("»")
                ),
                default=-1,
            )
            features = {
                "hit": 1,
                "edits": edit_distances[words[pos]],
                "quoted": pos <= quote_end <= quote_start + 6,
                "near_other_hits": sum(word in edit_distances for word in context) > 1,
                **{
                    name: not set(cues.split()).isdisjoint(context)
                    for name, cues in CUES.items()
                },
            }
            clean_prob /= 1 + math.exp(
                sum(PRIOR_WEIGHTS[name] * value for name, value in features.items())
            )
        return 1 - clean_prob

    rng = random.Random(2)
    vocabulary = [
        *edit_distances,
        "«Idiot",
        "«so",
        "on»",
        "idiot»",
        "said",
        "not",
        "You",
        *["and"] * 25,
    ]
    texts = [
        " ".join(rng.choices(vocabulary, k=rng.randint(0, 25))) for _ in range(300)
    ]
    empty_dfs = documents(spark, []), make_labels_df(spark, [])
    model = ToxicityModel.fit(
        *empty_dfs, terms=["idiot", "worthless"], window=3, quotation_words=6
    )
    for row in collect_dicts(
        model.score(documents(spark, make_document_rows(texts))), "text", "score"
    ):
        assert row["score"] == pytest.approx(reference_score(row["text"]))


def test_report_predicts_held_out_labels(spark, large_sample_dir):
    report = {
        row["doc_id"]: row
        for row in collect_dicts(queries.toxicity_scores(spark, large_sample_dir))
    }
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in report.items()
    )
    held_out = [
        row
        for row in read_parquet_rows(large_sample_dir, "labels")
        if report[row["doc_id"]]["held_out"]
    ]
    outcomes = [(row["toxic"], report[row["doc_id"]]["predicted"]) for row in held_out]
    true_positives = outcomes.count((1, 1))
    assert true_positives >= 0.85 * (
        true_positives + outcomes.count((1, 0))
    ) and true_positives >= 0.95 * (true_positives + outcomes.count((0, 1)))
