"""Tests that the quality rules match a pure Python reference and run as a single projection."""

import random
from collections import Counter

from tests.llm.support import (
    collect_dicts,
    documents,
    executed_plan,
    make_edge_case_rows,
    make_document_rows,
    read_parquet_rows,
    split_words,
)
from tickframe.llm import queries
from tickframe.llm.corpus import WORD_PATTERN, read_corpus_table
from tickframe.llm.quality_rules import Rule, apply_quality_rules

GOOD_TEXT = "The river rose in the night, and by morning the lower fields lay under a sheet of brown water."


def reference_counts(text: str | None) -> dict[str, int]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                start + n
                for start, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for n in range(5)
            }
        ),
    }


def test_counts_match_reference_on_edge_cases(spark):
    rng = random.Random(0)
    texts = [
        "".join(
            rng.choices(["a ", "b ", "A ", "\n", "#", "😀"], [9, 9, 1, 3, 1, 1], k=n)
        )
        for n in range(80)
    ]
    rows = make_document_rows(texts) + make_edge_case_rows()
    actual = collect_dicts(apply_quality_rules(documents(spark, rows)))
    assert len(actual) == len(rows) and all(row["label"] == "extra" for row in actual)
    assert all(reference_counts(row["text"]).items() <= row.items() for row in actual)


def test_ngram_hash_collisions_are_not_counted_as_repeats(spark):
    # With this many 5-grams, about ten 32-bit hash collisions are expected.
    text = " ".join(f"w{n}" for n in [*range(300_000), *range(7)])
    result_df = apply_quality_rules(documents(spark, make_document_rows([text])))
    assert collect_dicts(result_df, "n_repeat_words") == [{"n_repeat_words": 14}]


def test_reports_failed_rules_by_name(spark):
    cases = {
        GOOD_TEXT: [],
        "Too short to judge": ["n_words"],
        GOOD_TEXT.upper(): ["capital_ratio"],
        GOOD_TEXT.replace(" the ", " #the "): ["symbol_ratio"],
        f"{GOOD_TEXT} {GOOD_TEXT}": ["repeat_word_ratio"],
        " ".join(f"item{n}" for n in range(50)): ["stop_word_ratio"],
        "\n".join(f"- {word}" for word in sorted(set(GOOD_TEXT.split()))): [
            "bullet_line_ratio"
        ],
        GOOD_TEXT + "\nagain" * 4: ["dup_line_ratio"],
        "\n".join(f"the story {n} goes on..." for n in range(10)): [
            "ellipsis_line_ratio"
        ],
        None: ["n_words", "mean_word_length"],
    }
    actual = collect_dicts(
        apply_quality_rules(documents(spark, make_document_rows(cases)))
    )
    assert {row["text"]: row["failed_rules"] for row in actual} == cases
    assert [row["text"] for row in actual if row["kept"]] == [GOOD_TEXT]


def test_bounds_are_inclusive_and_empty_inputs_are_allowed(spark):
    docs_df = documents(spark, make_document_rows(["a", "a b", "a b c", "a b c d"]))
    assert (
        apply_quality_rules(docs_df, [Rule("n_words", 2, 3)]).filter("kept").count()
        == 2
    )
    assert apply_quality_rules(docs_df, []).filter("kept").count() == 4
    assert collect_dicts(apply_quality_rules(documents(spark, []))) == []


def test_plan_tokenizes_once_without_shuffles_or_python_udfs(
    spark, sample_dir, settings
):
    settings({"spark.sql.debug.maxToStringFields": 1000})
    plan = executed_plan(
        apply_quality_rules(read_corpus_table(spark, sample_dir, "documents"))
    )
    assert (
        plan.count(f"{WORD_PATTERN}, 0)") == 1
        and "Exchange" not in plan
        and "Python" not in plan
    )


def test_report_matches_reference_counts_and_labels(spark, sample_dir):
    report = {
        row["doc_id"]: row
        for row in collect_dicts(queries.quality_rule_report(spark, sample_dir))
    }
    for document in read_parquet_rows(sample_dir, "documents"):
        counts, row = reference_counts(document["text"]), report[document["doc_id"]]
        assert counts.items() <= row.items()
        assert row["base_failed"] == (
            counts["n_words"] < 10 or 5 * counts["n_repeat_words"] > counts["n_words"]
        )
    is_correct = [
        report[row["doc_id"]]["kept"] == row["quality"]
        for row in read_parquet_rows(sample_dir, "labels")
    ]
    assert sum(is_correct) > 0.95 * len(is_correct)
