"""Test that PII detection matches reference regexes and that identifying terms are redacted.

All names, addresses and numbers in these tests are synthetic.
"""

import hashlib
import math
import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from tests.llm.support import (
    collect_dicts,
    documents,
    executed_plan,
    make_edge_case_rows,
    random_text,
    make_document_rows,
    read_parquet_rows,
)
from tickframe.llm import personal_data, queries
from tickframe.llm.personal_data import sanitize


def digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(number: list[int]) -> bool:
    return (
        sum(number[::-2]) + sum(sum(divmod(2 * digit, 10)) for digit in number[-2::-2])
    ) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda text: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 14 <= len(digits(text)) <= 19 and passes_luhn(digits(text)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text: 10 <= len(digits(text)) <= 15),
}


def reference_entity_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        if kind != "email" or "@" in (text or "")
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_entities_match_reference_regexes_on_edge_cases(spark):
    rng = random.Random(0)
    parts = [
        "a@b.c",
        "_",
        "@",
        ".",
        "-",
        " ",
        "😀",
        "\n",
        "+1",
        "(555)",
        "10.0.0.255",
        "256",
        "007",
        "4111111111111111",
    ]
    rows = (
        make_document_rows("".join(rng.choices(parts, k=12)) for _ in range(400))
        + make_edge_case_rows()
    )
    sanitized = sanitize(documents(spark, rows))
    actual = collect_dicts(sanitized, "text", "spans", "sanitized_text")
    assert len(actual) == len(rows) and "Python" not in executed_plan(sanitized)
    for row in actual:
        assert [
            (span["kind"], span["start"], span["end"]) for span in row["spans"]
        ] == reference_entity_spans(row["text"])
        assert (row["sanitized_text"] == row["text"]) == (not row["spans"])
    assert {span["kind"] for row in actual for span in row["spans"]} == set(PATTERNS)


def test_sanitize_handles_long_matches_and_many_entities(spark):
    cases = {
        "1 " * 100_000: "1 " * 100_000,
        "a@" + "b." * 100_000 + "c": "[EMAIL]",
        "é 10.0.0.1 " * 20_000: "é [IP] " * 20_000,
        "\ufeff😀 1.2.3.4@mail.example\ufeff or +44 20 7946 0000.": "\ufeff😀 [EMAIL]\ufeff or [PHONE].",
    }
    actual = collect_dicts(
        sanitize(documents(spark, make_document_rows(cases))), "text", "sanitized_text"
    )
    assert {row["text"]: row["sanitized_text"] for row in actual} == cases


def test_identifying_terms_are_redacted_in_all_documents(spark):
    rng, padding = random.Random(1), " ." * 60
    cases = {
        "the Ruvonen office: jo@mail.example": "the ru… office: [EMAIL]",
        "the Jo@Mail.example, ask RUVONEN or Zwyx": "the [EMAIL], ask ru… or [REMOVED]",
        f"the ruvonen zwyx jo@mail.example{padding} distant": f"the ru… [REMOVED] [EMAIL]{padding} [REMOVED]",
        f"the ruvonen jo@mail.example{padding} distant": f"the ru… [EMAIL]{padding} [REMOVED]",
        "the word Ruvonen without any address": "the word ru… without any address",
        "the copied once only 10.1.1.1": "the copied once only [IP]",
    }
    texts = [
        *cases,
        "the copied once only 10.1.1.1",
        *(f"the {random_text(rng, 20)}" for _ in range(1500)),
    ]
    actual = collect_dicts(
        sanitize(documents(spark, make_document_rows(texts))), "text", "sanitized_text"
    )
    assert {
        row["text"]: row["sanitized_text"]
        for row in actual
        if row["text"] != row["sanitized_text"]
    } == cases


def test_terms_match_brute_force_document_level_cooccurrence(spark):
    rng, body = random.Random(2), " the" * 60
    names = [f"name{letter}" for letter in "abcdefghijklmnopqrst"]
    texts = [f"the {n}" for n in range(300)]
    for person_id, name in enumerate(names):
        for n in range(rng.randint(1, 6)):
            heading = rng.choice([name, name, name.upper(), rng.choice(names)])
            texts += [
                f"{heading} {n}{body} 10.0.0.{person_id}, 10.0.1.{person_id}"
            ] * rng.randint(1, 2)
        texts += [f"the {name}"] * rng.randint(0, 1)
    assert_terms_match_brute_force(spark, texts, names)


def test_terms_match_brute_force_when_entities_are_split_into_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(personal_data, "BLOCK_ENTITIES", 4)
    rng = random.Random(3)
    names = [f"name{first}{second}" for first in "abcdefgh" for second in "abcdefgh"]
    entries = [f"{name} 10.0.0.{person_id}" for person_id, name in enumerate(names)]
    contact_lists = [" ".join(rng.sample(entries, 30)) for _ in range(8)]
    name_only_texts = [
        f"the {name} {n}" for name in names[::2] for n in range(rng.randint(1, 3))
    ]
    assert_terms_match_brute_force(
        spark,
        [*contact_lists, *name_only_texts, *(f"the {n}" for n in range(300))],
        names,
    )


def test_skewed_term_entity_join_is_distributed_across_tasks(spark):
    terms, entities = (
        spark.range(2560).selectExpr("7L AS content", f"id AS {name}")
        for name in ("term", "entity")
    )
    pairs = personal_data.join_terms_to_entities(terms, entities).select(
        F.spark_partition_id().alias("task")
    )
    pairs_per_task = [
        row["count"] for row in collect_dicts(pairs.groupBy("task").count())
    ]
    assert (
        sum(pairs_per_task) == 2560**2 and max(pairs_per_task) < sum(pairs_per_task) / 2
    )


def assert_terms_match_brute_force(spark, texts: list[str], names: list[str]) -> None:
    docs_by_entity = defaultdict(set)
    docs_by_term = defaultdict(set)
    for n, text in enumerate(texts):
        for _, start, end in reference_entity_spans(text):
            docs_by_entity[text[start:end]].add(n)
        for term in re.findall("[a-z]{3,}", text.lower()):
            docs_by_term[term].add(n)
    expected = {
        term
        for term, term_docs in docs_by_term.items()
        for entity_docs in docs_by_entity.values()
        if len({texts[n] for n in term_docs & entity_docs}) >= 2
        and math.log(len(term_docs & entity_docs) / len(term_docs))
        > 0.05 * math.log(len(entity_docs) / len(texts))
    }
    assert expected and expected < set(names)

    actual = collect_dicts(
        sanitize(documents(spark, make_document_rows(texts))), "text", "spans"
    )
    assert len(actual) == len(texts)
    for row in actual:
        redacted = [
            row["text"][span["start"] : span["end"]]
            for span in row["spans"]
            if span["kind"] == "term"
        ]
        assert redacted == [
            word for word in row["text"].split() if word.lower() in expected
        ]


def test_empty_input_returns_no_rows(spark):
    assert collect_dicts(sanitize(documents(spark, []))) == []


def test_report_matches_reference_regexes(spark, sample_dir):
    report = {
        row["doc_id"]: row
        for row in collect_dicts(queries.personal_data_report(spark, sample_dir))
    }
    for document in read_parquet_rows(sample_dir, "documents"):
        row, spans = report[document["doc_id"]], reference_entity_spans(
            document["text"]
        )
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row["spans"].split(","))
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in PATTERNS
        )
