"""Test that secret detection matches reference regexes and that findings are classified by ownership.

All credentials in this file are fake test values.
"""

import hashlib
import random
import re
from operator import itemgetter

from tests.llm.support import (
    collect_dicts,
    documents,
    executed_plan,
    make_edge_case_rows,
    make_document_rows,
    read_parquet_rows,
)
from tickframe.llm import queries
from tickframe.llm.credentials import scan_secrets

# Secret kind -> (regex, capture group to check, minimum length of that group).
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def reference_secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_strict_findings_match_reference_regexes_on_edge_cases(spark):
    rng = random.Random(0)
    parts = [
        "Token=",
        "api_key: '",
        'PASSWD" = ',
        "to\u212aen=",
        "AKIA",
        "Q7Q7Q7Q7",
        "0123456789ab",
        "x",
        " ",
        "😀",
    ]
    rows = (
        make_document_rows("".join(rng.choices(parts, k=10)) for _ in range(400))
        + make_edge_case_rows()
    )
    scanned = scan_secrets(documents(spark, rows))
    result = collect_dicts(scanned, "text", "findings")
    assert len(result) == len(rows) and "Python" not in executed_plan(scanned)
    for row in result:
        strict_spans = [
            (span["kind"], span["start"], span["end"])
            for span in row["findings"]
            if span["kind"] in PATTERNS
        ]
        assert strict_spans == reference_secret_spans(row["text"])
    assert set(PATTERNS) <= {span["kind"] for row in result for span in row["findings"]}


def test_ownership_separates_examples_from_leaks(spark):
    live_token = "ghp_" + "q1W2e3R4t5Y6u7I8o9"
    example_token = "ghp_" + "Z9x8C7v6B5n4M3a2S1"
    cases = {
        "é token=k3Jx9Qw2 end": (
            ["ann"] * 60,
            "é [SECRET] end",
            [("assign", "live", 60, 1)],
        ),
        "token=h7Gf5Ds3": (
            ["ann", "bo", None],
            "token=h7Gf5Ds3",
            [("assign", "example", 4, 3)],
        ),
        "secret: h7Gf5Ds3": ([None], "secret: h7Gf5Ds3", [("assign", "example", 4, 3)]),
        "token=m1Nb2Vc3": (
            ["ann", "bo"] * 26,
            "token=m1Nb2Vc3",
            [("assign", "example", 52, 2)],
        ),
        "password=changeme1": (
            ["ann"],
            "password=changeme1",
            [("assign", "placeholder", 1, 1)],
        ),
        f"use {live_token}": (
            ["bo", "cy"],
            "use [SECRET]",
            [("prefixed", "live", 2, 2)],
        ),
        f"use {example_token}": (["ann", "bo", "cy"], f"use {example_token}", []),
        "db://me:p4Ss9w0Rd@host": (
            ["cy"],
            "db[SECRET]host",
            [("url_login", "live", 1, 1)],
        ),
    }
    occurrences = [
        (text, owner) for text, (owners, _, _) in cases.items() for owner in owners
    ]
    rows = [
        {"doc_id": doc_id, "text": text, "source": owner}
        for doc_id, (text, owner) in enumerate(occurrences)
    ]
    result = collect_dicts(scan_secrets(documents(spark, rows * 2)))
    assert len(result) == 2 * len(rows)
    for row in result:
        verdicts = list(
            map(
                itemgetter("kind", "verdict", "n_repositories", "n_owners"),
                row["findings"],
            )
        )
        assert (row["redacted_text"], verdicts) == cases[row["text"]][1:]


def test_redacts_standalone_tokens_with_known_prefixes(spark):
    tokens = [
        prefix + "q1W2e3R4t5Y6u7I8o9"
        for prefix in ("ghp_", "xoxb-", "sk_live_", "AIza")
    ]
    result = collect_dicts(
        scan_secrets(documents(spark, make_document_rows(tokens))), "redacted_text"
    )
    assert result == [{"redacted_text": "[SECRET]"}] * len(tokens)


def test_empty_input_returns_no_rows(spark):
    assert collect_dicts(scan_secrets(documents(spark, []))) == []


def test_report_matches_reference_regexes(spark, sample_dir):
    report = {
        row["doc_id"]: row
        for row in collect_dicts(queries.secret_report(spark, sample_dir))
    }
    for document in read_parquet_rows(sample_dir, "documents"):
        row, spans = report[document["doc_id"]], reference_secret_spans(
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


def test_verdicts_match_distinct_repository_and_owner_counts(spark):
    rng = random.Random(5)
    secrets = [hashlib.sha256(bytes([n])).hexdigest()[:30] for n in range(60)]
    occurrences = [
        (rng.choice([None, *range(12)]), rng.choice("aaaabbc"), rng.choice(secrets))
        for _ in range(250)
    ]
    rows = [
        {"doc_id": repository, "source": owner, "text": f"see {value}"}
        for repository, owner, value in occurrences
    ]
    result = collect_dicts(
        scan_secrets(documents(spark, rows), max_repositories=4), "text", "findings"
    )
    for row in result:
        repositories = {
            (owner, repository)
            for repository, owner, value in occurrences
            if value in row["text"]
        }
        n_owners = len({owner for owner, _ in repositories})
        verdict = (
            "example"
            if n_owners > 2 or (n_owners > 1 and len(repositories) > 4)
            else "live"
        )
        get_verdict_fields = itemgetter("verdict", "n_repositories", "n_owners")
        assert list(map(get_verdict_fields, row["findings"])) == [
            (verdict, len(repositories), n_owners)
        ]
    assert len(result) == len(rows) and {
        row["findings"][0]["verdict"] for row in result
    } == {"example", "live"}
