"""Test that line deduplication matches an exact in-memory reference regardless of Bloom filter size."""

import random
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.support import (
    ascii_lower,
    run_duckdb_query,
    collect_dicts,
    documents,
    make_edge_case_rows,
    random_text,
    make_document_rows,
)
from tests.support import assert_same_rows
from tickframe.llm import queries, sql
from tickframe.llm.line_dedup import dedup_lines, build_duplicate_filter


def normalize_line(line: str) -> str:
    return ascii_lower(line.strip(" \t\n\v\f\r"))


def make_corpus() -> list[dict]:
    rng = random.Random(0)
    lines = [random_text(rng, 12) for _ in range(40)] + [
        "é" * 39,
        "é" * 40,
        "É" * 40,
        "",
    ]
    formatters = [str, str.upper, "\t{} \r".format]
    texts = [
        "\n".join(rng.choice(formatters)(line) for line in rng.choices(lines, k=4))
        for _ in range(90)
    ]
    rows = make_document_rows(texts)
    return [
        *rows,
        *rows[:5],
        {**rows[6], "doc_id": 7},
        {**rows[8], "doc_id": None},
        *make_edge_case_rows(),
    ]


@pytest.mark.parametrize(
    ("keep", "max_filter_bytes"), [("last", 1 << 20), ("first", 8)]
)
def test_dedup_lines_matches_reference(spark, settings, keep, max_filter_bytes):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    rows = make_corpus()
    doc_ids_by_line = defaultdict(set)
    for row in rows:
        for line in (row["text"] or "").split("\n"):
            doc_ids_by_line[normalize_line(line)].add(row["doc_id"])
    select_id = max if keep == "last" else min
    retained_id_by_line = {
        key: select_id(ids, key=lambda doc_id: -1 if doc_id is None else doc_id)
        for key, ids in doc_ids_by_line.items()
        if len(key) >= 40 and len(ids) >= 5
    }

    actual = collect_dicts(
        dedup_lines(
            documents(spark, rows), keep=keep, max_filter_bytes=max_filter_bytes
        )
    )
    assert len(actual) == len(rows) and 10 < len(retained_id_by_line) < 40
    for row in actual:
        lines = (row["text"] or "").split("\n")
        expected_lines = [
            line
            for line in lines
            if retained_id_by_line.get(normalize_line(line), row["doc_id"])
            == row["doc_id"]
        ]
        assert (row["n_lines"], row["n_dropped"]) == (
            len(lines),
            len(lines) - len(expected_lines),
        )
        assert row["kept_text"] == (row["text"] and "\n".join(expected_lines))


def test_bloom_filter_stays_sparse_for_unique_lines(spark):
    docs = documents(
        spark, make_document_rows(f"line {n}\nanother line {n}" for n in range(4000))
    )
    blocks = build_duplicate_filter(docs, min_length=1, max_bytes=1 << 20)
    assert np.unpackbits(blocks.view(np.uint8)).mean() < 0.05


def test_empty_input_returns_no_rows(spark):
    assert collect_dicts(dedup_lines(documents(spark, []))) == []


def test_report_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        queries.line_dedup_report(spark, sample_dir),
        run_duckdb_query(sample_dir, sql.LINE_DEDUP_REPORT),
    )
