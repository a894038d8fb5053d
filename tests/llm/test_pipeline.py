"""Test that each pipeline stage applies its changes without dropping any other data."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    collect_dicts,
    documents,
    make_edge_case_rows,
    random_text,
    make_document_rows,
)
from tests.support import make_arrow_table
from tickframe.llm.corpus import SCHEMAS


@pytest.fixture
def corpus_dir(tmp_path):
    def write_tables(**tables: list[dict]) -> str:
        for name, schema in SCHEMAS.items():
            pq.write_table(
                make_arrow_table(schema, tables.get(name, [])),
                tmp_path / f"{name}.parquet",
            )
        return str(tmp_path)

    return write_tables


def test_each_stage_removes_injected_defects(spark, corpus_dir, tmp_path):
    rng = random.Random(0)
    footer = random_text(rng, 12)
    question = random_text(rng, 15)
    good_texts = [random_text(rng, 200) + f"\n{footer}" * (n < 6) for n in range(60)]
    spam = make_document_rows(
        (random_text(rng, 100).upper().replace(" ", "!!! ") for _ in range(20)),
        first_id=100,
    )
    duplicates = make_document_rows(
        [good_texts[10], f"{good_texts[11]} more"], first_id=200
    )
    footer_only = make_document_rows([footer], first_id=-1)
    contaminated = make_document_rows(
        [f"{random_text(rng, 100)} {question} {random_text(rng, 100)}"], first_id=300
    )
    labels = [
        {"doc_id": n, "quality": int(n < 100)} for n in [*range(40), *range(100, 112)]
    ]
    input_dir = corpus_dir(labels=labels, benchmark=[{"item_id": 1, "text": question}])

    docs = documents(
        spark,
        [
            *make_document_rows(good_texts),
            *spam,
            *duplicates,
            *footer_only,
            *contaminated,
            *make_edge_case_rows(),
        ],
    )
    columns, rows_by_stage = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage(spark, docs, input_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        rows_by_stage[name] = [
            row for row in collect_dicts(docs) if row["doc_id"] in range(-1, 1000)
        ]

    ids = {
        name: sorted(row["doc_id"] for row in rows)
        for name, rows in rows_by_stage.items()
    }
    assert ids["quality_classifier"] == [-1, *range(60), 200, 201, 300]
    assert ids["line_dedup"] == [*range(60), 200, 201, 300]
    assert [
        row["doc_id"] for row in rows_by_stage["line_dedup"] if footer in row["text"]
    ] == [5]
    assert all(
        row["n_chars"] == len(row["text"]) for row in rows_by_stage["line_dedup"]
    )
    assert ids["near_dedup"] == [*range(60), 300]
    assert ids["decontamination"] == list(range(60))
    assert all(
        row[name] == "extra"
        for row in rows_by_stage["decontamination"]
        for name in CONFLICTING_COLUMNS
    )
    assert (
        set() < set(ids["source_mix"]) <= set(range(60))
        and max(Counter(ids["source_mix"]).values()) <= 3
    )


def test_each_stage_handles_edge_case_rows(spark, corpus_dir):
    labels = [
        {"doc_id": doc_id, "quality": int(doc_id > 9001)}
        for doc_id in (9001, 9004, 9005)
    ]
    input_dir = corpus_dir(labels=labels, benchmark=[{"item_id": 1, "text": "one"}])
    rows = make_edge_case_rows()
    input_counts = Counter((row["doc_id"], row["text"]) for row in rows)

    def count_stage_output(stage: str) -> Counter:
        output_rows = collect_dicts(
            dict(corpus_pipeline.STAGES)[stage](
                spark, documents(spark, rows), input_dir
            )
        )
        assert all(
            row[name] == "extra"
            for row in output_rows
            for name in CONFLICTING_COLUMNS
            if name != "epoch"
        )
        return Counter((row["doc_id"], row["text"]) for row in output_rows)

    high_quality = count_stage_output("quality_classifier")
    assert all(text for _, text in high_quality) and high_quality <= input_counts
    assert all(
        high_quality[doc_id, text] == n
        for (doc_id, text), n in input_counts.items()
        if doc_id in (9004, 9005)
    )

    assert count_stage_output("line_dedup") == input_counts
    duplicate_id_rows = [
        (shared_id, max(text for doc_id, text in input_counts if doc_id == shared_id))
        for shared_id in (9004, 9005)
    ]
    assert count_stage_output("near_dedup") == input_counts - Counter(duplicate_id_rows)
    assert count_stage_output("decontamination") == input_counts - Counter(
        [(2**63 - 1, "One")]
    )

    mixed = count_stage_output("source_mix")
    assert mixed and all(
        text.strip() and n <= 3 * input_counts[doc_id, text]
        for (doc_id, text), n in mixed.items()
    )


def test_empty_corpus_returns_no_rows(spark, corpus_dir):
    assert collect_dicts(corpus_pipeline.run(spark, corpus_dir())) == []


def test_run_raises_without_usable_labels(spark, corpus_dir):
    input_dir = corpus_dir(
        documents=make_document_rows("ab"),
        labels=[{"doc_id": 0}, {"doc_id": 9, "quality": 1}],
    )
    with pytest.raises(ValueError, match="usable quality label"):
        corpus_pipeline.run(spark, input_dir)


def test_failed_run_resumes_after_last_completed_stage(
    spark, corpus_dir, tmp_path, monkeypatch
):
    input_dir = corpus_dir(documents=make_document_rows("abcd"))
    work_dir = str(tmp_path / "work")
    calls = []

    def first_stage(spark, docs, data_dir):
        calls.append("first")
        return docs.filter("doc_id > 0")

    def second_stage(spark, docs, data_dir):
        calls.append("second")
        return docs.filter(
            "doc_id < 3"
            if calls.count("second") > 1
            else F.raise_error("text").cast("boolean")
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        corpus_pipeline.run(spark, input_dir, work_dir)
    assert sorted(
        row["text"]
        for row in collect_dicts(corpus_pipeline.run(spark, input_dir, work_dir))
    ) == ["b", "c"]
    assert calls == ["first", "second", "second"]
