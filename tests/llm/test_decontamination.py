"""Test that the indexed search flags the same words as a brute-force sliding-window search."""

import random
import re
from pathlib import Path

import pytest

from tests.llm.support import (
    ascii_lower,
    run_duckdb_query,
    collect_dicts,
    documents,
    executed_plan,
    make_edge_case_rows,
    make_document_rows,
)
from tests.support import assert_same_rows, make_df
from tickframe.llm import queries, sql
from tickframe.llm.corpus import SCHEMAS, read_corpus_table
from tickframe.llm.decontamination import decontaminate
from tickframe.session import get_shared_dir


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def make_benchmark_df(spark, items):
    return make_df(
        spark,
        SCHEMAS["benchmark"],
        [{"item_id": item_id, "text": text} for item_id, text in items],
    )


@pytest.mark.parametrize(
    ("shard_bytes", "block_characters"), [(1 << 20, 10_000), (200, 50)]
)
def test_hits_match_brute_force_for_any_shard_and_block_size(
    spark, shard_bytes, block_characters
):
    rng = random.Random(0)

    def make_text(n_words: int) -> str:
        return "".join(
            rng.choice("aAbé7") + rng.choice([" ", ", ", "\n"]) for _ in range(n_words)
        )

    items = [(n, make_text(n % 4 + 4)) for n in range(8, 14)]
    items += [
        (2, "b 7"),
        (2, "one"),
        (3, "?!"),
        (4, None),
        (None, "é é é"),
        (100, items[0][1]),
        items[1],
    ]
    rows = make_document_rows(make_text(n) for n in range(60)) + make_edge_case_rows()
    result = collect_dicts(
        decontaminate(
            documents(spark, rows),
            make_benchmark_df(spark, items),
            4,
            shard_bytes,
            block_characters,
        )
    )

    assert len(result) == len(rows) and sum(row["n_hit"] > 0 for row in result) > 20
    for row in result:
        words, hits, ids = tokenize(row["text"]), set(), set()
        for item_id, item_words in (
            (item_id, tokenize(text)) for item_id, text in items if tokenize(text)
        ):
            width = min(len(item_words), 4)
            ngrams = [
                item_words[start : start + width]
                for start in range(len(item_words) - width + 1)
            ]
            for start in (
                start
                for start in range(len(words))
                if words[start : start + width] in ngrams
            ):
                hits.update(range(start, start + width))
                ids.add(item_id)
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (
            len(words),
            len(hits),
            sorted(map(str, ids - {None})),
        )
        assert len(row["spans"]) == sum(pos - 1 not in hits for pos in hits)
        assert tokenize(row["clean_text"]) == [
            word for pos, word in enumerate(words) if pos not in hits
        ]


def test_matches_do_not_cross_document_boundaries(spark):
    docs = documents(
        spark,
        make_document_rows(
            ["x what is", "the answer y", "😀 — What is THE answer? Fine."]
        ),
        partitions=1,
    )
    result = collect_dicts(
        decontaminate(docs, make_benchmark_df(spark, [(1, "what is the answer")])),
        "clean_text",
    )
    assert {row["clean_text"] for row in result} == {
        "x what is",
        "the answer y",
        "😀 — ? Fine.",
    }


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        collect_dicts(
            decontaminate(documents(spark, []), make_benchmark_df(spark, [(1, "a")]))
        )
        == []
    )
    result = decontaminate(
        documents(spark, make_document_rows(["a b"])), make_benchmark_df(spark, [])
    )
    assert collect_dicts(result, "n_words", "n_hit", "clean_text") == [
        {"n_words": 2, "n_hit": 0, "clean_text": "a b"}
    ]


def test_corpus_is_searched_once_without_shuffle(spark, sample_dir):
    tables = (
        read_corpus_table(spark, sample_dir, name)
        for name in ("documents", "benchmark")
    )
    plan = executed_plan(decontaminate(*tables))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_multi_block_matches_single_block_without_materializing_corpus(
    spark, sample_dir
):
    tables = [
        read_corpus_table(spark, sample_dir, name)
        for name in ("documents", "benchmark")
    ]

    def stored_file_sizes() -> dict[Path, int]:
        return {
            path: path.stat().st_size
            for path in Path(get_shared_dir(spark)).rglob("part-*")
        }

    single_block_df = decontaminate(*tables)
    existing_files = stored_file_sizes()
    multi_block_df = decontaminate(*tables, block_characters=16_000)
    bytes_written = sum(
        size for path, size in stored_file_sizes().items() if path not in existing_files
    )
    expected = collect_dicts(single_block_df.orderBy("doc_id"))
    assert collect_dicts(multi_block_df.orderBy("doc_id")) == expected
    assert bytes_written < sum(len(row["text"]) for row in expected) / 4


def test_report_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        queries.contamination_report(spark, sample_dir),
        run_duckdb_query(sample_dir, sql.CONTAMINATION_REPORT),
    )
