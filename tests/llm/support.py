"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df
from tickframe.llm.corpus import SCHEMAS

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = str.maketrans(
    dict(zip(string.digits, "ka ét on in ru me sö pa li vu".split()))
)

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = "score kept spans key size row label count id root epoch block digest found document n_words Group".split()


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER_CASE)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(rng: random.Random, n_words: int, vocab_size: int = 3000) -> str:
    """Generate words of two to four syllables with a heavily skewed frequency distribution."""
    word_ids = (int(vocab_size ** rng.random()) + 20 for _ in range(n_words))
    return " ".join(map(str, word_ids)).translate(_SYLLABLES)


def make_document_rows(texts: Iterable[str | None], first_id: int = 0) -> list[dict]:
    return [
        {"doc_id": doc_id, "text": text, "source": "web"}
        for doc_id, text in enumerate(texts, first_id)
    ]


def make_edge_case_rows() -> list[dict]:
    """Return rows covering nulls in every column, blank and very long texts, duplicate rows and ids, and extreme ids."""
    rng = random.Random(7)
    duplicate_row = {"doc_id": 9004, "text": random_text(rng, 30), "source": "odd"}
    return [
        {"doc_id": 9000, "text": None, "source": "odd"},
        {"doc_id": 9001, "text": "", "source": ""},
        {"doc_id": 9002, "text": " \t\n\r\n\v\f ", "source": None},
        {
            "doc_id": 9003,
            "text": random_text(rng, 30_000) + " " + "x" * 50_000,
            "source": "odd",
        },
        duplicate_row,
        duplicate_row,
        {"doc_id": 9005, "text": random_text(rng, 20), "source": "odd"},
        {"doc_id": 9005, "text": random_text(rng, 25), "source": None},
        {"doc_id": None, "text": random_text(rng, 15), "source": "odd"},
        {"doc_id": None, "text": None, "source": None},
        {"doc_id": -(2**63), "text": "\ufeffÉ 😀 İ \x00 ß K", "source": "😀"},
        {"doc_id": 2**63 - 1, "text": "One", "source": "odd"},
    ]


def documents(
    spark: SparkSession, rows: Sequence[dict], partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame with extra columns whose names collide with those the operators use."""
    docs = make_df(spark, SCHEMAS["documents"], rows).withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    )
    return docs.repartition(partitions, "doc_id")


def make_conversations_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build an unordered DataFrame from (conv_id, turn, role, text) tuples, with conflicting extra columns."""
    records = [dict(zip(("conv_id", "turn", "role", "text"), row)) for row in rows]
    extra_cols = dict.fromkeys(
        "part items conversation audit cost node parent digest tokens copy range".split(),
        F.lit("x"),
    )
    return (
        make_df(spark, SCHEMAS["conversations"], records)
        .withColumns(extra_cols)
        .repartition(partitions, "text")
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def make_labels_df(
    spark: SparkSession, labels: Iterable[tuple[int | None, int | None]]
) -> DataFrame:
    return make_df(
        spark,
        "doc_id bigint, label int",
        [{"doc_id": doc_id, "label": label} for doc_id, label in labels],
    )


def collect_dicts(df: DataFrame, *columns: str) -> list[dict]:
    return (df.select(*columns) if columns else df).toArrow().to_pylist()


def read_parquet_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def run_duckdb_query(data_dir: str, query: str) -> pa.Table:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.register(name, pq.read_table(Path(data_dir, f"{name}.parquet")))
    return connection.sql(query).to_arrow_table()


def executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
