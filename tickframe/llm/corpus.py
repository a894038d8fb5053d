"""Corpus table schemas and definitions shared by all operators: the word pattern, row keys and training folds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def row_key(*columns: str) -> Column:
    """Build a join key that distinguishes rows even if `doc_id` is null or duplicated. Identical rows share a key."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text", *columns).alias("content"),
    )


def turn_digest(role: Column, text: Column) -> Column:
    """Return the first 128 bits of a SHA-256 hash of a turn's role and text. Both must be non-null."""
    return F.unhex(
        F.substring(
            F.sha2(F.concat_ws(":", F.octet_length(role), role, text), 256), 1, 32
        )
    )


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, equals `fold`. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
