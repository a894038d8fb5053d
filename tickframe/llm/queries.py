"""Predefined reports over a corpus directory. Each returns one row per document, with digests instead of text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm import credentials, personal_data
from tickframe.llm.corpus import in_fold, read_corpus_table
from tickframe.llm.decontamination import decontaminate
from tickframe.llm.detectors import Detector
from tickframe.llm.language_model import KatzModel
from tickframe.llm.line_dedup import dedup_lines
from tickframe.llm.mixing import cyclic_weights, mix_sources
from tickframe.llm.near_duplicates import near_duplicates
from tickframe.llm.quality_classifier import QualityClassifier
from tickframe.llm.quality_rules import apply_quality_rules
from tickframe.llm.toxicity import ToxicityModel
from tickframe.session import repartition_small_scan

SOURCE_WEIGHTS = (5, 2, 1)

# Minimum classifier score for a positive prediction.
SCORE_THRESHOLD = 0.7


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic. A third of the labels are held out for evaluation."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(3, 1)
    model = ToxicityModel.fit(
        docs, _read_labels(spark, data_dir, "toxic").filter(~held_out)
    )
    return model.score(docs).select(*_prediction_columns(held_out), "n_hits")


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines shared by five or more documents, and report line counts and a digest of the remaining text."""
    deduped = dedup_lines(
        _read_documents(spark, data_dir), min_length=40, min_documents=5, keep="last"
    )
    digest = F.sha2(F.coalesce("kept_text", F.lit("")), 256)
    return deduped.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each document: email and IP addresses, card and phone numbers, and terms that reveal them."""
    sanitized = personal_data.sanitize(read_corpus_table(spark, data_dir, "documents"))
    spans = F.col("spans")
    return sanitized.select(
        "doc_id",
        *_span_digest(spans, personal_data.DETECTORS),
        _count_spans(spans, "kind", "term"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.85 on three-word shingles."""
    return near_duplicates(_read_documents(spark, data_dir), width=3, threshold=0.85)


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and failed rules per document. `base_failed` flags texts that are too short or too repetitive."""
    base_failed = F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    return apply_quality_rules(read_corpus_table(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (F.col("kept") & ~base_failed).alias("kept"),
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credentials in each document and how many appear to be live.

    Each document is treated as a repository, with its source as the owner.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    scanned = credentials.scan_secrets(docs, repository="doc_id", owner="source")
    findings = F.col("findings")
    verdict_counts = (
        _count_spans(findings, "verdict", verdict) for verdict in ("live", "example")
    )
    return scanned.select(
        "doc_id", *_span_digest(findings, credentials.STRICT_DETECTORS), *verdict_counts
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out a quarter of the labels for evaluation."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(4, 2)
    model = QualityClassifier.fit(
        docs, _read_labels(spark, data_dir, "quality").filter(~held_out)
    )
    return model.score(docs).select(*_prediction_columns(held_out))


def source_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document for a corpus-sized mix, with source weights cycling through 5, 2, 1."""
    docs = _read_documents(spark, data_dir)
    return mix_sources(
        docs, cyclic_weights(docs, SOURCE_WEIGHTS), share=1.0, max_epochs=3
    ).usage()


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document are covered by a benchmark 10-gram, and the matching benchmark items."""
    matches = decontaminate(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
        window=10,
    )
    return matches.select(
        *("doc_id", "n_words", "n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a bigram model trained on six sevenths of the corpus."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(7, 2)
    model = KatzModel.fit(docs.filter(~held_out), order=2)
    train_tokens = F.lit(model.n_tokens).cast("bigint").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        read_corpus_table(spark, data_dir, "documents"), "doc_id"
    )


def _read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").select(
        "doc_id", F.col(label_col).alias("label")
    )


def _prediction_columns(held_out: Column) -> list[Column | str]:
    predicted = (F.col("score") >= SCORE_THRESHOLD).cast("int")
    return ["doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")]


def _count_spans(spans: Column, field: str, value: str) -> Column:
    return (
        F.size(F.filter(spans, lambda span: span[field] == value))
        .cast("bigint")
        .alias(f"n_{value}")
    )


def _span_digest(spans: Column, detectors: Sequence[Detector]) -> list[Column]:
    """Return a count per detector, the SHA-256 of those detectors' spans, and all spans as `kind:start:end,...`."""

    def serialize(span_array: Column) -> Column:
        return F.array_join(
            F.transform(
                span_array, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    kinds = [detector.kind for detector in detectors]
    base_spans = F.filter(spans, lambda span: span["kind"].isin(kinds))
    counts = (_count_spans(spans, "kind", kind) for kind in kinds)
    return [
        *counts,
        F.sha2(serialize(base_spans), 256).alias("base_sha256"),
        serialize(spans).alias("spans"),
    ]
