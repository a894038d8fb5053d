"""Build a training mix from raw documents: quality filtering, deduplication, decontamination and source mixing.

Each stage takes (spark, docs, data directory) and returns documents. Its output is written to Parquet before the next
stage reads it, so losing an executor only requires recomputing part of one stage.

Extra columns pass through every stage, except that the last one overwrites `epoch` and `position`. Null and empty
texts are scored normally, have no lines removed, match nothing, and are excluded from the mix. Near-duplicate removal
keeps one row per `doc_id` and all rows with a null id. Empty input produces empty output. Non-empty input with no
usable labels raises a `ValueError`, since an untrained classifier would reject every document.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.corpus import WORD_PATTERN, read_corpus_table
from tickframe.llm.decontamination import decontaminate
from tickframe.llm.line_dedup import dedup_lines
from tickframe.llm.mixing import cyclic_weights, mix_sources
from tickframe.llm.near_duplicates import drop_near_duplicates
from tickframe.llm.quality_classifier import QualityClassifier
from tickframe.llm.queries import SCORE_THRESHOLD, SOURCE_WEIGHTS
from tickframe.session import (
    build_session,
    list_dir,
    path_exists,
    new_scratch_path,
    unique_name,
)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the `labels` table and drop documents that score below the threshold."""
    labels = read_corpus_table(spark, sf_dir, "labels").select(
        "doc_id", F.col("quality").alias("label")
    )
    classifier = QualityClassifier.fit(docs, labels)
    if not classifier.is_trained and not docs.isEmpty():
        raise ValueError(
            "No document has a usable quality label, so good and bad ones cannot be told apart."
        )
    return (
        classifier.score(_with_original_row(docs))
        .filter(F.col("score") >= SCORE_THRESHOLD)
        .select("document.*")
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines found in five or more documents, keeping them in the last. Drop emptied documents."""
    deduped = dedup_lines(
        _with_original_row(docs), min_length=40, min_documents=5, keep="last"
    )
    deduped = deduped.filter(
        (F.col("n_dropped") == 0) | F.col("kept_text").rlike(WORD_PATTERN)
    )
    updated_doc = F.col("document").withField("text", F.col("kept_text"))
    updated_doc = updated_doc.withField("n_chars", F.length("kept_text").cast("bigint"))
    return deduped.select(updated_doc.alias("document")).select("document.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (similarity threshold 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap the `benchmark` table, since the text around a question may contain its answer."""
    scanned = decontaminate(
        _with_original_row(docs),
        read_corpus_table(spark, sf_dir, "benchmark"),
        window=10,
    )
    return scanned.filter(F.size("spans") == 0).select("document.*")


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Return one row per document occurrence in the mix, with its `epoch` and its `position` in training order."""
    return mix_sources(
        docs, cyclic_weights(docs, SOURCE_WEIGHTS), share=1.0, max_epochs=3
    ).documents()


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_contaminated_documents),
    ("source_mix", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Apply all stages to the folder's `documents`. Their results go to a new folder in `spark.checkpoint.dir`.

    Given a shared `work_dir`, they go there, and a run over the same data resumes after the last finished stage.
    Every attempt at a stage has a folder of its own, so what a stopped run left is neither read nor removed.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    work_dir = work_dir or new_scratch_path(spark, "corpus_pipeline")
    for name, stage in STAGES:
        attempt_dir = _find_successful_attempt(spark, f"{work_dir}/{name}")
        if attempt_dir is None:
            attempt_dir = f"{work_dir}/{name}/{unique_name('attempt')}"
            stage(spark, docs, sf_dir).write.parquet(attempt_dir)
        docs = spark.read.parquet(attempt_dir)
    return docs


def _find_successful_attempt(spark: SparkSession, stage_dir: str) -> str | None:
    attempt_dirs = (
        f"{stage_dir}/{name}" for name in sorted(list_dir(spark, stage_dir))
    )
    return next(
        (path for path in attempt_dirs if path_exists(spark, f"{path}/_SUCCESS")), None
    )


def _with_original_row(docs: DataFrame) -> DataFrame:
    """Select the operator input columns, plus the original row as a struct so added columns cannot overwrite it."""
    return docs.select("doc_id", "text", F.struct("*").alias("document"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "data", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the mix")
    parser.add_argument(
        "--work",
        help="a shared folder for the stages' results; name it again to resume a stopped run",
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.data, arguments.work).write.parquet(arguments.output)
