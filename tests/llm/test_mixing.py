"""Test that the source mix meets its targets, stays proportional in every prefix, and is independent of partitioning."""

import random
from collections import Counter

import pytest

from tests.llm.support import (
    collect_dicts,
    documents,
    make_edge_case_rows,
    random_text,
    read_parquet_rows,
    split_words,
)
from tests.support import make_df, collect_tuples
from tickframe.llm import queries
from tickframe.llm.mixing import cyclic_weights, mix_sources
from tickframe.llm.totals import with_group_running_total


def reference_targets(rows: list[dict]) -> dict[str | None, float]:
    sizes = Counter()
    for row in rows:
        sizes[row["source"]] += len(split_words(row["text"]))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }, {}
    while True:
        words_per_weight = (sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped = {
            source: 3 * sizes[source]
            for source in weights
            if weights[source] * words_per_weight > 3 * sizes[source]
        }
        if not capped:
            return targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        targets |= capped
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def make_corpus() -> list[dict]:
    rng = random.Random(0)
    sources = rng.choices(
        ["B", "a", "hot", "rare", "é", "ü", None], [2, 15, 60, 1, 8, 8, 6], k=900
    )
    return [
        {"doc_id": n, "text": random_text(rng, rng.randint(0, 20)), "source": s}
        for n, s in enumerate(sources)
    ]


def run_mix(docs, **options):
    return mix_sources(docs, cyclic_weights(docs, (5, 2, 1)), **options)


def test_every_prefix_matches_target_proportions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = make_corpus()
    targets = reference_targets(rows)
    emitted = Counter()
    budget = sum(targets.values())
    mix = run_mix(documents(spark, rows))
    sampled_rows = sorted(
        collect_dicts(mix.documents()), key=lambda row: row["position"]
    )
    for row in sampled_rows:
        assert row["position"] == emitted.total()
        emitted[row["source"]] += len(split_words(row["text"]))
        assert all(
            abs(emitted[source] - emitted.total() * target / budget) <= 40
            for source, target in targets.items()
        )
    assert abs(emitted.total() - budget) <= 10

    sample_counts = Counter(row["doc_id"] for row in sampled_rows)
    assert max(sample_counts.values()) == 3
    for row in collect_dicts(mix.usage()):
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert row["taken"] == sample_counts[row["doc_id"]] * row["size"]


def test_mix_accounts_for_edge_case_rows_and_is_deterministic_per_seed(spark):
    rows = make_corpus()[:200] + make_edge_case_rows()
    baseline = run_mix(documents(spark, rows))
    usage = collect_tuples(baseline.usage())
    targets = reference_targets(rows)
    assert len(usage) == len(rows)
    for _, size, _, target, sampled_words, source in usage:
        assert target == pytest.approx(targets[source]) and sampled_words <= 3 * size
    assert sum(
        len(split_words(row["text"])) for row in collect_dicts(baseline.documents())
    ) == sum(row[4] for row in usage)
    assert (
        collect_tuples(run_mix(documents(spark, rows[::-1], partitions=7)).usage())
        == usage
    )
    reseeded = run_mix(documents(spark, rows), seed=1)
    assert collect_tuples(reseeded.documents(), "position", "doc_id") != collect_tuples(
        baseline.documents(), "position", "doc_id"
    )


@pytest.mark.parametrize(("share", "long_one_taken"), [(0.3, False), (0.9, True)])
def test_source_with_long_document_meets_target(spark, share, long_one_taken):
    sizes = [("lumpy", 600), *[("lumpy", 10)] * 40, *[("even", 10)] * 100]
    rows = [
        {"doc_id": n, "text": "word " * size, "source": source}
        for n, (source, size) in enumerate(sizes)
    ]
    docs = documents(spark, rows)
    sampled_words = Counter()
    for row in collect_dicts(
        mix_sources(docs, cyclic_weights(docs, [1]), share).usage()
    ):
        sampled_words[row["source"]] += row["taken"]
        assert row["size"] == 10 or row["taken"] == 600 * long_one_taken
    assert sampled_words == {"lumpy": 1000 * share, "even": 1000 * share}


def test_running_total_spans_range_partitions_of_skewed_group(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(500).selectExpr("id", "IF(id % 5 = 0, id % 7, 3) AS queue")
    totals = Counter()
    for row in collect_dicts(
        with_group_running_total(df, df["id"], "queue", ["id"], "total").orderBy("id")
    ):
        totals[row["queue"]] += row["id"]
        assert row["total"] == totals[row["queue"]]
    assert totals.total() == sum(range(500))


def test_unweighted_sources_are_excluded_and_max_epochs_caps_budget(spark):
    weight_rows = [{"source": "rare", "weight": 1}, {"source": "a", "weight": 0}]
    weights = make_df(spark, "source string, weight double", weight_rows)
    usage = collect_dicts(
        mix_sources(
            documents(spark, make_corpus()), weights, share=0.5, max_epochs=2
        ).usage()
    )
    assert all(
        row["taken"] == (2 * row["size"] if row["source"] == "rare" else 0)
        for row in usage
    )


def test_empty_input_returns_no_rows(spark):
    mix = run_mix(documents(spark, []))
    assert collect_dicts(mix.usage()) == collect_dicts(mix.documents()) == []


def test_report_is_within_two_percent_of_each_target(spark, sample_dir):
    report = collect_dicts(queries.source_mix_report(spark, sample_dir))
    sampled_words = Counter()
    for row in report:
        sampled_words[row["source"]] += row["taken"]
    for source, target in reference_targets(
        read_parquet_rows(sample_dir, "documents")
    ).items():
        assert abs(sampled_words[source] - target) <= max(
            row["size"] for row in report if row["source"] == source
        )
        assert sampled_words[source] == pytest.approx(target, rel=0.02)
