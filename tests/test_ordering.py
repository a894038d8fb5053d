"""Distributed rank, lag and forward-fill operators match the equivalent window functions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_df, collect_tuples
from tickframe.operators.ordering import (
    forward_fill,
    first_by,
    top_k,
    with_lag,
    with_rank,
)


@pytest.fixture
def rows(spark):
    rng = random.Random(0)
    values = [None, None, None, 1, 2, 3]
    records = [
        {"key": rng.choice("aaaabc"), "step": n - 100, "value": rng.choice(values)}
        for n in range(400)
    ]
    return make_df(
        spark, "key string, step bigint, value int", rng.sample(records, 300)
    ).repartition(5)


@pytest.mark.parametrize("within", [None, "key"])
@pytest.mark.parametrize("merge_small_ranges", ["true", "false"])
def test_with_rank_matches_row_number_across_range_partitions(
    rows, settings, within, merge_small_ranges
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": merge_small_ranges})
    order = (F.desc_nulls_last("value"), "step")
    expected = rows.withColumn(
        "rank", F.row_number().over(Window.partitionBy(within or []).orderBy(*order))
    )
    assert_same_rows(with_rank(rows, *order, within=within), expected)


def test_with_rank_handles_empty_input(rows):
    assert with_rank(rows.limit(0), "step", within="key").isEmpty()


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_with_lag_crosses_buckets_and_preserves_nulls(rows, width):
    expected = rows.withColumn(
        "before", F.lag("value").over(Window.partitionBy("key").orderBy("step"))
    )
    assert_same_rows(
        with_lag(
            rows, ["key"], "step", F.expr(f"step div {width}"), {"before": "value"}
        ),
        expected,
    )


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_forward_fill_crosses_all_null_buckets(rows, width):
    expected = rows.withColumn(
        "value", F.last("value", True).over(Window.partitionBy("key").orderBy("step"))
    )
    assert_same_rows(
        forward_fill(rows, ["key"], "step", F.expr(f"step div {width}"), ["value"]),
        expected,
    )


def test_first_by_keeps_entire_first_row_including_nulls(spark):
    records = [
        {"key": "a", "step": 2, "value": 5},
        {"key": "a", "step": 1},
        {"step": 3, "value": 7},
    ]
    result_df = first_by(
        make_df(spark, "key string, step int, value int", records),
        ["key"],
        ["step"],
        count_as="copies",
    )
    assert set(collect_tuples(result_df)) == {("a", 1, None, 2), (None, 3, 7, 1)}


def test_top_k_returns_all_rows_when_fewer_than_k(spark):
    assert collect_tuples(top_k(spark.range(2), 5, F.desc("id"))) == [(1, 1), (2, 0)]
