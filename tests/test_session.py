"""Materializing intermediate results preserves rows and keeps query planning cheap over any number of iterations."""

from pyspark.sql import functions as F

from tests.support import collect_tuples
from tickframe.session import estimate_size_bytes, materialize


def test_iterative_self_joins_preserve_rows_and_keep_size_estimate_bounded(spark):
    def run_self_joins(checkpoint_fn, iterations: int):
        edges = spark.range(0, 50, 1, 2).select(
            "id", ((F.col("id") + 1) % 50).alias("next")
        )
        estimate_bits = []
        for _ in range(iterations):
            next_edges = edges.toDF("next", "beyond")
            edges = checkpoint_fn(
                edges.join(next_edges, "next").select(
                    "id", F.col("beyond").alias("next")
                )
            )
            estimate_bits.append(estimate_size_bytes(edges).bit_length())
        return collect_tuples(edges), estimate_bits

    expected = [(n, (n + 2**8) % 50) for n in range(50)]
    (baseline_rows, baseline_bits), (rows, estimate_bits) = run_self_joins(
        lambda df: df.checkpoint(), 8
    ), run_self_joins(materialize, 8)
    assert rows == baseline_rows == expected
    assert max(estimate_bits) <= 512 < baseline_bits[-1], baseline_bits


def test_resetting_size_estimate_preserves_partitioning_and_row_order(
    spark, monkeypatch
):
    monkeypatch.setattr("tickframe.session._RUNAWAY_ESTIMATE", 0)
    df = spark.range(0, 40, 1, 5).select(
        "id", F.monotonically_increasing_id().alias("place")
    )
    materialized_df = materialize(df)
    assert (
        materialized_df.schema == df.schema
        and estimate_size_bytes(materialized_df) == 2**63 - 1
    )
    assert collect_tuples(
        materialized_df.select("id", F.monotonically_increasing_id().alias("place"))
    ) == collect_tuples(df)
