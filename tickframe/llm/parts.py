"""Split ordered groups into parts of bounded size, so no single task has to collect a heavily skewed group."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickframe.llm.totals import with_group_running_total
from tickframe.session import materialize, broadcast_if_small


def collect_in_parts(df: DataFrame, key: str, rows_per_part: int) -> DataFrame:
    """Collect the rows of each non-null `key` into (key, part, n_parts, items).

    Rows are sorted by the remaining columns, nulls first, and `items` holds those columns as structs. Parts are
    numbered from 0, and all but the last in a group have `rows_per_part` items. Only multi-part groups need a
    range sort; the rest are shuffled once.
    """
    if rows_per_part < 2:
        raise ValueError("A part must hold at least 2 rows.")
    value_cols = [name for name in df.columns if name != key]
    large_groups = broadcast_if_small(
        df.groupBy(key)
        .agg(F.ceil(F.count("*") / rows_per_part).alias("n_parts"))
        .filter("n_parts > 1")
    )
    assigned = df.selectExpr("*", "0L AS part", "1L AS n_parts")
    if not large_groups.isEmpty():
        # Add a unique tiebreaker so the range sort can split duplicate rows across partitions.
        with_row_ids = materialize(
            df.join(large_groups, key).withColumn(
                "copy", F.monotonically_increasing_id()
            )
        )
        numbered = with_group_running_total(
            with_row_ids, F.lit(1), key, [*value_cols, "copy"], "place"
        )
        multipart = numbered.withColumn(
            "part", F.expr(f"(place - 1) div {rows_per_part}")
        ).drop("copy", "place")
        assigned = assigned.join(large_groups, key, "left_anti").unionByName(multipart)
    return assigned.groupBy(key, "part", "n_parts").agg(
        F.sort_array(F.collect_list(F.struct(*value_cols))).alias("items")
    )


def digest_parts(
    parts: DataFrame, key: str, texts: Column, separator: str, *aggregates: Column
) -> DataFrame:
    """Return one row per `key` with `aggregates` over its parts and the `sha256` of all `texts` joined by `separator`.

    SHA-256 is sequential, so the parts of a large group are streamed through a single task, one batch at a time.
    """
    joined = F.array_join(texts, separator).cast("binary")
    schema = StructType([parts.schema[key]]).add("streamed", "string")
    arrow_schema = to_arrow_schema(schema)

    def hash_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key_value, group_parts in groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter(key)
        ):
            digest = hashlib.sha256(next(group_parts)["joined"])
            for part in group_parts:
                digest.update(separator.encode() + part["joined"])
            yield pa.RecordBatch.from_pylist(
                [{key: key_value, "streamed": digest.hexdigest()}], arrow_schema
            )

    multipart = (
        parts.filter("n_parts > 1")
        .filter(F.size(texts) > 0)
        .select(key, "part", joined.alias("joined"))
    )
    multipart_digests = (
        multipart.repartition(key)
        .sortWithinPartitions(key, "part")
        .mapInArrow(hash_groups, schema)
    )
    single_part_digest = F.max(
        F.when(F.col("n_parts") == 1, F.sha2(joined, 256))
    ).alias("sha256")
    digests = (
        parts.groupBy(key)
        .agg(*aggregates, single_part_digest)
        .join(broadcast_if_small(multipart_digests), key, "left")
    )
    return digests.withColumn(
        "sha256", F.coalesce("sha256", "streamed", empty_digest())
    ).drop("streamed")


def empty_digest() -> Column:
    return F.sha2(F.lit(""), 256)
