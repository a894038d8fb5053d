"""Read and write bars in a SQL database over JDBC."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from tickframe.session import new_scratch_path

URL_SETTING = "spark.tickframe.jdbc.url"

JDBC_BATCH_SIZE = 1000

# Hash bucket column and bucket count. Rows are spread evenly, so parallel reads stay balanced on skewed data.
_SLOT, _SLOTS = "read_slot", 4096


@dataclass(frozen=True)
class Connection:
    """A JDBC URL, extra options such as `user`, and the maximum number of concurrent connections."""

    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    parallelism: int = 8

    @classmethod
    def from_session(cls, spark: SparkSession) -> Connection:
        """Use the session's JDBC URL, or fall back to a new embedded database visible only to this process."""
        url = spark.conf.get(URL_SETTING, None)
        if url:
            return cls(url)
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {URL_SETTING} to a database that every executor can reach."
            )
        database_dir = new_scratch_path(spark, "database").removeprefix("file:")
        # More than two writers only adds contention on the embedded database's last page.
        return cls(f"jdbc:derby:{database_dir};create=true", parallelism=2)

    def reader(self, spark: SparkSession) -> DataFrameReader:
        return spark.read.format("jdbc").options(
            url=self.url, fetchsize=JDBC_BATCH_SIZE, **self.options
        )


def write_jdbc(
    df: DataFrame, config: Connection, table: str, max_attempts: int = 3
) -> None:
    """Recreate `table` and insert `df` in batches.

    Each task is one transaction, but a task lost just after its commit is retried and inserts duplicates.
    The row count is therefore verified after the write, and the load is retried on a mismatch.
    """
    bucketed = df.withColumn(
        _SLOT, F.pmod(F.xxhash64(*df.columns), F.lit(_SLOTS)).cast("int")
    )
    writer = (
        bucketed.repartition(config.parallelism, _SLOT)
        .write.format("jdbc")
        .mode("overwrite")
    )
    writer = writer.options(
        url=config.url, dbtable=table, batchsize=JDBC_BATCH_SIZE, **config.options
    )
    expected_count = df.count()
    for _ in range(max_attempts):
        writer.save()
        stored_count = (
            config.reader(df.sparkSession)
            .load(query=f"SELECT COUNT(*) AS n FROM {table}")
            .first()[0]
        )
        if stored_count == expected_count:
            return
    raise RuntimeError(
        f"{table} does not hold the {expected_count} rows that were sent to it"
    )


def read_jdbc(spark: SparkSession, config: Connection, table: str) -> DataFrame:
    """Read a table, using a partitioned read if it was created by `write_jdbc`."""
    unpartitioned = config.reader(spark).load(dbtable=table)
    if _SLOT not in unpartitioned.columns:
        return unpartitioned
    partitioning = {
        "partitionColumn": _SLOT,
        "lowerBound": 0,
        "upperBound": _SLOTS,
        "numPartitions": config.parallelism,
    }
    return config.reader(spark).load(dbtable=table, **partitioning).drop(_SLOT)
