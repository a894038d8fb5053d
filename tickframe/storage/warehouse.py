"""The warehouse: a database in the session catalog, and the operations that jobs use to write to its tables.

A `Warehouse` instance represents one run. Files written by that run are deleted when it drops or replaces them.
Pre-existing files are never deleted: they are moved out of their table and archived under `files/retired`.
Each table assumes a single `Warehouse` writer at a time, and every write can be retried after an interruption.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime, timezone
from functools import partial, reduce
from operator import and_
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.functions.dates import as_utc, timestamp_literal
from tickframe.session import (
    list_dir,
    resolve_hadoop_path,
    run_in_parallel,
    materialize,
    configure_session,
    get_shared_dir,
    unique_name,
)
from tickframe.storage.pruning import build_pruning_filter, build_in_filter
from tickframe.storage.table import Table, column_types, create_empty_df

# Table property that marks a staging table as fully written and records what it overwrites: the whole table, or
# individual partitions, whose old files may already have been removed.
_STAGING_TARGET_PROPERTY = "tickframe.staged_for"
_WHOLE_TABLE = "table"
_PARTITIONS = "partitions"
_CLEARED = "cleared partitions"

# Table properties holding the latest committed generation and the current summary version (empty when invalidated).
_GENERATION = "tickframe.generation"
_SUMMARY = "tickframe.summary"


class SchemaMismatchError(ValueError):
    """Raised when a stored table's schema differs from the schema a job is about to write."""


@dataclass(frozen=True)
class Partition:
    """A partition directory and its partition column values, as strings."""

    spark: SparkSession
    path: str
    values: Mapping[str, str]

    def count_files(self) -> int:
        """Count the partition's data files without transferring the file listing out of the JVM."""
        fs, partition_path = resolve_hadoop_path(self.spark, self.path)
        return len(
            fs.listStatus(
                partition_path,
                self.spark._jvm.org.apache.hadoop.fs.GlobFilter("[!_.]*"),
            )
        )


class Warehouse:
    """The database `name`, created at `location` if missing. Its directory also holds reports and stream checkpoints.

    Creating an instance sets a new `mapreduce.job.application.attempt.id` on the session, which determines the
    temporary directory for the session's uncommitted output files.
    """

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        self.spark = configure_session(spark)
        self.name = name
        # Tables created by this run, and the pre-existing partitions of each open table.
        self._created: set[str] = set()
        self._found: dict[str, set[str]] = {}
        # Hadoop commits all task output found under the attempt ID, including output from a killed run.
        # A unique ID prevents a rerun from committing those orphaned files and duplicating rows.
        spark.conf.set(
            "mapreduce.job.application.attempt.id", str(1 + secrets.randbelow(2**30))
        )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{name}`"
            + (f" LOCATION {_sql_literal(location)}" if location else "")
        )
        self.location = spark.catalog.getDatabase(name).locationUri.rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared directory."""
        name = unique_name("tickframe")
        return cls(spark, name, f"{get_shared_dir(spark)}/{name}")

    def folder(self, *parts: str) -> str:
        """Return a path for non-table files."""
        return "/".join((self.location, "files", *parts))

    def run_folder(self, job: str, run_time: date | None = None) -> str:
        """Return a unique, timestamped output path for a run, so earlier runs are never overwritten."""
        run_time_utc = as_utc(run_time or datetime.now(timezone.utc))
        return self.folder(job, unique_name(f"run={run_time_utc:%Y%m%d_%H%M%S_%f}"))

    def qualified(self, table: Table) -> str:
        return f"`{self.name}`.`{table.name}`"

    def exists(self, table: Table) -> bool:
        return self.spark.catalog.tableExists(self.qualified(table))

    def open(self, table: Table) -> str:
        """Create the table, or validate its schema and recover any interrupted write. Return its qualified name."""
        if table.name not in self._found:
            self._apply_staged(table)
            if self.exists(table):
                self._check_columns(table)
                self._sync_partitions(table)
                self._found[table.name] = self._partitions(table)
            else:
                self._create(table)
        return self.qualified(table)

    def read(
        self, table: Table, start: date | None = None, end: date | None = None
    ) -> DataFrame:
        """Read the table, optionally within an inclusive time range. Partitions outside the range are pruned."""
        df = self._scan(table)
        if start is not None:
            df = df.filter(F.col(table.time) >= timestamp_literal(start))
            if table.period:
                df = df.filter(
                    F.col(table.period)
                    >= F.date_trunc(table.period, timestamp_literal(start)).cast("date")
                )
        if end is not None:
            df = df.filter(F.col(table.time) <= timestamp_literal(end))
            if table.period:
                df = df.filter(
                    F.col(table.period) <= timestamp_literal(end).cast("date")
                )
        return df.select(*table.names)

    def read_if_present(self, table: Table) -> DataFrame:
        """Read the table if it exists. Otherwise return an empty DataFrame without creating the table."""
        is_present = self.exists(table) or self.exists(_staging(table))
        return (
            self.read(table)
            if is_present
            else create_empty_df(self.spark, table.columns)
        )

    def read_partitions(self, table: Table, **values: Collection[object]) -> DataFrame:
        """Read the partitions where each named partition column matches one of the given values."""
        partition_filter = reduce(
            and_, (build_in_filter(table, column, values[column]) for column in values)
        )
        return self._scan(table).filter(partition_filter).select(*table.names)

    def read_alongside(
        self, table: Table, rows: DataFrame, ranged: Sequence[str] = ()
    ) -> DataFrame:
        """Read the partitions that `rows` belong to, limited to the value range of `rows` in any `ranged` columns."""
        return (
            self._scan(table)
            .filter(build_pruning_filter(table, rows, ranged))
            .select(*table.names)
        )

    def summary(self, table: Table) -> DataFrame:
        """Return the table's summary. Loads maintain it incrementally, so reading it scans no table partitions.

        After an interrupted load or a change that removed rows, it is first rebuilt from the table. Consume the
        result before the table changes twice more.
        """
        self.open(table)
        if not (version := self._property(table, _SUMMARY)):
            if self.is_empty(table):
                return create_empty_df(self.spark, table.summary.columns)
            version = self._store_summary(table, table.summary.of(self.read(table)))
            self._set(table, {_SUMMARY: version})
        return self._read_summary(table, version)

    def partitions(self, table: Table) -> list[Partition]:
        self.open(table)
        location = self._location(table)
        partition_dirs = sorted(self._partitions(table))
        return [
            Partition(self.spark, f"{location}/{folder}", _parse_partition_path(folder))
            for folder in partition_dirs
        ]

    def is_empty(self, table: Table) -> bool:
        self.open(table)
        return (
            not self._partitions(table)
            if table.partitions
            else self.read(table).isEmpty()
        )

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows without checking for duplicate keys."""
        self._append(
            table,
            materialize(rows) if table.summary and not self.is_empty(table) else rows,
        )

    def append_run(self, table: Table, rows: DataFrame, run_time: datetime) -> None:
        """Append rows with their run timestamp to a table partitioned only by that timestamp.

        Log tables use a static partition insert. Otherwise Spark would sort each task's rows by partition and spill.
        """
        run_columns = {table.time: timestamp_literal(run_time)}
        if not table.is_log:
            self.append(table, rows.withColumns(run_columns))
            return
        partition_row = (
            table.conform(self.spark.sql("VALUES (0)").withColumns(run_columns))
            .select(*table.partitions)
            .first()
        )
        folder = "/".join(
            f"{name}={value}" for name, value in partition_row.asDict().items()
        )
        output_df = table.conform(rows.withColumns(run_columns)).drop(*table.partitions)
        rows.sparkSession.sql(
            f"INSERT INTO {self.open(table)} {_partition_spec(folder)} SELECT * FROM {{rows}}",
            rows=output_df,
        )

    def insert_if_absent(self, table: Table, rows: DataFrame) -> DataFrame:
        """Insert and return the rows whose keys are not yet in the table. Existing rows are never modified.

        `rows` must have unique keys. It is evaluated more than once, so materialize it if it is expensive to compute.
        """
        if not self.is_empty(table):
            rows = materialize(
                _null_safe_anti_join(
                    rows, self.read_alongside(table, rows, ranged=table.key), table.key
                )
            )
        self._append(table, rows)
        return rows

    def upsert(self, table: Table, rows: DataFrame) -> None:
        """Insert `rows`, replacing existing rows with matching keys. `rows` must have unique keys."""
        if self.is_empty(table):
            self._append(table, rows)
        elif not (
            rows := materialize(table.conform(rows).select(*table.names))
        ).isEmpty():
            self.rewrite_partitions(
                table,
                _null_safe_anti_join(
                    self.read_alongside(table, rows), rows, table.key
                ).union(rows),
            )

    def rewrite_partitions(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the partitions that `rows` belong to. `rows` may be derived from those same partitions.

        The rows are staged first, so an interruption between removing old files and adding new ones loses no data.
        The staged files are then moved into the table unchanged. Log tables get one file per task of `rows`.
        """
        if table.generational:
            raise ValueError(
                f"{table.name} is replaced by symbol or as a whole, and not by partition"
            )
        self._stage(table, rows, _WHOLE_TABLE if self.is_empty(table) else _PARTITIONS)

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the whole table, whatever its current layout. The old table is kept until the new one is complete."""
        self._stage(table, rows, _WHOLE_TABLE)

    def replace_symbols(self, table: Table, rows: DataFrame) -> None:
        """Atomically replace the full history of every symbol in `rows`.

        For a generational table, no existing files are read or rewritten. The rows are appended as the next generation,
        with a tombstone per symbol, and a single table property update commits both. Readers skip uncommitted
        generations and a tombstoned symbol's rows in earlier ones. Superseded rows remain on disk until
        `purge_replaced`, so direct SQL on the catalog table still returns them. Other tables are fully rewritten.
        """
        rows = materialize(table.conform(rows).select(*table.names))
        symbols = rows.select("symbol").distinct()
        if not table.generational:
            self.replace(
                table,
                _null_safe_anti_join(self.read(table), symbols, ["symbol"]).union(rows),
            )
            return

        generation = self._generation(table) + 1
        tombstone_table = _replaced_symbols_table(table)
        for target_table in (table, tombstone_table):
            self._drop_where(
                target_table,
                lambda stored_generation: int(stored_generation) >= generation,
            )
        write_rows = partial(self._write, table, rows, generation)
        write_tombstones = partial(
            self._write, tombstone_table, symbols.withColumn("since", F.lit(generation))
        )

        def update_summary() -> str:
            if not (version := self._property(table, _SUMMARY)):
                return ""
            unaffected_summary = _null_safe_anti_join(
                self._read_summary(table, version), symbols, ["symbol"]
            )
            return self._store_summary(
                table, table.summary.of(rows, unaffected_summary), version
            )

        version, *_ = run_in_parallel(
            self.spark, update_summary, write_rows, write_tombstones
        )
        self._set(table, {_GENERATION: generation, _SUMMARY: version})

    def purge_replaced(self, table: Table) -> int:
        """Compact a table into a single generation and return the number of superseded rows removed.

        The rows visible to readers do not change, so the summary remains valid and is not rebuilt.
        """
        if not self._generation(table):
            return 0
        stored_count = self.spark.table(self.qualified(table)).count()
        version = self._property(table, _SUMMARY)
        self.replace(table, self.read(table))
        self._set(table, {_SUMMARY: version})
        return stored_count - self.read(table).count()

    def upgrade(self, table: Table) -> bool:
        """Migrate a stored table to the layout of `table` if it differs. Return whether it was migrated.

        New columns are filled with nulls, and the old files are archived.
        """
        try:
            self.read_if_present(table)
        except SchemaMismatchError:
            self.replace(table, self.spark.table(self.qualified(table)))
            return True
        return False

    def drop_partitions(self, table: Table, values: Collection[date | int]) -> None:
        """Drop the partitions whose last partition column matches one of `values`."""
        self._drop_where(table, set(map(str, values)).__contains__)

    def _drop_where(self, table: Table, should_drop: Callable[[str], bool]) -> None:
        self.open(table)
        self._drop_folders(
            table,
            [
                name
                for name in self._partitions(table)
                if should_drop(name.rpartition("=")[2])
            ],
        )

    def _drop_folders(self, table: Table, partition_dirs: Collection[str]) -> None:
        if partition_dirs:
            if table.summary:
                self._set(table, {_SUMMARY: ""})
            self._retire_partitions(table, partition_dirs)
            self.spark.sql(
                f"ALTER TABLE {self.qualified(table)} DROP IF EXISTS {', '.join(map(_partition_spec, partition_dirs))}"
            )

    def _scan(self, table: Table) -> DataFrame:
        name = self.open(table)
        self.spark.catalog.refreshTable(name)
        df = self.spark.table(name)
        generation = self._generation(table)
        if table.generational:
            df = df.filter(F.col("generation") <= generation)
        if generation:
            tombstones = (
                self.read(_replaced_symbols_table(table))
                .filter(F.col("since") <= generation)
                .toDF("listed", "since")
            )
            df = df.join(
                tombstones,
                F.expr("symbol <=> listed AND generation < since"),
                "left_anti",
            )
        return df

    def _append(self, table: Table, rows: DataFrame) -> None:
        """Append rows, invalidating the summary during the write so an interruption cannot leave it stale."""
        write_rows = partial(self._write, table, rows, self._generation(table))
        version = table.summary and self._property(table, _SUMMARY)
        if version:
            self._set(table, {_SUMMARY: ""})
        elif not (table.summary and self.is_empty(table)):
            write_rows()
            return

        def update_summary() -> str:
            previous_summary = self._read_summary(table, version) if version else None
            return self._store_summary(
                table, table.summary.of(table.conform(rows), previous_summary), version
            )

        self._set(
            table,
            {_SUMMARY: run_in_parallel(self.spark, update_summary, write_rows)[0]},
        )

    def _write(
        self, table: Table, rows: DataFrame, generation: int = 0, is_final: bool = False
    ) -> None:
        output_df = table.conform(rows, generation)
        sort_columns = dict.fromkeys((*table.partitions, *table.key))
        if sort_columns and not table.is_log:
            # Rebalancing writes one file per small partition and splits large partitions across tasks.
            output_df = output_df.hint("rebalance", *table.partitions)
        if sort_columns and (is_final or not table.is_log):
            output_df = output_df.sortWithinPartitions(*sort_columns)
        output_df.write.insertInto(self.open(table))

    def _read_summary(self, table: Table, version: str) -> DataFrame:
        return self.spark.read.schema(table.summary.columns).parquet(
            self.folder("summaries", table.name, version)
        )

    def _store_summary(
        self, table: Table, summary: DataFrame, base_version: str = ""
    ) -> str:
        """Write a new summary version and return its name. Existing versions other than `base_version` are archived."""
        summary_dir = self.folder("summaries", table.name)
        version = unique_name("version")
        for old_version in set(list_dir(self.spark, summary_dir)) - {base_version}:
            self._move(
                f"{summary_dir}/{old_version}",
                f"{self.run_folder('retired')}/summaries/{table.name}/{old_version}",
            )
        summary.write.parquet(f"{summary_dir}/{version}")
        return version

    def _generation(self, table: Table) -> int:
        self.open(table)
        return int(self._property(table, _GENERATION) or 0) if table.generational else 0

    def _property(self, table: Table, name: str) -> str:
        return dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(table)}").collect()
        ).get(name, "")

    def _set(self, table: Table, properties: Mapping[str, object]) -> None:
        assignments = ", ".join(
            f"{_sql_literal(name)} = {_sql_literal(value)}"
            for name, value in properties.items()
        )
        self.spark.sql(
            f"ALTER TABLE {self.qualified(table)} SET TBLPROPERTIES ({assignments})"
        )

    def _create(self, table: Table) -> None:
        options = {"partitionOverwriteMode": "dynamic", **table.options}
        self.spark.sql(
            f"CREATE TABLE {self.qualified(table)} ({table.stored_columns}) USING {table.format} "
            f"OPTIONS ({', '.join(f'{_sql_literal(name)} {_sql_literal(value)}' for name, value in options.items())}) "
            + (
                f"PARTITIONED BY ({', '.join(table.partitions)})"
                if table.partitions
                else ""
            )
        )
        self._claim(table)

    def _claim(self, table: Table) -> None:
        self._created.add(table.name)
        self._found[table.name] = set()

    def _drop(self, table: Table) -> None:
        if self.exists(table):
            if table.name not in self._created:
                self._retire(table, [""])
            self.spark.sql(f"DROP TABLE {self.qualified(table)}")
        self._created.discard(table.name)

    def _check_columns(self, table: Table) -> None:
        actual = set(map(" ".join, self.spark.table(self.qualified(table)).dtypes))
        expected = set(map(" ".join, column_types(table.stored_columns).items()))
        if actual != expected:
            raise SchemaMismatchError(
                f"{self.qualified(table)} lacks {sorted(expected - actual)} and should not have {sorted(actual - expected)}"
            )

    def _partitions(self, table: Table) -> set[str]:
        """Return the table's partitions as relative directory paths."""
        partition_rows = (
            self.spark.sql(f"SHOW PARTITIONS {self.qualified(table)}").collect()
            if table.partitions
            else []
        )
        return {row.partition for row in partition_rows}

    def _sync_partitions(self, table: Table) -> None:
        if table.partitions:
            self.spark.sql(f"REPAIR TABLE {self.qualified(table)} SYNC PARTITIONS")

    def _stage(self, table: Table, rows: DataFrame, scope: str) -> None:
        staging = _staging(table)
        self._apply_staged(table)
        self._drop(staging)
        self._create(staging)
        self._write(staging, rows, is_final=True)
        try:
            self._set(staging, {_STAGING_TARGET_PROPERTY: scope})
            self._apply_staged(table)
        except BaseException:
            # Force the next access to reopen the table, which completes the staged write.
            self._found.pop(table.name, None)
            raise
        if scope == _WHOLE_TABLE:
            self._claim(table)

    def _apply_staged(self, table: Table) -> None:
        staging = _staging(table)
        if not self.exists(staging):
            return
        source = self.qualified(staging)
        target = self.qualified(table)
        scope = self._property(staging, _STAGING_TARGET_PROPERTY)
        if scope == _WHOLE_TABLE:
            self._drop(table)
            self.spark.sql(f"ALTER TABLE {source} RENAME TO {target}")
            if table.split_by:
                # Spark's built-in catalog loses track of partitions such as `N/A` when their table is renamed.
                self._sync_partitions(table)
        elif scope:
            partition_dirs = self._partitions(staging)
            staging_dir = self._location(staging)
            target_dir = self._location(table)
            if scope == _PARTITIONS:
                self._drop_folders(table, partition_dirs)
                self._set(staging, {_STAGING_TARGET_PROPERTY: _CLEARED})
            for folder in partition_dirs:
                self._move(f"{staging_dir}/{folder}", f"{target_dir}/{folder}")
            if partition_dirs:
                self.spark.sql(
                    f"ALTER TABLE {target} ADD IF NOT EXISTS {' '.join(map(_partition_spec, partition_dirs))}"
                )
            self._set(staging, {_STAGING_TARGET_PROPERTY: ""})
            self._drop(staging)

    def _retire_partitions(self, table: Table, partitions: Iterable[str]) -> None:
        """Archive the given partitions that predate this run. If the table is not open yet, archive all of them."""
        partitions = set(partitions)
        preexisting = self._found.get(table.name, partitions)
        self._retire(table, partitions & preexisting)
        preexisting -= partitions

    def _retire(self, table: Table, folders: Collection[str]) -> None:
        """Archive table directories to a new path under `files/retired`. An empty string selects the whole table."""
        if not folders:
            return
        location = self._location(table)
        archive_dir = self.run_folder("retired")
        for folder in folders:
            self._move(f"{location}/{folder}", f"{archive_dir}/{table.name}/{folder}")

    def _location(self, table: Table) -> str:
        details = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.qualified(table)}"
        ).collect()
        return {row.col_name: row.data_type for row in details}["Location"]

    def _move(self, folder: str, target_folder: str) -> None:
        """Move a directory or resume a partial move. Object stores move files one by one and can be interrupted."""
        (fs, source), (_, target) = resolve_hadoop_path(
            self.spark, folder
        ), resolve_hadoop_path(self.spark, target_folder)
        if not fs.exists(source):
            return
        if fs.exists(target):
            for name in set(list_dir(self.spark, folder)) - set(
                list_dir(self.spark, target_folder)
            ):
                self._move(f"{folder}/{name}", f"{target_folder}/{name}")
        elif not (fs.mkdirs(target.getParent()) and fs.rename(source, target)):
            raise OSError(f"Could not move {source} to {target}")


def _staging(table: Table) -> Table:
    return replace(table, name=f"{table.name}_staging", summary=None)


def _replaced_symbols_table(table: Table) -> Table:
    """Return the tombstone table, which marks a symbol's rows before generation `since` as superseded."""
    return Table(
        f"{table.name}_replaced",
        "symbol string, since int",
        ("symbol",),
        split_by=("since",),
    )


def _null_safe_anti_join(
    rows: DataFrame, other_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the `rows` with no matching key in `other_df`, treating nulls as equal."""
    join_condition = reduce(
        and_, (F.col(name).eqNullSafe(F.col(f"_{name}")) for name in join_keys)
    )
    return rows.join(
        other_df.select(*join_keys).toDF(*(f"_{name}" for name in join_keys)),
        join_condition,
        "left_anti",
    )


def _parse_partition_path(folder: str) -> dict[str, str]:
    return {
        name: unquote(value)
        for name, value in (segment.split("=", 1) for segment in folder.split("/"))
    }


def _partition_spec(folder: str) -> str:
    return f"PARTITION ({', '.join(f'`{name}` = {_sql_literal(value)}' for name, value in _parse_partition_path(folder).items())})"


def _sql_literal(value: object) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
