"""Schema and partition layout of a stored table."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickframe.operators.summaries import Summary


@cache
def column_types(columns: str) -> Mapping[str, str]:
    """Map each column name in a DDL schema string to its data type."""
    return {
        column.name: column.dataType.simpleString()
        for column in StructType.fromDDL(columns)
    }


def create_empty_df(spark: SparkSession, columns: str) -> DataFrame:
    """Create an empty DataFrame from a DDL schema string. The optimizer prunes it from plans without running a job."""
    null_exprs = (
        f"CAST(NULL AS {data_type}) AS `{name}`"
        for name, data_type in column_types(columns).items()
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")


@dataclass(frozen=True)
class Table:
    """The layout of a stored table.

    The table is partitioned by the `split_by` columns, followed by these derived columns:

    - the `time` column truncated to the UTC `period` ("day", "month" or "year")
    - its `hour` if `hourly` is set, and its epoch microseconds as `run` if `per_run` is set
    - the table's `generation` when the row was written, if `generational` is set: see `Warehouse.replace_symbols`

    On write, rows are clustered by partition and sorted by `key`, unless `is_log` is set: those rows already arrive
    in a useful order, so each task writes its own directly. If `summary` is set, the warehouse maintains that summary.
    """

    name: str
    columns: str
    key: tuple[str, ...] = ()
    period: str | None = None
    time: str = "ts"
    split_by: tuple[str, ...] = ()
    hourly: bool = False
    per_run: bool = False
    generational: bool = False
    is_log: bool = False
    summary: Summary | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def _added_partitions(self, generation: int = 0) -> dict[str, tuple[str, str]]:
        """Map each derived partition column to its SQL expression and data type."""
        period = (
            {self.period: (f"date_trunc('{self.period}', `{self.time}`)", "date")}
            if self.period
            else {}
        )
        hour = {"hour": (f"hour(`{self.time}`)", "int")} if self.hourly else {}
        run = {"run": (f"unix_micros(`{self.time}`)", "bigint")} if self.per_run else {}
        return (
            period
            | hour
            | run
            | ({"generation": (str(generation), "int")} if self.generational else {})
        )

    @property
    def partitions(self) -> tuple[str, ...]:
        return (*self.split_by, *self._added_partitions())

    @property
    def places(self) -> tuple[str, ...]:
        """The partition columns determined by a row's values, which excludes `generation`."""
        return self.partitions[:-1] if self.generational else self.partitions

    @property
    def stored_columns(self) -> str:
        return ", ".join(
            [
                self.columns,
                *(
                    f"{name} {data_type}"
                    for name, (_, data_type) in self._added_partitions().items()
                ),
            ]
        )

    @property
    def names(self) -> list[str]:
        return list(column_types(self.columns))

    def conform(self, df: DataFrame, generation: int = 0) -> DataFrame:
        """Project and cast `df` to the stored schema, with partition columns last. Missing columns are set to null."""
        input_columns = set(df.columns)
        declared_types = column_types(self.columns)
        exprs = {
            name: (f"`{name}`" if name in input_columns else "NULL", data_type)
            for name, data_type in declared_types.items()
        }
        exprs |= self._added_partitions(generation)
        column_order = [name for name in exprs if name not in self.partitions] + list(
            self.partitions
        )
        return df.selectExpr(
            *(
                "CAST({} AS {}) AS `{}`".format(*exprs[name], name)
                for name in column_order
            )
        )
