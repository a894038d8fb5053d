"""Predicates that prune a scan to the partitions and row groups that could match a given set of rows.

Values are passed as hex-encoded strings. PySpark cannot pass a date such as 0001-01-01, a common
placeholder, and would convert timestamps to the local time zone.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tickframe.storage.table import Table, column_types


def build_pruning_filter(
    table: Table, df: DataFrame, range_columns: Sequence[str] = ()
) -> Column:
    """Build a predicate matching exactly the partitions of `df`, within its min/max for each of `range_columns`.

    Bounds are computed per parent partition. For example, twenty years of daily bars plus one day of minute bars
    scan only one month of minute data, and only the row groups for that day and those symbols.
    """
    parent_columns = table.places[:-1]
    leaf_columns = table.places[-1:]
    range_columns = [name for name in range_columns if name not in table.places]
    partition_stats = (
        table.conform(df)
        .groupBy(*(_hex_encode(F.col(name)).alias(name) for name in parent_columns))
        .agg(
            F.count("*"),
            *(
                F.collect_set(_hex_encode(F.col(name))).alias(name)
                for name in leaf_columns
            ),
            *(_column_bounds(F.col(name)).alias(name) for name in range_columns),
        )
    )

    def build_predicate(stats: Row) -> str:
        conditions = [
            *(_in_predicate_sql(table, name, [stats[name]]) for name in parent_columns),
            *(_in_predicate_sql(table, name, stats[name]) for name in leaf_columns),
            *(
                _range_predicate_sql(table, name, *stats[name])
                for name in range_columns
            ),
        ]
        return " AND ".join(conditions) or "true"

    return F.expr(
        " OR ".join(map(build_predicate, partition_stats.collect())) or "false"
    )


def build_in_filter(table: Table, column: str, values: Collection[object]) -> Column:
    return F.expr(
        _in_predicate_sql(
            table, column, [str(value).encode().hex() for value in values]
        )
    )


def _hex_encode(value: Column) -> Column:
    return F.coalesce(F.hex(value.cast("string")), F.lit(""))


def _column_bounds(value: Column) -> Column:
    return F.struct(
        _hex_encode(F.min(value)), _hex_encode(F.max(value)), F.bool_or(value.isNull())
    )


def _typed_literal_sql(table: Table, column: str, hex_value: str) -> str:
    return f"try_cast(string(X'{hex_value}') AS {column_types(table.stored_columns)[column]})"


def _in_predicate_sql(table: Table, column: str, hex_values: Collection[str]) -> str:
    """Build an IN predicate. An empty value matches null, since empty and null partition values both read as null."""
    literals = ", ".join(
        _typed_literal_sql(table, column, hex_value)
        for hex_value in hex_values
        if hex_value
    )
    conditions = [f"`{column}` IN ({literals})"] * bool(literals) + [
        f"`{column}` IS NULL"
    ] * ("" in hex_values)
    return f"({' OR '.join(conditions) or 'false'})"


def _range_predicate_sql(
    table: Table, column: str, min_hex: str, max_hex: str, has_nulls: bool | None
) -> str:
    in_range = f"`{column}` >= {_typed_literal_sql(table, column, min_hex)} AND `{column}` <= {_typed_literal_sql(table, column, max_hex)}"
    return f"({in_range} OR `{column}` IS NULL)" if has_nulls else in_range
