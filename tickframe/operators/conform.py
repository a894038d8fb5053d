"""Conform bars from any source to the schema of a stored table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.conventions import OHLCV, PRICE_COLUMNS, STOCK_VENDOR, UNKNOWN
from tickframe.functions.dates import load_time
from tickframe.functions.finance import typical_price
from tickframe.functions.parsing import read_number, read_text, read_timestamp, truncate

_OHLCV_COLUMNS = {**dict.fromkeys(PRICE_COLUMNS, "double"), "volume": "bigint"}

# Canonical schema for bars of every asset class and timeframe.
BAR_COLUMNS = {
    "symbol": "string",
    "asset_class": "string",
    "index_membership": "string",
    "ts": "timestamp",
    "timeframe": "string",
    **_OHLCV_COLUMNS,
    "adj_close": "double",
    "vwap": "double",
    "returns": "double",
    "log_returns": "double",
    "data_source": "string",
    "inserted_at": "timestamp",
}

# Union of the legacy bar table schemas.
HARMONIZED_COLUMNS = {
    "symbol": "string",
    "ts": "timestamp",
    "name": "string",
    "index_tracked": "string",
    "expense_ratio": "double",
    **_OHLCV_COLUMNS,
    "adj_close": "double",
    "vwap": "double",
}

# Aliases for each column in source schemas, in order of preference.
COLUMN_SPELLINGS = {
    "ts": ("timestamp", "ts", "datetime", "date"),
    "adj_close": ("adj_close", "adjClose"),
    "name": ("name", "etf_name"),
}

# Funds whose index membership defaults to the S&P 500 when the source file specifies no index.
_SP500_FUNDS = ("SPY", "QQQ")


def all_present(col_names: Sequence[str]) -> Column:
    return reduce(and_, (F.col(name).isNotNull() for name in col_names))


def coerce_bars(raw_bars: DataFrame, ts: Column | None = None) -> DataFrame:
    """Parse the OHLCV strings as numbers, and `date` as `ts` unless a `ts` expression is provided.

    `readable` is false if the timestamp or any non-empty OHLCV value fails to parse.
    """
    ts = read_timestamp(F.col("date")) if ts is None else ts
    parsed = {name: read_number(F.col(name)) for name in OHLCV}
    checks = (
        read_text(F.col(name)).isNull() | value.isNotNull()
        for name, value in parsed.items()
    )
    return raw_bars.withColumns(
        {"ts": ts, **parsed, "readable": reduce(and_, checks, ts.isNotNull())}
    ).drop("date")


def whole_volume() -> Column:
    """Return volume in its stored form: truncated to an integer, or 0 if missing."""
    return F.coalesce(truncate(F.col("volume")), F.lit(0))


def conform_bars(bars: DataFrame) -> DataFrame:
    """Populate the bar table's required columns: integer volume, asset class, index membership and load time."""
    return label_bars(bars).withColumn("volume", whole_volume())


def label_bars(bars: DataFrame) -> DataFrame:
    return bars.withColumns(
        {
            "asset_class": F.coalesce("asset_class", F.lit(UNKNOWN)),
            "index_membership": F.coalesce("index_membership", F.lit(UNKNOWN)),
            "inserted_at": load_time(),
        }
    )


def conform_bars_with_defaults(bars: DataFrame) -> DataFrame:
    """Conform fund bars whose optional columns are unparsed strings, or null if missing from the source file.

    Defaults apply only to missing columns. An empty value in an existing column is parsed as null.
    """
    text_defaults = {
        "asset_class": F.lit("etf"),
        "index_membership": F.when(
            F.col("symbol").isin(*_SP500_FUNDS), "SP500"
        ).otherwise(UNKNOWN),
        "data_source": F.lit(STOCK_VENDOR),
    }
    numeric_defaults = {
        "adj_close": F.col("close"),
        "vwap": typical_price(),
        "returns": 0.0,
        "log_returns": 0.0,
    }
    optional_cols = {
        name: F.when(F.col(name).isNull(), default).otherwise(parse(F.col(name)))
        for parse, defaults in (
            (read_text, text_defaults),
            (read_number, numeric_defaults),
        )
        for name, default in defaults.items()
    }
    return bars.withColumns(
        {
            **optional_cols,
            "volume": truncate(F.col("volume")),
            "inserted_at": load_time(),
        }
    )


def conform_fund_bars(bars: DataFrame) -> DataFrame:
    """Fill null numbers with 0 and null strings with '', since the fund table stores no nulls."""
    return bars.fillna(0).fillna("")


def combine_bars(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def harmonize_layouts(
    *dfs: DataFrame, columns: Mapping[str, str] = HARMONIZED_COLUMNS
) -> DataFrame:
    """Align DataFrames to a common schema and union them. Missing columns, NaN and failed casts become null."""

    def build_cast_expr(name: str, dtype: str, source_types: Mapping[str, str]) -> str:
        source_col = next(
            (
                alias
                for alias in COLUMN_SPELLINGS.get(name, (name,))
                if alias in source_types
            ),
            None,
        )
        expr = f"`{source_col}`" if source_col else "NULL"
        if source_types.get(source_col) in ("double", "float"):
            expr = f"nanvl({expr}, NULL)"
        return f"try_cast({expr} AS {dtype}) AS `{name}`"

    def align_schema(df: DataFrame) -> DataFrame:
        source_types = dict(df.dtypes)
        return df.selectExpr(
            *(
                build_cast_expr(name, dtype, source_types)
                for name, dtype in columns.items()
            )
        )

    return combine_bars(*map(align_schema, dfs))
