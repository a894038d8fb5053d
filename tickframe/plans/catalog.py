"""Registry of built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickframe.plans import (
    books,
    funds,
    loads,
    models,
    pairs,
    risk,
    series,
    store,
    vendors,
)

Query = Callable[[SparkSession, str], DataFrame]


def queries() -> dict[str, Query]:
    return {
        name: function
        for module in (vendors, loads, store, series, risk, funds, pairs, models, books)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
