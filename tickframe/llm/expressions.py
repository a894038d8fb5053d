"""Column expressions for text and text spans. All are subquadratic in the text length.

A span is a struct of zero-based code point offsets: `start` (inclusive) and `end` (exclusive).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.functions.parsing import bind
from tickframe.session import unique_name

_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def with_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    name = unique_name("record")
    df = df.withColumn(name, struct_col)
    return df.withColumns(
        {field: F.col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive Hillis-Steele scan of an integer array. 0 must be the identity element of `combine`."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(
            acc,
            lambda value, i: combine(
                value, F.coalesce(F.get(acc, i - stride), F.lit(0))
            ),
        )

    def scan(initial: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(initial) + 1))),
            initial,
            scan_step,
        )

    return bind(values, scan)


def find_spans(text: Column, pattern: str) -> Column:
    """Return (start, end, value) for each leftmost non-overlapping match. `pattern` must not match the empty string."""

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
        )
        return F.zip_with(
            F.when(
                F.size(matches) > 0,
                prefix_scan(lengths, lambda left, right: left + right),
            ).otherwise(F.array()),
            matches,
            lambda end, value: F.struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return bind(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def with_slicer(
    text: Column, body: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """Return `body(slicer)`, where `slicer(start, end)` extracts a substring of `text` in O(end - start) time."""

    def make_slicer(utf32: Column) -> Callable[[Column, Column], Column]:
        return lambda start, end: F.decode(
            F.concat(
                F.lit(_BYTE_ORDER_MARK),
                F.substring(utf32, 4 * start + 1, 4 * (end - start)),
            ),
            "UTF-32",
        )

    return bind(F.encode(text, "UTF-32"), lambda utf32: body(make_slicer(utf32)))


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span in `text` with `replacement(span)`.

    `spans` must be sorted by start. Overlapping spans are merged and use the first span's replacement.
    """

    def rewrite(slicer: Callable[[Column, Column], Column], ends: Column) -> Column:
        def render(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(ends, i - 1), F.lit(0))
            return F.when(
                span["start"] >= prev_end,
                F.concat(slicer(prev_end, span["start"]), replacement(span)),
            )

        return F.concat(
            F.array_join(F.transform(spans, render), ""),
            slicer(F.element_at(ends, -1), F.length(text)),
        )

    running_max_ends = prefix_scan(spans["end"], F.greatest)
    rewritten = with_slicer(
        text, lambda slicer: bind(running_max_ends, lambda ends: rewrite(slicer, ends))
    )
    return F.when(F.size(spans) > 0, rewritten).otherwise(text)
