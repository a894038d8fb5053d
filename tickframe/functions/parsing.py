"""Strict parsers for text from vendors and files. Malformed input yields null instead of raising."""

from __future__ import annotations

import math
import secrets
import sys
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?\z"
_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{6}Z\z"
_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_NON_NUMERIC_PATTERN = r"[^0-9.eE+-]"
_CSV_CELL_PATTERN = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*)'

# Percent-encodings for line breaks. The escape character comes first to avoid double encoding.
_ESCAPES = {"%": "%25", "\n": "%0A", "\r": "%0D"}

# Epoch milliseconds from the start of year 1 to the end of year 9999.
_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)

# Randomized so that input text cannot spoof the JSON wrapper it is parsed in.
_SENTINEL_KEY = f"k{secrets.token_hex(8)}"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating an expensive `value` only once however often `func` references it."""
    return F.transform(F.array(value), func)[0]


def read_number(text: Column) -> Column:
    """Parse a finite decimal number. A plain cast would also accept `NaN`, `Infinity`, `1f`, hex and padded values."""
    number = text.try_cast("double")
    return F.when(
        ~text.rlike(_NON_NUMERIC_PATTERN) & (F.abs(number) <= sys.float_info.max),
        number,
    )


def all_numbers(strings: Column, numbers: Column) -> Column:
    """Check whether `read_number` accepts every element of `strings`. `numbers` is the same array cast to doubles.

    Uses whole-array expressions because they support codegen, whereas a higher-order function would be interpreted.
    """
    # A failed cast makes `arrays_overlap` return null instead of false, which also fails this check.
    all_finite = F.arrays_overlap(numbers, F.lit([math.inf, -math.inf])).eqNullSafe(
        False
    )
    return all_finite & ~F.concat_ws("", strings).rlike(_NON_NUMERIC_PATTERN)


def parse_integer(text: Column) -> Column:
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def read_timestamp(text: Column) -> Column:
    """Parse a valid `yyyy-MM-dd` or `yyyy-MM-dd HH:mm:ss` string as a timestamp."""
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("timestamp"))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 UTC timestamp with microsecond precision, as written in this library's CSV files."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def read_epoch_millis(text: Column) -> Column:
    millis = parse_integer(text)
    return F.when(millis.between(*_MILLIS_RANGE), F.timestamp_millis(millis))


def read_text(text: Column) -> Column:
    """Return the text, or null if it is empty."""
    return F.when(text != "", text)


def truncate(number: Column) -> Column:
    """Truncate to a 64-bit integer, returning null on overflow."""
    return number.try_cast("bigint")


def parse_json_with_validity(
    text: Column, schema: str, func: Callable[[Column, Column], Column]
) -> Column:
    """Parse `text` once and return `func(value, is_valid)`.

    `is_valid` is true if the text is exactly one complete JSON value matching `schema`; otherwise `value` holds
    the fields that could be parsed. `from_json` alone ignores trailing text and accepts a single object as an
    array, so the text is wrapped as the first entry of a two-entry map. Input that closes the map early drops the
    second entry, and input that injects keys adds entries, so both are detected.
    """
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL_KEY}":{{"value":'),
        text,
        F.lit(f',"{_SENTINEL_KEY}":null}}}}'),
    )
    parsed = F.from_json(
        wrapped,
        f"{_SENTINEL_KEY} map<string,{schema}>, damage string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap(document: Column) -> Column:
        entries = document[_SENTINEL_KEY]
        is_valid = document["damage"].isNull() & F.map_keys(entries).eqNullSafe(
            F.lit(["value", _SENTINEL_KEY])
        )
        return func(F.get(F.map_values(entries), 0), is_valid)

    return bind(parsed, unwrap)


def parse_strict_json(text: Column, schema: str) -> Column:
    """Parse `text`, returning null unless it is exactly one complete JSON value matching `schema`."""
    return parse_json_with_validity(
        text, schema, lambda value, is_valid: F.when(is_valid, value)
    )


def is_json_object(text: Column) -> Column:
    return parse_strict_json(text, "struct<any:string>").isNotNull()


def split_csv(line: Column) -> Column:
    """Split a CSV line with any number of columns into an array of unquoted cells."""
    cells = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_CELL_PATTERN))
    return F.when(line.contains('"'), F.transform(cells, _unquote)).otherwise(
        F.split(line, ",")
    )


def escape_newlines(text: Column) -> Column:
    """Percent-encode line breaks and `%`, so that the output file is splittable at any line boundary."""
    for char, escaped in _ESCAPES.items():
        text = F.replace(text, F.lit(char), F.lit(escaped))
    return text


def unescape_newlines(text: Column) -> Column:
    """Decode text encoded by `escape_newlines`."""
    for char, escaped in reversed(_ESCAPES.items()):
        text = F.replace(text, F.lit(escaped), F.lit(char))
    return text


def _unquote(cell: Column) -> Column:
    unquoted = F.replace(
        F.substring(cell, 2, F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(cell.like('"%"'), unquoted).otherwise(cell)
