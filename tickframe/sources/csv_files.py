"""Read directory trees of CSV bar files with inconsistent headers.

Spark's CSV source applies one schema to all files by position, which would silently swap `high` and `low`
between layouts. This module loads a tree as a DataFrame of (path, modified_at, content) and resolves columns by
name against each file's own header.

For a large file, the file-level row holds only the header, and Spark's text source splits the lines across tasks.
Each line becomes a row flagged `is_line`, with its file's `header` and its position in `split` and `line`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.conventions import OHLCV
from tickframe.functions import parsing
from tickframe.functions.parsing import (
    read_number,
    read_text,
    read_timestamp,
    split_csv,
    truncate,
)
from tickframe.operators.conform import (
    BAR_COLUMNS,
    COLUMN_SPELLINGS,
    HARMONIZED_COLUMNS,
    coerce_bars,
    combine_bars,
)
from tickframe.operators.ordering import first_by
from tickframe.session import resolve_hadoop_path, configure_session, broadcast_if_small

# Load order for lines, with files written by the main job first. For duplicate keys, the first line is kept.
FILE_ORDER = ("is_foreign", "path", "split", "line")

# Files up to this size are read whole, which avoids a header join for millions of small files.
MAX_WHOLE_FILE_BYTES = 16 << 20

_BAR_COLUMN_ALIASES = {
    "date": COLUMN_SPELLINGS["ts"],
    "adj_close": COLUMN_SPELLINGS["adj_close"],
}
_INVALID_HEADER = "not a header of bars"


def read_file_tree(
    spark: SparkSession,
    root: str,
    glob: str = "*.csv",
    whole_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Recursively read files under `root`, with relative paths. Files over `whole_bytes` are scanned in splits."""
    options = {"recursiveFileLookup": True, "pathGlobFilter": glob}
    files, (_, root_path) = configure_session(spark).read.format("binaryFile").load(
        root, **options
    ), resolve_hadoop_path(spark, root)
    path = F.substr("path", F.lit(len(root_path.toString().rstrip("/")) + 2)).alias(
        "path"
    )
    content = F.make_valid_utf8(F.col("content").cast("string")).alias("content")
    is_small = F.col("length") <= whole_bytes
    small_files = files.filter(is_small).select(
        path, F.col("modificationTime").alias("modified_at"), content
    )

    # Scans skip zero-byte files, but the load audit must report them. Recover them from the file listing Spark
    # already holds for the scan, without transferring it to Python.
    jvm = spark._jvm
    relative_path_start = len(root_path.toUri().getPath().rstrip("/")) + 2
    uris = jvm.scala.Predef.genericWrapArray(files._jdf.inputFiles()).toList()
    string_encoder = jvm.org.apache.spark.sql.Encoders.STRING()
    listing = DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    ).toDF("uri")
    decoded_path = F.url_decode(
        F.replace(F.parse_url("uri", F.lit("PATH")), F.lit("+"), F.lit("%2B"))
    )
    path_from_uri = F.substr(decoded_path, F.lit(relative_path_start)).alias("path")
    empty_files = listing.select(path_from_uri, F.lit("").alias("content")).join(
        files.select(path), "path", "left_anti"
    )

    if files.filter(~is_small).select("path").isEmpty():
        return combine_bars(small_files, empty_files)
    lines = spark.read.text(root, lineSep="\n", **options).filter(
        F.col("_metadata.file_size") > whole_bytes
    )
    return combine_bars(
        small_files, empty_files, _read_file_splits(lines, path_from_uri)
    )


def _read_file_splits(scan: DataFrame, path_from_uri: Column) -> DataFrame:
    """Find each file's header in a first pass without parsing, then join it to the lines of every split."""
    text = F.make_valid_utf8("value")
    lines = scan.select(
        F.col("_metadata.file_path").alias("uri"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("_metadata.file_block_start").alias("split"),
        (F.monotonically_increasing_id() + 1).alias("line"),
        F.when(text.endswith("\r"), F.left(text, F.length(text) - 1))
        .otherwise(text)
        .alias("content"),
    )
    # Map all lines that cannot be a bar header to one grouping value to minimize the shuffle.
    candidate = (
        F.when(F.col("content").contains("close"), F.col("content"))
        .otherwise(_INVALID_HEADER)
        .alias("text")
    )
    grouped = lines.groupBy("uri", "modified_at", "split", candidate).agg(
        F.min("line").alias("line"), F.count("*")
    )
    grouped = grouped.groupBy("uri", "modified_at", "text").agg(
        F.min(F.struct("split", "line")), F.sum(grouped[-1])
    )
    headers = first_by(
        grouped.toDF("uri", "modified_at", "text", "place", "copies"),
        ["uri"],
        ["place"],
    )
    headers = broadcast_if_small(
        headers.select("*", path_from_uri, _parse_header(F.col("text")).alias("header"))
    )

    # Preserve repeated headers in the file-level row so they still count as invalid data lines.
    content = F.repeat(F.concat("text", F.lit("\n")), F.col("copies").cast("int"))
    content = (
        F.when(F.col("text") == _INVALID_HEADER, _INVALID_HEADER)
        .otherwise(content)
        .alias("content")
    )
    data_lines = (
        lines.drop("modified_at")
        .join(headers.filter(F.col("text") != _INVALID_HEADER), "uri")
        .filter("content != text")
    )
    data_lines = data_lines.selectExpr(
        "path", "content", "header", "split", "line", "true AS is_line"
    )
    return combine_bars(headers.select("path", "modified_at", content), data_lines)


def list_files(files: DataFrame) -> DataFrame:
    """Return one row per file, with content starting at the header, without scanning any splits."""
    return (
        files.filter(F.col("is_line").isNull()) if "is_line" in files.columns else files
    )


def filter_by_directory(files: DataFrame, *path_parts: str | None) -> DataFrame:
    """Filter to files under the directory formed by `path_parts`, ignoring parts that are None."""
    return files.filter(
        F.col("path").startswith("".join(f"{part}/" for part in path_parts if part))
    )


def file_name_token(index: int) -> Column:
    """Return the file stem's underscore-delimited token at zero-based `index`. Names start with `SYMBOL_TIMEFRAME`."""
    stem = F.substring_index(F.substring_index("path", "/", -1), ".csv", 1)
    return F.get(F.split(stem, "_"), index)


def _parse_header(content: Column) -> Column:
    first_line = F.substring_index(content, "\n", 1)
    return split_csv(F.regexp_replace(first_line, "\\A\ufeff|\r\\z", ""))


def parse_csv_rows(
    files: DataFrame,
    columns: Sequence[str],
    aliases: Mapping[str, Sequence[str]] | None = None,
    num_required: int = 0,
) -> DataFrame:
    """Parse each non-empty data line into a row with the `FILE_ORDER` columns and `columns` as strings.

    A column listed in `aliases` resolves to its first alias present in the header. Columns missing from the header
    are null, while fields that are empty or missing from a short line are ''. Files missing any of the first
    `num_required` columns produce no rows.
    """

    def build_index_expr(name: str) -> str:
        quoted_aliases = ", ".join(
            f"'{alias}'" for alias in (aliases or {}).get(name, ())
        )
        name_expr = (
            f"get(array_intersect(array({quoted_aliases}), header), 0)"
            if quoted_aliases
            else f"'{name}'"
        )
        return f"int(nvl(array_position(header, {name_expr}), 0)) - 1"

    defaults = {
        "header": _parse_header(F.col("content")),
        "split": F.lit(-1),
        "line": F.lit(0),
    }
    if "is_line" in files.columns:
        defaults = {name: F.coalesce(name, value) for name, value in defaults.items()}
    is_foreign = (F.array_join("header", ",") != ",".join(BAR_COLUMNS)).alias(
        "is_foreign"
    )
    column_indices = F.expr(
        f"array({', '.join(map(build_index_expr, columns))}) AS places"
    )
    raw_lines = F.when(
        ~F.array_contains(F.slice("places", 1, num_required), -1),
        F.split("content", r"\r?\n"),
    )
    lines = (
        files.withColumns(defaults)
        .select(is_foreign, *FILE_ORDER[1:], "content", column_indices)
        .select(*FILE_ORDER, "places", F.posexplode(raw_lines).alias("offset", "text"))
        .withColumn("line", F.col("line") + F.col("offset"))
        .filter((F.col("line") > 0) & (F.col("text") != ""))
        .select(
            *FILE_ORDER,
            "places",
            F.explode(F.array(split_csv(F.col("text")))).alias("cells"),
        )
    )
    fields = (
        f"IF(places[{i}] < 0, NULL, nvl(get(cells, places[{i}]), '')) `{name}`"
        for i, name in enumerate(columns)
    )
    return lines.selectExpr(*FILE_ORDER, *fields)


def read_bars_csv(files: DataFrame) -> DataFrame:
    """Parse each data line into a typed bar, with a `readable` flag indicating whether it can be loaded.

    Files without OHLCV columns and a timestamp column (under any alias) produce no rows. Symbol and timeframe
    come from their columns, falling back to the file name. Files written by the main job are identified by their
    header; for these, `staged_at` is populated and newlines in string fields are unescaped.
    """
    string_cols = (
        "symbol",
        "timeframe",
        "asset_class",
        "index_membership",
        "data_source",
    )
    numeric_cols = ("adj_close", "vwap", "returns", "log_returns")
    required_cols = ("date", *OHLCV)
    raw_rows = parse_csv_rows(
        files,
        [*required_cols, *string_cols, *numeric_cols, "ts", "inserted_at"],
        _BAR_COLUMN_ALIASES,
        len(required_cols),
    )
    ts = F.coalesce(
        read_timestamp(F.col("date")), parsing.parse_iso_timestamp(F.col("ts"))
    )

    def parse_string_col(name: str) -> Column:
        text = read_text(F.col(name))
        return F.when(F.col("is_foreign"), text).otherwise(
            parsing.unescape_newlines(text)
        )

    typed_cols = {
        **{name: parse_string_col(name) for name in string_cols},
        **{name: read_number(F.col(name)) for name in numeric_cols},
        "symbol": F.coalesce(parse_string_col("symbol"), file_name_token(0)),
        "timeframe": F.coalesce(
            parse_string_col("timeframe"), read_text(file_name_token(1))
        ),
        "staged_at": F.when(
            ~F.col("is_foreign"), parsing.parse_iso_timestamp(F.col("inserted_at"))
        ),
    }
    return coerce_bars(raw_rows, ts).withColumns(typed_cols).drop("inserted_at")


def read_latest_snapshot(files: DataFrame) -> DataFrame:
    """Read bars from only the latest directory under `snapshots/`, deduplicated by symbol and date."""
    snapshots = list_files(files).filter(F.col("path").like("snapshots/%/%"))
    latest_dir = snapshots.agg(F.max(F.split("path", "/")[1])).first()[0]
    snapshot = (
        filter_by_directory(files, "snapshots", latest_dir)
        if latest_dir
        else files.limit(0)
    )
    numeric_cols = ("expense_ratio", *OHLCV)
    bars = parse_csv_rows(
        snapshot, ["symbol", "date", "index_tracked", *numeric_cols]
    ).select(
        *FILE_ORDER,
        read_text(F.col("symbol")).alias("symbol"),
        read_timestamp(F.col("date")).alias("ts"),
        read_text(F.col("index_tracked")).alias("index_tracked"),
        *(read_number(F.col(name)).alias(name) for name in numeric_cols),
    )
    return first_by(
        bars.dropna(subset=["symbol", "ts"]), ["symbol", "ts"], FILE_ORDER
    ).drop(*FILE_ORDER)


def read_table_dumps(files: DataFrame) -> DataFrame:
    """Read legacy bar table dumps into the harmonized schema plus `path`, dropping rows without a timestamp."""
    parsers = {
        "string": read_text,
        "timestamp": read_timestamp,
        "double": read_number,
        "bigint": lambda text: truncate(read_number(text)),
    }
    aliases = {name: COLUMN_SPELLINGS.get(name, (name,)) for name in HARMONIZED_COLUMNS}
    raw_rows = parse_csv_rows(
        files,
        [alias for column_aliases in aliases.values() for alias in column_aliases],
    )
    typed_cols = [
        parsers[dtype](F.coalesce(*aliases[name])).alias(name)
        for name, dtype in HARMONIZED_COLUMNS.items()
    ]
    return raw_rows.select("path", *typed_cols).filter(F.col("ts").isNotNull())


def profile_headers(files: DataFrame) -> DataFrame:
    """Profile each distinct header and list the attributes that differ from the most common header."""

    def find_present_columns(*names: str) -> Column:
        return F.array_join(F.array_intersect(F.lit(list(names)), "header"), ",")

    attributes = {
        "column_count": F.size("header"),
        "time_columns": find_present_columns(*COLUMN_SPELLINGS["ts"]),
        "adjusted_close": find_present_columns(*COLUMN_SPELLINGS["adj_close"]),
        "fund_metadata": find_present_columns(
            *COLUMN_SPELLINGS["name"], "index_tracked", "expense_ratio"
        ),
    }
    profiles = (
        list_files(files)
        .filter(F.col("content") != "")
        .groupBy(_parse_header(F.col("content")).alias("header"))
        .agg(F.count("*").alias("files"))
        .withColumns(attributes)
        .withColumn("header", F.array_join("header", ","))
    )
    most_common = profiles.agg(
        F.min_by(F.struct(*attributes), F.struct(-F.col("files"), "header"))
    ).scalar()
    conflicts = F.concat_ws(
        ",", *(F.when(F.col(attr) != F.col("usual")[attr], attr) for attr in attributes)
    )
    return (
        profiles.withColumn("usual", most_common)
        .withColumn("conflicts", conflicts)
        .drop("usual")
    )
