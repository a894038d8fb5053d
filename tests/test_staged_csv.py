"""The CSV loader handles files staged by the ETL job and by external tools, read whole or in input splits."""

from pyspark.sql import functions as F

from tests import awkward
from tests.support import (
    at,
    make_df,
    local_path,
    read_csv,
    collect_tuples,
    make_response,
)
from tickframe.jobs import etl
from tickframe.jobs.file_loads import load_csv_files
from tickframe.sources.csv_files import profile_headers, read_bars_csv, read_file_tree
from tickframe.storage.layouts import BARS
from tickframe.storage.warehouse import Warehouse

OHLCV_HEADER = "date,open,high,low,close,volume"


def write_tree(root, contents: dict[str, str]) -> str:
    for path, content in contents.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content.encode())
    return str(root)


def test_split_and_whole_file_reads_produce_same_deduplicated_rows_and_audit(
    spark, tmp_path, settings
):
    # Every date is duplicated in every split with a different close. Some lines are deliberately malformed.
    lines = [
        f"{n},{n},2,1,1,2025-01-{n % 28 + 1:02}" if n % 97 else "spoiled"
        for n in range(6000)
    ]
    header = "volume,close,high,low,open,ts"
    contents = {
        file["path"]: file["content"]
        for file in awkward.bar_files()
        if file["path"].startswith("staged")
    }
    contents["a b+%/BIG_1day.csv"] = "\ufeff" + "\r\n".join(
        [header, *lines[:3000], header, *lines[3000:]]
    )
    root = write_tree(
        tmp_path,
        contents
        | {"NOTES_1day.csv": f"some,notes\n{OHLCV_HEADER}\n2025-01-01,1,1,1,1,1\n"},
    )
    settings(
        {
            "spark.sql.files.maxPartitionBytes": 30_000,
            "spark.sql.files.openCostInBytes": 1,
        }
    )

    def load(whole_bytes: int) -> tuple:
        warehouse = Warehouse.scratch(spark)
        audit = load_csv_files(
            warehouse, read_file_tree(spark, root, whole_bytes=whole_bytes)
        ).rows
        return collect_tuples(audit), collect_tuples(
            warehouse.read(BARS).drop("inserted_at")
        )

    audit, stored_rows = load(whole_bytes=0)
    assert (audit, stored_rows) == load(whole_bytes=2**30)
    assert ("a b+%/BIG_1day.csv", True, 28, 5910, 63, sum(range(29))) in audit

    files = read_file_tree(spark, root, whole_bytes=10_000).filter("path LIKE '%BIG%'")
    assert read_bars_csv(files).select(F.spark_partition_id()).distinct().count() >= 5
    assert collect_tuples(profile_headers(files), "header", "files") == [(header, 1)]


def test_reload_ingests_staged_and_external_files_and_reports_failures(
    spark, warehouse
):
    entry = {
        "entry_id": 1,
        "symbol": "A",
        "asset_class": "crypto",
        "timeframes": "1min",
        "index_membership": "5%0A\r",
    }
    candles = [
        [1_750_000_000_123, 1, 2, 1, 2, 3.5],
        [1_750_000_020_000, 2, 4, 2, 4, 1e10],
    ]
    responses = make_df(
        spark, "payloads", [make_response(1, "A", "klines", candles, timeframe="1min")]
    )
    etl.run_bar_etl(
        warehouse, responses, make_df(spark, "universe", [entry]), load=False
    )
    root = local_path(warehouse.folder("staged_bars"))
    (staged_dir,) = root.glob("*/format=csv/asset_class=crypto")
    staged_lines = dict.fromkeys(
        line
        for file in staged_dir.glob("*.csv")
        for line in file.read_text().splitlines()
    )
    assert {line["asset_class"] for line in read_csv(root)} == {"crypto"}
    # The last three files and the last line of the first file are deliberately malformed.
    external_files = {
        f"{staged_dir.relative_to(root)}/z.csv": "\n".join(
            [*staged_lines, "garbage line"]
        ),
        "a/A_1min.csv": f"{OHLCV_HEADER},adj_close\n2025-06-15 15:07:00,9,9,9,9,9,9\n2025-06-15 15:08:00,5,5,5,5,5,4.5\n",
        "a/B_1day.csv": "day,price\n2025-01-02,1\n",
        "a/C_1day.csv": f"{OHLCV_HEADER}\nsoon,1,1,1,1,1\n",
        "a/D_1day.csv": "",
    }
    write_tree(root, external_files)

    first_run, rerun = (
        etl.run_bar_etl(warehouse, None, None, "reload") for _ in range(2)
    )
    metric_names = ("inserted", "skipped", "errors", "failed_files", "records")
    assert [tuple(map(run.facts.get, metric_names)) for run in (first_run, rerun)] == [
        (3, 3, 2, 3, 3),
        (0, 6, 2, 3, 3),
    ]
    assert (
        sorted(line["path"] for line in read_csv(f"{first_run.folder}/failed_files"))
        == list(external_files)[2:]
    )
    assert collect_tuples(
        rerun.rows,
        "ts",
        "asset_class",
        "index_membership",
        "volume",
        "adj_close",
        "returns",
    ) == [
        (at("2025-06-15 15:06:40.123"), "crypto", "5%0A\r", 3, None, None),
        (at("2025-06-15 15:07"), "crypto", "5%0A\r", 10**10, None, 1.0),
        (at("2025-06-15 15:08"), "N/A", "N/A", 5, 4.5, None),
    ]


def test_reload_fails_when_all_lines_are_malformed(warehouse, tmp_path):
    root = write_tree(
        tmp_path, {"A_1day.csv": f"{OHLCV_HEADER}\nspoiled for the test\n"}
    )
    result = etl.run_bar_etl(warehouse, None, None, "reload", root=root)
    assert not result.passed and result.rows.isEmpty()
