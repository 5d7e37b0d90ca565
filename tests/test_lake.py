"""Test reading data lakes written by external tools, and write/read round trips."""

import re
import shutil
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from tests.builders import (
    MONDAY_MS,
    list_parquet_files,
    make_df,
    make_hourly_bars,
    values,
)
from tests.comparison import assert_same_rows
from wickline.files import HadoopFileSystem
from wickline.schemas import HISTORY_PAGES_SCHEMA, LAKE_ROWS_SCHEMA
from wickline.session import session_setting
from wickline.settings import DAY_MS, HOUR_MS
from wickline.sources import lake_files
from wickline.sources.history import merge_backfills
from wickline.sources.lake import (
    lake_rows_to_bars,
    in_time_order,
    load_instruments,
    scan_lake,
)
from wickline.sources.lake_files import PartitionPatterns
from wickline.storage.bar_lake import BarLake, append_history

EXTERNAL_FILES = {
    "AAA/1h/2024/01/01/ms.parquet": {
        "timestamp": [MONDAY_MS + 5 * HOUR_MS, None],
        "close": [6.0, 7.0],
        "volume": [1, 2],
    },
    "AAA/1h/2024/1/1/ns.parquet": {
        "timestamp": pa.array([datetime(2024, 1, 1, 4)], "timestamp[ns]"),
        "close": [5.0],
    },
    "AÑO/5m/2024/01/01/a b+c%20.parquet": {
        "date": ["2024-01-01 03:00:00"],
        "close": [4.0],
    },
    "_B/5m/2024/01/01/date.parquet": {
        "date": [datetime(2024, 1, 1, 2)],
        "close": [3.0],
    },
    "X=Y/5m/2024/01/02/datetime.parquet": {
        "date": ["NaT"],
        "datetime": [datetime(2024, 1, 1, 1)],
        "close": [2.0],
    },
    "X=Y/1d/2023/12/31/day.parquet": {"date": [date(2024, 1, 1)], "close": [1.0]},
    "AAA/1h/2024/01/01/left.parquet.tmp": {"timestamp": [MONDAY_MS], "close": [-1.0]},
    "AAA/1h/2024/01/01/deeper/stray.parquet": {
        "timestamp": [MONDAY_MS],
        "close": [-1.0],
    },
    "AAA/stray.parquet": {"timestamp": [MONDAY_MS], "close": [-1.0]},
}


@pytest.fixture(scope="module")
def foreign_lake(tmp_path_factory) -> str:
    root = tmp_path_factory.mktemp("foreign") / "db"
    for name, columns in EXTERNAL_FILES.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.table(columns), root / name)
    return str(root)


def make_page(page_id: int, pair: str, bars: list) -> dict:
    return {
        "page_id": page_id,
        "pair": pair,
        "timeframe": "1h",
        "fetched_ms": page_id,
        "bars": bars,
    }


def test_files_with_any_time_column_load_in_time_order(spark, foreign_lake):
    rows = in_time_order(scan_lake(spark, foreign_lake)).collect()
    assert [(row.position, row.close) for row in rows] == [
        (position, position + 1) for position in range(7)
    ]
    assert [row.hour for row in rows] == [0, 1, 2, 3, 4, 5, None]
    assert {row.file_path for row in rows} == {
        f"db/{name}" for name in list(EXTERNAL_FILES)[:6]
    }


@pytest.mark.parametrize(
    ("patterns", "closes"),
    [
        (PartitionPatterns(timeframe="*m", day="?1"), [3, 4]),
        (PartitionPatterns(symbol="AAA", month="1"), [5]),
        (PartitionPatterns(year="2023"), [1]),
        (PartitionPatterns(symbol="aaa"), []),
    ],
)
def test_glob_patterns_filter_partitions(spark, foreign_lake, patterns, closes):
    df = scan_lake(spark, foreign_lake, patterns)
    assert df.schema == LAKE_ROWS_SCHEMA
    assert values(df, "close", order="close") == closes


def test_missing_lake_returns_no_rows(spark, tmp_path):
    assert in_time_order(scan_lake(spark, str(tmp_path / "none"))).collect() == []


def test_symbol_names_round_trip_through_lake(spark, tmp_path):
    pairs = ["", "007", "A/B", "A/b", "AÑO Ω/*"]
    lake = BarLake(spark, str(tmp_path / "lake"))
    for start in (MONDAY_MS, MONDAY_MS + HOUR_MS):
        pages = [
            make_page(start + i, pair, make_hourly_bars([1.0], start))
            for i, pair in enumerate(pairs)
        ]
        lake.add_pages(
            make_df(spark, HISTORY_PAGES_SCHEMA, pages), str(tmp_path / "undated")
        )
    bars_df = lake_rows_to_bars(
        scan_lake(spark, lake.path, PartitionPatterns(timeframe="1h", year="2024"))
    )
    assert sorted(bars_df.groupBy("symbol").count().collect()) == [
        (pair, 2) for pair in pairs
    ]
    instruments_df = load_instruments(
        spark, lake.path, ["A/B", "AÑO*", "*n*", "?/?"]
    ).select("pattern", "instrument")
    assert set(instruments_df.collect()) == {
        ("A/B", "A/B"),
        ("AÑO*", "AÑO Ω/*"),
        ("?/?", "A/B"),
        ("?/?", "A/b"),
    }


def test_scan_uses_native_reader_with_predicate_pushdown_and_column_pruning(
    spark, foreign_lake
):
    plan = (
        scan_lake(spark, foreign_lake)
        .filter("close > 6")
        .select("close")
        ._jdf.queryExecution()
        .executedPlan()
    )
    scans = [line for line in plan.toString().splitlines() if "Scan" in line]
    assert scans and "Arrow" not in plan.toString()
    assert all("GreaterThan(close,6.0)" in scan for scan in scans)
    assert all(
        re.search(r"ReadSchema: struct<close:double(,_\w+_row_index:bigint)?>", scan)
        for scan in scans
    )


@pytest.mark.parametrize(
    "name", ["b.parquet", "_b.parquet", ".b.parquet", "b[1]:*.parquet"]
)
def test_scan_preserves_all_columns_regardless_of_file_name(spark, tmp_path, name):
    partition_dir = tmp_path / "AAA/1h/2024/01/01"
    partition_dir.mkdir(parents=True)
    noon = pa.array([datetime(2024, 1, 1, 12)] * 2, "timestamp[ns]")
    columns = {
        "timestamp": noon,
        "seen": noon,
        "adj. close": [0.5, 1.5],
        "trades": pa.array([1, 2], "uint32"),
    }
    pq.write_table(pa.table(columns | {"tag": [7, 8]}), partition_dir / name)
    pq.write_table(
        pa.table(
            {"timestamp": [MONDAY_MS], "tag": pa.array(["x"]).dictionary_encode()}
        ),
        partition_dir / "a.parquet",
    )
    df = in_time_order(scan_lake(spark, str(tmp_path)))
    assert df.select(
        "row_no", "hour", "seen", "`adj. close`", "trades", "tag"
    ).collect() == [
        (0, 0, None, None, None, "x"),
        (0, 12, datetime(2024, 1, 1, 12), 0.5, 1, "7"),
        (1, 12, datetime(2024, 1, 1, 12), 1.5, 2, "8"),
    ]


def test_append_history_to_external_lake_is_idempotent_and_preserves_existing_files(
    spark, foreign_lake, tmp_path
):
    root = shutil.copytree(foreign_lake, tmp_path / "db")
    original_contents = {path: path.read_bytes() for path in list_parquet_files(root)}
    for closes in ([1.0, 2.0], [1.0, 2.0, 4.0], [1.0, 2.0, 4.0]):
        pages = make_df(
            spark,
            HISTORY_PAGES_SCHEMA,
            [make_page(1, "A/B", make_hourly_bars(closes)) | {"since_ms": 0}],
        )
        append_history(merge_backfills(pages, MONDAY_MS + DAY_MS).bars, str(root))
    appended_df = load_instruments(spark, str(root), ["A/B"])
    assert values(appended_df, "returns", order="id") == pytest.approx(
        [None, 0.693147, 0.693147]
    )
    assert values(appended_df, "year", order="id") == [2024] * 3
    assert all(
        path.read_bytes() == content for path, content in original_contents.items()
    )


@pytest.fixture
def opened_on_driver(monkeypatch) -> list[str]:
    opened_paths = []
    original_parquet = DataFrameReader.parquet
    monkeypatch.setattr(
        DataFrameReader,
        "parquet",
        lambda reader, *paths: opened_paths.extend(paths)
        or original_parquet(reader, *paths),
    )
    return opened_paths


def test_many_small_files_load_identically_without_driver_reads(
    spark, foreign_lake, monkeypatch, opened_on_driver
):
    expected = scan_lake(spark, foreign_lake).toArrow()
    opened_on_driver.clear()
    monkeypatch.setattr(lake_files, "FEW_FILES", 0)
    assert_same_rows(scan_lake(spark, foreign_lake).toArrow(), expected)
    assert not any(foreign_lake in path for path in opened_on_driver)


def test_append_history_is_consistent_across_file_systems(spark, tmp_path, monkeypatch):
    pages = make_df(
        spark,
        HISTORY_PAGES_SCHEMA,
        [make_page(1, "AÑO Ω/*", make_hourly_bars([1.0, 2.0] * 20)) | {"since_ms": 0}],
    )
    history = merge_backfills(pages, MONDAY_MS + 2 * DAY_MS).bars
    mounted_root = tmp_path / "a b"
    unmounted_root = tmp_path / "other"
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 7):
        append_history(history, str(mounted_root))
    monkeypatch.setattr(HadoopFileSystem, "is_mounted", lambda _: False)
    append_history(history, str(unmounted_root))
    partition_dirs = [
        sorted(path.parent.relative_to(root) for path in list_parquet_files(root))
        for root in (mounted_root, unmounted_root)
    ]
    assert partition_dirs[0] == partition_dirs[1] and len(partition_dirs[0]) == 2
    assert_same_rows(
        *(
            scan_lake(spark, str(root)).drop("file_path").toArrow()
            for root in (mounted_root, unmounted_root)
        )
    )


def test_new_partitions_are_written_and_summarised_on_executors(
    spark, tmp_path, monkeypatch, opened_on_driver
):
    monkeypatch.delattr(DataFrameWriter, "partitionBy")
    lake = BarLake(spark, str(tmp_path / "lake"))
    for day in (0, 1):
        pages = make_df(
            spark,
            HISTORY_PAGES_SCHEMA,
            [
                make_page(
                    day, "A/B", make_hourly_bars([1.0, 2.0], MONDAY_MS + day * DAY_MS)
                )
            ],
        )
        lake.add_pages(pages, str(tmp_path / "undated"))
    opened_on_driver.clear()
    assert sorted(lake.day_summary().select("symbol", "day", "bars").collect()) == [
        ("A/B", 1, 2),
        ("A/B", 2, 2),
    ]
    assert not opened_on_driver
    assert_same_rows(
        lake.read_with_days().select(*lake.schema.names).toArrow(),
        lake.read().toArrow(),
    )


def test_add_pages_upserts_only_affected_partitions(spark, tmp_path):
    lake = BarLake(spark, str(tmp_path / "lake"))
    quarantine_path = str(tmp_path / "undated")
    first_page = make_page(
        1,
        "A/B",
        [
            *make_hourly_bars([1.0], MONDAY_MS - DAY_MS),
            None,
            *make_hourly_bars([2.0, 3.0]),
        ],
    )
    lake.add_pages(make_df(spark, HISTORY_PAGES_SCHEMA, [first_page]), quarantine_path)
    unaffected_files = {
        path
        for path in list_parquet_files(tmp_path / "lake")
        if "year=2023" in str(path)
    }
    lake.add_pages(
        make_df(
            spark, HISTORY_PAGES_SCHEMA, [make_page(2, "A/B", make_hourly_bars([9.0]))]
        ),
        quarantine_path,
    )
    assert unaffected_files and unaffected_files < list_parquet_files(tmp_path / "lake")
    lake.add_pages(make_df(spark, HISTORY_PAGES_SCHEMA, [first_page]), quarantine_path)
    assert values(lake.read(), "close") == [1, 9, 3]
    assert spark.read.parquet(quarantine_path).select(
        "page_id", "position"
    ).collect() == [(1, 1)]
