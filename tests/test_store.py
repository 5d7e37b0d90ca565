"""Tests for the candle store: key uniqueness, write amplification and crash recovery."""

from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    MONDAY_MS,
    NAN,
    list_parquet_files,
    make_df,
    append_parquet_file,
    make_candles,
    values,
)
from tests.stopping import stopped_at_write
from wickline.schemas import (
    CANDLE_KEY,
    CANDLE_UPDATES_SCHEMA,
    CANDLES_SCHEMA,
    DOUBLE,
    INSTANT,
    TEXT,
    schema,
)
from wickline.settings import DAY_MS
from wickline.sources.updates import normalize_candles
from wickline.storage import tables, upsert, versioned
from wickline.storage.candle_store import CandleStore, MergeReport

OLD_CANDLES = make_candles(
    [1.0, 2.0], timeframe="1m", start=MONDAY_MS - 100 * DAY_MS, rsi=[10.0, 20.0]
)
RECENT_CANDLES = make_candles([3.0, 4.0], timeframe="1m", rsi=[30.0, 40.0])


@pytest.fixture
def store(spark, tmp_path) -> CandleStore:
    seeded_store = CandleStore(
        spark,
        str(tmp_path / "candles"),
        initial=make_df(spark, CANDLES_SCHEMA, OLD_CANDLES + RECENT_CANDLES),
    )
    seeded_store.create()
    return seeded_store


def test_new_store_is_empty_and_exposes_schema_to_plain_parquet_readers(
    spark, tmp_path
):
    new_store = CandleStore(spark, str(tmp_path / "candles"))
    new_store.create()
    new_store.check_schema()
    assert (
        spark.read.parquet(new_store.path).select(*CANDLES_SCHEMA.names).schema
        == CANDLES_SCHEMA
    )
    assert new_store.read().isEmpty()
    new_store.upsert(make_df(spark, CANDLES_SCHEMA, RECENT_CANDLES))
    assert values(spark.read.parquet(new_store.path), "close") == [3, 4]


def test_check_schema_raises_on_mismatch(spark, tmp_path):
    spark.sql("SELECT 1 AS symbol").write.parquet(str(tmp_path / "candles"))
    with pytest.raises(
        ValueError,
        match="symbol should be string but is int; timeframe .* but is absent",
    ):
        CandleStore(spark, str(tmp_path / "candles")).check_schema()


@pytest.mark.parametrize("listed_folders", [upsert.MAX_LISTED_FOLDERS, 0])
def test_upsert_replaces_whole_rows_in_affected_partitions_only(
    spark, store, tmp_path, monkeypatch, listed_folders
):
    monkeypatch.setattr(upsert, "MAX_LISTED_FOLDERS", listed_folders)
    old_files = {
        path for path in list_parquet_files(tmp_path) if "period=2023-09" in str(path)
    }
    store.upsert(make_df(spark, CANDLES_SCHEMA, make_candles([9.0], timeframe="1m")))
    assert values(store.candles(), "close") == [1, 2, 9, 4]
    assert values(store.candles(), "rsi") == [10, 20, None, 40]
    assert old_files and old_files < list_parquet_files(tmp_path)


def test_upsert_does_not_read_unaffected_partitions(spark, store, tmp_path):
    for path in tmp_path.glob("candles/*/period=2023-09*/*.parquet"):
        path.write_text("made unreadable for the test")
    store.upsert(make_df(spark, CANDLES_SCHEMA, make_candles([9.0], timeframe="1m")))
    assert values(store.candles_since(MONDAY_MS), "close") == [9, 4]


@pytest.fixture
def market(spark, tmp_path) -> CandleStore:
    rows = [
        row
        for symbol in "ABCDEFGH"
        for row in make_candles([1.0, 2.0, 3.0], symbol, "1h")
    ]
    seeded_store = CandleStore(
        spark,
        str(tmp_path / "candles"),
        initial=make_df(spark, CANDLES_SCHEMA, OLD_CANDLES + rows),
    )
    seeded_store.create()
    return seeded_store


def test_upsert_writes_only_changed_rows(spark, market, tmp_path):
    files_before = list_parquet_files(tmp_path)
    updates_df = make_df(
        spark, CANDLES_SCHEMA, make_candles([1.0, 2.0, 9.0, 4.0], "A", "1h")
    )
    market.upsert(updates_df)
    files_after = list_parquet_files(tmp_path)
    assert (
        files_before < files_after
        and sum(pq.read_metadata(path).num_rows for path in files_after - files_before)
        == 2
    )
    market.upsert(updates_df)
    assert list_parquet_files(tmp_path) == files_after
    market.upsert(
        make_df(spark, CANDLES_SCHEMA, make_candles([1.0, None, 3.0], "A", "1h"))
    )
    assert values(market.read_series("A", "1h"), "close") == [1, None, 3, 4]
    assert market.candles().count() == len(OLD_CANDLES) + 25


def test_partition_with_many_small_files_is_compacted(
    spark, market, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        versioned,
        "MAX_SMALL_FILES",
        len(list_parquet_files(tmp_path / "candles" / "bar_minutes=60")) + 3,
    )
    row_counts = []
    for close in (5.0, 6.0, 7.0, 8.0):
        market.upsert(make_df(spark, CANDLES_SCHEMA, make_candles([close], "A", "1h")))
        row_counts.append(spark.read.parquet(market.path).count() - len(OLD_CANDLES))
        assert values(market.read_series("A", "1h"), "close") == [close, 2, 3]
    assert row_counts == [25, 26, 24, 25]


def test_last_two_candles_reflect_other_writers_without_reading_old_files(
    spark, market, tmp_path
):
    def get_last_two_closes(symbol: str) -> list:
        return values(market.last_two_candles().filter(f"symbol = '{symbol}'"), "close")

    assert get_last_two_closes("A") == [2, 3]
    for path in tmp_path.glob("candles/*/period=2023-09*/*.parquet"):
        path.write_text("made unreadable for the test")
    for closes in ([7.0, 2.0, 8.0], [7.0, 2.0, 9.0, 4.0]):
        CandleStore(spark, market.path).upsert(
            make_df(spark, CANDLES_SCHEMA, make_candles(closes, "A", "1h"))
        )
    assert (
        get_last_two_closes("A"),
        get_last_two_closes("B"),
        get_last_two_closes("AAA"),
    ) == ([9, 4], [2, 3], [1, 2])


def test_out_of_range_timestamp_is_stored_unchanged(spark, store):
    store.upsert(
        make_df(
            spark,
            CANDLES_SCHEMA,
            make_candles([9.0], timeframe="1m", start=MONDAY_MS * 10**6),
        )
    )
    assert values(store.candles_since(MONDAY_MS + 1), "close") == [4, 9]


def test_merge_keeps_highest_revision_regardless_of_arrival_order(
    spark, store, tmp_path
):
    latest_update = RECENT_CANDLES[0] | {
        "revision": 9,
        "open_time": MONDAY_MS // 1000,
        "close": 9.0,
        "rsi": NAN,
    }
    stale_update = RECENT_CANDLES[0] | {"revision": 5, "close": 5.0}
    null_key_update = {"revision": 6, "timeframe": "1m"}
    quarantine_path = str(tmp_path / "rejected")
    report = store.merge_updates(
        make_df(
            spark,
            CANDLE_UPDATES_SCHEMA,
            [stale_update, latest_update, latest_update, null_key_update],
        ),
        quarantine_path,
    )
    store.merge_updates(
        make_df(spark, CANDLE_UPDATES_SCHEMA, [stale_update, null_key_update]),
        quarantine_path,
    )
    assert report == MergeReport(submitted=4, rejected=1)
    assert store.candles("revision").dropna(subset="revision").select(
        "close", "rsi"
    ).collect() == [(9.0, None)]
    assert values(spark.read.parquet(quarantine_path), "reason", "revision") == [
        "missing_symbol,missing_open_time"
    ]


def test_crash_between_partition_delete_and_replace_loses_no_data(
    spark, store, tmp_path
):
    with stopped_at_write("candles"):
        store.upsert(
            make_df(spark, CANDLES_SCHEMA, make_candles([9.0], timeframe="1m"))
        )
    replaced_files = [
        path
        for path in list_parquet_files(tmp_path)
        if "period=" in str(path) and "2023-09" not in str(path)
    ]
    assert replaced_files
    for path in replaced_files:
        path.unlink()
    reopened_store = CandleStore(spark, store.path)
    files_after_crash = list_parquet_files(tmp_path)
    assert values(reopened_store.candles(), "close") == [1, 2, 9, 4]
    assert list_parquet_files(tmp_path) == files_after_crash
    reopened_store.upsert(
        make_df(spark, CANDLES_SCHEMA, make_candles([7.0], timeframe="1m"))
    )
    assert values(reopened_store.candles(), "close") == [1, 2, 7, 4]


def test_retry_of_partially_written_first_upsert_keeps_all_initial_rows(
    spark, tmp_path
):
    seeded_store = CandleStore(
        spark,
        str(tmp_path / "candles"),
        initial=make_df(spark, CANDLES_SCHEMA, OLD_CANDLES + RECENT_CANDLES),
    )
    updates = make_candles([9.0], timeframe="1m")
    with stopped_at_write("candles"):
        seeded_store.upsert(make_df(spark, CANDLES_SCHEMA, updates))
    append_parquet_file(
        tmp_path / "candles" / "bar_minutes=1" / "period=2023-12-31",
        CANDLES_SCHEMA,
        updates,
    )
    assert values(seeded_store.candles(), "close") == [1, 2, 3, 4]
    seeded_store.upsert(make_df(spark, CANDLES_SCHEMA, updates))
    assert values(CandleStore(spark, seeded_store.path).candles(), "close") == [
        1,
        2,
        9,
        4,
    ]


def test_range_read_is_ordered_inclusive_and_prunes_partitions(store, tmp_path):
    def read_closes(*args):
        return [row.close for row in store.read_series(*args).collect()]

    assert read_closes("AAA", "1m") == [1, 2, 3, 4]
    assert read_closes("AAA", "1m", OLD_CANDLES[1]["open_time"], MONDAY_MS) == [2, 3]
    assert read_closes("aaa", "1m") == []
    for path in list_parquet_files(tmp_path):
        if "period=2023-09" in str(path):
            path.write_text("made unreadable for the test")
    assert read_closes("AAA", "1m", MONDAY_MS) == [3, 4]
    assert values(store.candles_since(MONDAY_MS + 1), "close") == [4]


@pytest.mark.parametrize("short_log_bytes", [tables.SHORT_LOG_BYTES, 0])
def test_idempotent_append_keeps_first_row_per_key(
    spark, tmp_path, monkeypatch, short_log_bytes
):
    monkeypatch.setattr(tables, "SHORT_LOG_BYTES", short_log_bytes)
    append_table = tables.IdempotentAppendTable(
        spark, str(tmp_path / "log"), CANDLES_SCHEMA, CANDLE_KEY
    )
    for rows in (
        OLD_CANDLES + RECENT_CANDLES[:1],
        make_candles([8.0, 9.0], timeframe="1m") * 2,
        OLD_CANDLES,
        [],
    ):
        append_table.append(make_df(spark, CANDLES_SCHEMA, rows))
    assert values(append_table.read(), "close") == [1, 2, 3, 9]


def test_uncommitted_files_from_killed_writer_are_ignored(spark, tmp_path):
    for table_name in ("log", "candles"):
        task_output_dir = tmp_path / table_name / "_temporary" / "0" / "task_1_m_0"
        append_parquet_file(
            task_output_dir
            / ("bar_minutes=1/period=2023-12-31" if table_name == "candles" else ""),
            CANDLES_SCHEMA,
            RECENT_CANDLES,
        )
    append_table = tables.IdempotentAppendTable(
        spark, str(tmp_path / "log"), CANDLES_SCHEMA, CANDLE_KEY
    )
    reopened_store = CandleStore(spark, str(tmp_path / "candles"))
    append_table.append(make_df(spark, CANDLES_SCHEMA, RECENT_CANDLES))
    reopened_store.upsert(make_df(spark, CANDLES_SCHEMA, RECENT_CANDLES))
    assert (
        values(append_table.read(), "close"),
        values(reopened_store.read(), "close"),
    ) == ([3, 4], [3, 4])


def test_normalize_candles_conforms_bars_to_candle_schema(spark):
    raw_bar = {
        "open_time": datetime(2024, 1, 1, tzinfo=UTC),
        "close": "1.5",
        "rsi": NAN,
        "note": "dropped",
    }
    bars = make_df(
        spark, schema(open_time=INSTANT, close=TEXT, rsi=DOUBLE, note=TEXT), [raw_bar]
    )
    assert normalize_candles(bars, "AAA", "1h").collect() == [
        ("AAA", "1h", MONDAY_MS, None, None, None, 1.5, None, None, None)
    ]
