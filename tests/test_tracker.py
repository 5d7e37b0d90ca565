"""Tests for tracker runs: cold start, idempotent reruns and recovery from a crash at each write."""

import json

import pytest

from tests.builders import (
    FALLING_CLOSES,
    MONDAY_MS,
    RISING_CLOSES,
    channels,
    list_parquet_files,
    make_df,
    make_poll,
    make_candles,
    values,
)
from tests.stopping import stopped_at_write
from wickline.functions.timeframes import Timeframes
from wickline.schemas import (
    CANDLES_SCHEMA,
    EXCHANGE_POLLS_SCHEMA,
    STOCK_FEED_SCHEMA,
    WATCHLIST_SCHEMA,
)
from wickline.settings import HOUR_MS
from wickline.tracker.alerts import OversoldRule
from wickline.tracker.refresh import find_stale_series
from wickline.tracker.run import Tracker, TrackerPaths

NOW_MS = MONDAY_MS + 30 * HOUR_MS
HOURLY_TIMEFRAMES = Timeframes({"1h": 60})
POLLS = [
    make_poll(1, "DIP/EUR", None),
    make_poll(2, "DIP/USD", FALLING_CLOSES),
    make_poll(3, "DIP/GBP", RISING_CLOSES),
    make_poll(4, "UP/USD", RISING_CLOSES),
    make_poll(5, "FLAT/USD", [5.0] * 30),
    make_poll(6, "NEW/USD", FALLING_CLOSES[:15]),
]
WATCHLIST_ROWS = [
    {"entry_no": entry_no, "instrument": pair, "asset_class": "crypto"}
    for entry_no, pair in enumerate([row["pair"] for row in POLLS] + ["TYPO"])
]


def make_tracker(spark, base_dir) -> Tracker:
    return Tracker(
        spark,
        TrackerPaths.under(str(base_dir)),
        channels(spark),
        OversoldRule(HOURLY_TIMEFRAMES),
    )


def run(spark, base_dir) -> list:
    polls = make_df(spark, EXCHANGE_POLLS_SCHEMA, POLLS)
    return (
        make_tracker(spark, base_dir)
        .run(make_df(spark, WATCHLIST_SCHEMA, WATCHLIST_ROWS), polls, NOW_MS)
        .collect()
    )


def read_tracker_tables(spark, base_dir) -> dict[str, list]:
    tracker = make_tracker(spark, base_dir)
    return {
        name: sorted(getattr(tracker, name).read().collect())
        for name in ("store", "ledger", "outbox", "skipped")
    }


@pytest.fixture(scope="module")
def first_pass(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("tracker")
    return base_dir, run(spark, base_dir), read_tracker_tables(spark, base_dir)


def test_run_stores_candles_and_alerts_on_second_latest_candle(first_pass):
    _, alerts, tables = first_pass
    assert [(alert.open_time, alert.message, alert.refreshed) for alert in alerts] == [
        (MONDAY_MS + 28 * HOUR_MS, "⚠️ RSI DIP 1h\n2024-01-01 22:00\nRSI = 0.00", True)
    ]
    assert [(candle.symbol, candle.rsi) for candle in tables["store"]] == [
        ("DIP", 0)
    ] * 15 + [("UP", 100)] * 15
    assert tables["ledger"] == [("DIP", "1h", MONDAY_MS + 28 * HOUR_MS, "RSI_UNDER_30")]


def test_skipped_series_are_reported_without_blocking_others(first_pass):
    _, alerts, tables = first_pass
    assert {row.pair: row.reason for row in tables["skipped"]} == {
        "DIP/EUR": "fetch_failed",
        "FLAT/USD": "no_rsi",
        "NEW/USD": "too_short",
        "TYPO": "no_data",
    }
    expected_messages = [
        alerts[0].message,
        "error al buscar informacion de DIP/EUR",
        "error al buscar informacion de TYPO",
    ]
    assert [row.channel for row in tables["outbox"]] == ["telegram", "discord"] * 3
    assert [
        json.loads(row.payload)["text"] for row in tables["outbox"][::2]
    ] == expected_messages


def test_rerun_is_idempotent_and_returns_no_alerts(spark, first_pass):
    base_dir, _, tables = first_pass
    files_before = list_parquet_files(base_dir)
    assert run(spark, base_dir) == []
    assert read_tracker_tables(spark, base_dir) == tables
    assert list_parquet_files(base_dir) == files_before


@pytest.mark.parametrize("table", ["skipped_series", "outbox", "candles", "ledger"])
def test_retry_after_crash_matches_uninterrupted_run(
    spark, first_pass, tmp_path, table
):
    _, expected_alerts, expected_tables = first_pass
    tracker = make_tracker(spark, tmp_path)
    tracker.store.create()
    tracker.ledger.create()
    with stopped_at_write(table):
        run(spark, tmp_path)
    assert run(spark, tmp_path) == expected_alerts
    assert read_tracker_tables(spark, tmp_path) == expected_tables


def test_stock_run_uses_latest_available_download_and_alerts_once_after_crash(
    spark, tmp_path
):
    def make_download(
        download_id: int, ticker: str, closes: list, fetched_ms: int
    ) -> list[dict]:
        header = {
            "download_id": download_id,
            "ticker": ticker,
            "timeframe": "1h",
            "fetched_ms": fetched_ms,
        }
        prices = [
            dict.fromkeys(["Open", "High", "Low", "Close"], close) | {"Volume": 1}
            for close in closes
        ]
        bar_times_us = (1_000 * (MONDAY_MS + i * HOUR_MS) for i in range(len(closes)))
        return [
            header | {"row_no": n, "bar_time": bar_time, "prices": prices[n]}
            for n, bar_time in enumerate(bar_times_us)
        ]

    rows = (
        make_download(1, "X/A", RISING_CLOSES, NOW_MS - 1)
        + make_download(2, "X/A", FALLING_CLOSES, NOW_MS)
        + make_download(3, "X/A", RISING_CLOSES, NOW_MS + 1)
    )
    feed = make_df(
        spark,
        STOCK_FEED_SCHEMA,
        rows + make_download(4, "NEW", FALLING_CLOSES[:15], NOW_MS),
    )
    watchlist_rows = [
        {"entry_no": n, "instrument": name, "asset_class": "stock"}
        for n, name in enumerate(["X/A", "NEW", "?"])
    ]
    watchlist = make_df(spark, WATCHLIST_SCHEMA, watchlist_rows)
    tracker = make_tracker(spark, tmp_path)
    tracker.ledger.create()
    with stopped_at_write("ledger"):
        tracker.run_stocks(watchlist, feed, NOW_MS)
    assert values(tracker.run_stocks(watchlist, feed, NOW_MS), "open_time") == [
        MONDAY_MS + 28 * HOUR_MS
    ]
    assert tracker.run_stocks(watchlist, feed, NOW_MS).isEmpty()
    tables = read_tracker_tables(spark, tmp_path)
    assert [len(tables[name]) for name in ("store", "ledger", "outbox")] == [15, 1, 2]
    assert {row.pair: row.reason for row in tables["skipped"]} == {
        "NEW": "too_short",
        "?": "no_data",
    }


def test_explicit_watchlist_symbols_separate_pairs_with_same_base_asset(
    spark, tmp_path
):
    watchlist = make_df(spark, WATCHLIST_SCHEMA, WATCHLIST_ROWS[:3])
    tracker = make_tracker(spark, tmp_path)
    tracker.refresh(
        watchlist.withColumn("symbol", watchlist["instrument"]),
        make_df(spark, EXCHANGE_POLLS_SCHEMA, POLLS),
        NOW_MS,
    )
    assert {candle.symbol for candle in tracker.store.candles().collect()} == {
        "DIP/USD",
        "DIP/GBP",
    }


def test_alert_is_due_only_when_second_latest_candle_is_closed_and_oversold(spark):
    rsi_by_symbol = {
        "DUE": [29.999, 50.0],
        "ALONE": [1.0],
        "AT_30": [30.0, 1.0],
        "BLANK": [1.0, None, 1.0],
    }
    rows = [
        row
        for symbol, rsi in rsi_by_symbol.items()
        for row in make_candles([1.0] * len(rsi), symbol, "1h", rsi=rsi)
    ]
    candles = make_df(
        spark,
        CANDLES_SCHEMA,
        rows + make_candles([1.0, 1.0], "UNKNOWN", "1H", rsi=[1.0, 1.0]),
    )
    assert [row.message for row in OversoldRule().due(candles, NOW_MS).collect()] == [
        "⚠️ RSI DUE 1h\nNone\nRSI = 30.00"
    ]
    assert OversoldRule().due(candles, MONDAY_MS + HOUR_MS).count() == 1
    assert OversoldRule().due(candles, MONDAY_MS + HOUR_MS - 1).isEmpty()


def test_series_becomes_stale_when_latest_candle_closes(spark):
    watchlist = make_df(spark, WATCHLIST_SCHEMA, WATCHLIST_ROWS[:1])
    candles = make_df(spark, CANDLES_SCHEMA, make_candles([1.0], "DIP", "1h"))
    assert (
        find_stale_series(
            watchlist, candles, HOURLY_TIMEFRAMES, MONDAY_MS + HOUR_MS
        ).count()
        == 1
    )
    assert find_stale_series(
        watchlist, candles, HOURLY_TIMEFRAMES, MONDAY_MS + HOUR_MS - 1
    ).isEmpty()
