"""What jobs do besides returning rows: their order, side tables and reports, and a second run in the same home."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
import pytest

from tests.builders import (
    FALLING_CLOSES,
    MONDAY_MS,
    list_parquet_files,
    make_hourly_bars,
    append_parquet_file,
    make_poll,
    make_candles,
    values,
)
from tests.comparison import assert_same_rows, run_sql
from wickline.plans import feeds, lake, learning, store, technical, tracking
from wickline.schemas import CANDLES_SCHEMA, EXCHANGE_POLLS_SCHEMA, HISTORY_PAGES_SCHEMA
from wickline.settings import DAY_MS
from wickline.storage.editions import Editions


def test_range_reads_and_the_chronological_sort_come_in_order(spark, data_dir):
    read = [
        (row.timeframe, row.open_time)
        for row in store.candle_range_read(spark, data_dir).collect()
    ]
    merged = [
        (row.open_time, row.symbol, row.timeframe)
        for row in store.chronological_sort(spark, data_dir).collect()
    ]
    assert read == sorted(read) and merged == sorted(merged)


def test_a_range_read_sorts_rows_that_are_stored_backwards(spark, tmp_path):
    append_parquet_file(
        tmp_path / "candles.parquet", CANDLES_SCHEMA, make_candles(FALLING_CLOSES)[::-1]
    )
    read = store.candle_range_read(spark, str(tmp_path), "AAA", [("1d", None, None)])
    assert [row.close for row in read.collect()] == FALLING_CLOSES


def test_clean_and_quarantined_candles_add_up_to_the_input_after_a_stop(
    spark, untidy_dir, tmp_path
):
    append_parquet_file(
        tmp_path / "clean_candles" / "run=1", CANDLES_SCHEMA, make_candles([1.0])
    )
    append_parquet_file(
        tmp_path / "quarantined_candles" / "_drafts" / "stopped",
        CANDLES_SCHEMA,
        make_candles([2.0]),
    )
    store.bar_quality_audit(spark, untidy_dir, str(tmp_path))
    clean, failing = (
        Editions(spark, f"{tmp_path}/{kind}_candles").latest()
        for kind in ("clean", "quarantined")
    )
    assert_same_rows(
        clean.union(failing.drop("reasons")).toArrow(),
        run_sql(untidy_dir, "FROM candles"),
    )


def test_compaction_quarantines_undated_rows_and_can_be_repeated(
    spark, untidy_dir, tmp_path
):
    first, second = (
        lake.lake_compaction(spark, untidy_dir, str(tmp_path)).toArrow()
        for _ in range(2)
    )
    assert_same_rows(second, first)
    undated = lake.unified_datetime(spark, untidy_dir).where(
        "datetime IS NULL AND file_path LIKE '%.parquet'"
    )
    assert len(pd.read_parquet(tmp_path / "undated_rows")) == undated.count() > 0


def test_missed_alerts_are_recorded_once(spark, untidy_dir, tmp_path):
    first, second = (
        tracking.missed_alerts(spark, untidy_dir, home=str(tmp_path)).count()
        for _ in range(2)
    )
    earlier = run_sql(untidy_dir, "SELECT DISTINCT * FROM alerts").num_rows
    assert (
        first > 0 == second
        and len(pd.read_parquet(tmp_path / "ledger")) == earlier + first
    )


def test_a_second_backfill_leaves_the_same_candles_and_files(
    spark, untidy_dir, tmp_path
):
    first = store.backfill_into_store(spark, untidy_dir, str(tmp_path)).toArrow()
    files = list_parquet_files(tmp_path)
    second = store.backfill_into_store(spark, untidy_dir, str(tmp_path)).toArrow()
    assert_same_rows(second.drop_columns("action"), first.drop_columns("action"))
    assert (
        "inserted" not in second["action"].to_pylist()
        and list_parquet_files(tmp_path) == files
    )


def test_the_backfill_reports_its_undated_bars(spark, tmp_path, caplog):
    page = {"page_id": 1, "pair": "A/B", "timeframe": "1h", "since_ms": 0}
    for bars, undated in (
        ([None, [None, 1.0]], 2),
        ([*make_hourly_bars(FALLING_CLOSES), None], 3),
    ):
        append_parquet_file(
            tmp_path / "history_pages.parquet",
            HISTORY_PAGES_SCHEMA,
            [page | {"bars": bars}],
        )
        with caplog.at_level("INFO", "wickline"):
            feeds.history_backfill(spark, str(tmp_path))
        assert (
            caplog.messages[-1]
            == f"Dropped {undated} backfilled bars for lack of a time"
        )


def test_incremental_rsi_goes_on_from_its_last_state_without_the_history(
    spark, tmp_path
):
    rows = make_candles([1.0 + step % 7 for step in range(60)])
    found = []
    for name, part in (("old", rows[:40]), ("new", rows[40:]), ("all", rows)):
        append_parquet_file(tmp_path / name / "candles.parquet", CANDLES_SCHEMA, part)
        rated = technical.rsi_incremental(
            spark, f"{tmp_path}/{name}", MONDAY_MS + 9 * DAY_MS, str(tmp_path)
        )
        found += values(rated, "rsi")
    assert found == pytest.approx(
        values(technical.rsi(spark, f"{tmp_path}/all"), "rsi")
    )


def test_feed_coverage_adds_a_day_to_those_it_has(spark, tmp_path):
    for run, day in enumerate([0, 1, 1]):
        polled = make_poll(
            day, "A/B", FALLING_CLOSES, fetched_ms=MONDAY_MS + day * DAY_MS
        )
        append_parquet_file(
            tmp_path / f"input{run}" / "exchange_polls.parquet",
            EXCHANGE_POLLS_SCHEMA,
            [polled],
        )
        covered = feeds.approx_feed_coverage(
            spark, f"{tmp_path}/input{run}", str(tmp_path)
        ).drop("timeframe")
    assert sorted(covered.collect()) == [
        ("2024-01-01", 30, 30),
        ("2024-01-02", 30, 30),
        ("all", 60, 30),
    ]


def test_reports_and_models_can_be_made_again_in_the_same_home(
    spark, untidy_dir, tmp_path
):
    models = [
        job
        for job in vars(learning).values()
        if inspect.isfunction(job) and job.__module__ == learning.__name__
    ]
    reports = [
        feeds.stock_history_merge,
        store.candle_version_history,
        technical.indicator_table,
    ]

    def twice(job) -> set[int]:
        return {
            job(spark, untidy_dir, home=str(tmp_path / job.__name__)).count()
            for _ in range(2)
        }

    with ThreadPoolExecutor(4) as pool:
        counts = pool.map(
            twice,
            [
                job
                for job in models + reports
                if "home" in inspect.signature(job).parameters
            ],
        )
        assert {len(both) for both in counts} == {1}
    assert (
        len(list(tmp_path.glob("*/*/run=1")))
        == len(list(tmp_path.glob("*/*/run=2")))
        > 10
    )
