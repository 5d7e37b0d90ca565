"""End-to-end tests for the CLI."""

import json

import pandas as pd
import pytest

from tests.builders import (
    FALLING_CLOSES,
    MONDAY_MS,
    RISING_CLOSES,
    make_df,
    make_hourly_bars,
    append_parquet_file,
    make_poll,
    make_candles,
)
from wickline.cli import main
from wickline.schemas import CANDLES_SCHEMA, EXCHANGE_POLLS_SCHEMA, HISTORY_PAGES_SCHEMA
from wickline.settings import DAY_MS
from wickline.sources.stocks import get_lookback_start_ms
from wickline.storage.candle_store import CandleStore


def run(*args) -> None:
    main([str(arg) for arg in args])


def test_jobs_command_lists_available_jobs(capsys):
    run("jobs")
    assert "rsi_alerts" in capsys.readouterr().out


@pytest.mark.usefixtures("spark")
def test_track_reads_json_polls(data_dir, tmp_path):
    (tmp_path / "polls.json").write_text(
        json.dumps(make_poll(1, "ZENTHA/DOLX", FALLING_CLOSES))
    )
    path_args = [
        "--config",
        data_dir,
        "--home",
        tmp_path / "home",
        "--ledger",
        tmp_path / "elsewhere",
    ]
    run(
        "track",
        *path_args,
        "--polls",
        tmp_path / "polls.json",
        "--format",
        "json",
        "--output",
        tmp_path / "raised",
    )
    assert pd.read_parquet(tmp_path / "raised")["symbol"].tolist() == ["ZENTHA"]
    assert pd.read_parquet(tmp_path / "elsewhere")["symbol"].tolist() == ["ZENTHA"]


@pytest.mark.usefixtures("spark")
def test_track_reads_only_new_poll_files_on_later_runs(data_dir, tmp_path):
    for i, timeframe in enumerate(["1h", "15m"]):
        append_parquet_file(
            tmp_path / "polls",
            EXCHANGE_POLLS_SCHEMA,
            [make_poll(i, "ZENTHA/DOLX", FALLING_CLOSES, timeframe=timeframe)],
        )
        run(
            "track",
            "--config",
            data_dir,
            "--home",
            tmp_path / "home",
            "--polls",
            tmp_path / "polls",
        )
        (tmp_path / "polls" / f"{i}.parquet").write_text("made unreadable for the test")
    assert sorted(pd.read_parquet(tmp_path / "home" / "ledger")["timeframe"]) == [
        "15m",
        "1h",
    ]


@pytest.mark.usefixtures("spark")
def test_scan_reads_pages_streamed_into_lake(tmp_path):
    page = {
        "page_id": 1,
        "pair": "A/B",
        "timeframe": "1h",
        "fetched_ms": 1,
        "bars": make_hourly_bars(FALLING_CLOSES),
    }
    append_parquet_file(tmp_path / "landing", HISTORY_PAGES_SCHEMA, [page])
    run(
        "stream", "lake", "--landing", tmp_path / "landing", "--home", tmp_path / "home"
    )
    run("scan", tmp_path / "home" / "lake", "--day", "2", "--output", tmp_path / "day")
    assert pd.read_parquet(tmp_path / "day")["close"].tolist() == FALLING_CLOSES[24:]


@pytest.mark.usefixtures("spark")
def test_job_accepts_only_supported_options(untidy_dir, tmp_path):
    run(
        "run",
        "closed_candles",
        "--data",
        untidy_dir,
        "--now-ms",
        MONDAY_MS,
        "--output",
        tmp_path / "closed",
    )
    assert pd.read_parquet(tmp_path / "closed")["open_time"].max() < MONDAY_MS
    with pytest.raises(SystemExit, match="does not take now_ms"):
        run("run", "rsi", "--data", untidy_dir, "--now-ms", MONDAY_MS)


def test_read_and_study_commands_do_not_modify_store(spark, tmp_path):
    rows = make_candles(
        FALLING_CLOSES, low=RISING_CLOSES, high=FALLING_CLOSES
    ) + make_candles(RISING_CLOSES, "OTHER")
    CandleStore(
        spark, str(tmp_path / "store"), make_df(spark, CANDLES_SCHEMA, rows[::-1])
    ).create()
    files_before = set((tmp_path / "store").rglob("*"))
    filter_args = ["--symbol", "AAA", "--start-ms", MONDAY_MS + 20 * DAY_MS]
    run(
        "read",
        tmp_path / "store",
        *filter_args,
        "--end-ms",
        MONDAY_MS + 25 * DAY_MS,
        "--output",
        tmp_path / "read",
    )
    assert pd.read_parquet(tmp_path / "read")["close"].tolist() == FALLING_CLOSES[20:26]
    study_args = ["--column", "low", "--period", 3, "--window", 5, "--quantiles", 0, 1]
    run(
        "study",
        tmp_path / "store",
        *filter_args,
        *study_args,
        "--output",
        tmp_path / "study",
    )
    study_pdf = pd.read_parquet(tmp_path / "study")
    assert (
        study_pdf["rsi"].dropna().tolist() == [100] * 7
        and study_pdf["bb_upper"].count() == 6
    )
    assert set(zip(study_pdf["q0"], study_pdf["q100"])) == {
        (RISING_CLOSES[20], RISING_CLOSES[29])
    }
    assert set((tmp_path / "store").rglob("*")) == files_before


@pytest.mark.usefixtures("spark")
def test_indicator_job_accepts_parameters(tmp_path):
    append_parquet_file(
        tmp_path / "candles.parquet",
        CANDLES_SCHEMA,
        make_candles(FALLING_CLOSES, open=RISING_CLOSES),
    )
    run(
        "run",
        "rsi",
        "--data",
        tmp_path,
        "--column",
        "open",
        "--period",
        5,
        "--output",
        tmp_path / "rsi",
    )
    assert pd.read_parquet(tmp_path / "rsi")["rsi"].tolist() == [100] * 25


def test_lookback_periods_use_calendar_arithmetic():
    march_31 = MONDAY_MS + 90 * DAY_MS
    assert get_lookback_start_ms(march_31, "1mo") == march_31 - 31 * DAY_MS
    assert get_lookback_start_ms(march_31, "2wk") == march_31 - 14 * DAY_MS
    with pytest.raises(ValueError, match="period"):
        get_lookback_start_ms(march_31, "1 month")
