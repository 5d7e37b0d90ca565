"""Boundary-value tests for column expressions."""

import json
from datetime import date

import pytest
from pyspark.sql.functions import format_string, lit

from tests.builders import MONDAY_MS, NAN
from wickline.functions import instruments, lake_paths, messages, numbers, times
from wickline.functions.momentum import is_oversold
from wickline.functions.timeframes import Timeframes
from wickline.settings import DAY_MS, HOUR_MS, MINUTE_MS


@pytest.fixture
def evaluate(spark):
    def evaluate_on_literals(column_fn, inputs, data_type):
        return list(
            spark.range(1)
            .select(*(column_fn(lit(value).cast(data_type)) for value in inputs))
            .first()
        )

    return evaluate_on_literals


def test_null_and_nan_are_neither_positive_nor_oversold(evaluate):
    inputs = [None, NAN, 0.0, 29.999, 30.0]
    assert evaluate(numbers.positive, inputs, "double") == [
        False,
        False,
        False,
        True,
        True,
    ]
    assert evaluate(is_oversold, inputs, "double") == [False, False, True, True, False]


def test_rounds_half_to_even(evaluate):
    rounded = evaluate(
        lambda x: numbers.round_half_even(x, 4),
        [0.00015, 0.00025, 0.000251, -1.00005, None],
        "double",
    )
    assert rounded == [0.0002, 0.0002, 0.0003, -1.0, None]


def test_two_decimals_matches_python_formatting(evaluate):
    inputs = [29.125, 29.375, 2.675, 29.999, 0.005, 0.0, -1234.5]
    assert evaluate(messages.two_decimals, inputs, "double") == [
        f"{value:.2f}" for value in inputs
    ]


def test_to_epoch_ms_distinguishes_seconds_from_milliseconds_at_threshold(evaluate):
    assert evaluate(times.to_epoch_ms, [99_999_999_999, 10**11, None], "long") == [
        99_999_999_999_000,
        10**11,
        None,
    ]


def test_local_time_repeats_an_hour_when_dst_ends(evaluate):
    assert (
        evaluate(times.local_time_text, [1_667_111_400_000, 1_667_115_000_000], "long")
        == ["2022-10-30 01:30"] * 2
    )


def test_dates_use_utc_and_display_times_use_local_time_zone(evaluate):
    assert evaluate(times.local_time_text, [MONDAY_MS], "long") == ["2023-12-31 18:00"]
    assert evaluate(times.utc_date, [MONDAY_MS, -1], "long") == [
        date(2024, 1, 1),
        date(1969, 12, 31),
    ]


def test_parses_only_valid_dates_in_supported_formats(evaluate):
    # The second timestamp does not exist in the session time zone (DST gap).
    parsed = evaluate(
        times.text_to_epoch_ms, ["2024-01-01", "2023-03-12 02:30:00"], "string"
    )
    assert parsed == [MONDAY_MS, 1_678_588_200_000]
    invalid_inputs = [
        "2023-02-30",
        "2024-1-1",
        "2024-01-01T00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01\n",
        "NaT",
        "",
    ]
    assert evaluate(times.text_to_epoch_ms, invalid_inputs, "string") == [None] * len(
        invalid_inputs
    )


def test_flags_timestamps_outside_stock_hours(evaluate):
    local_monday_ms = MONDAY_MS + 6 * HOUR_MS
    timestamps = [
        local_monday_ms + minute * MINUTE_MS
        for minute in (119, 120, 1079, 1080, 5 * 1440 + 720)
    ]
    off_hours_flags = evaluate(
        lambda ms: times.stock_hours_parts(ms)["off_hours"], timestamps, "long"
    )
    assert off_hours_flags == [True, False, False, True, True]


def test_weekly_bars_open_on_monday(evaluate):
    open_times = evaluate(
        lambda ms: times.bar_open_time(ms, 7 * DAY_MS),
        [MONDAY_MS, MONDAY_MS - 1, 0],
        "long",
    )
    assert open_times == [MONDAY_MS, MONDAY_MS - 7 * DAY_MS, -3 * DAY_MS]


def test_timeframe_labels_are_case_sensitive(evaluate):
    assert evaluate(Timeframes().duration_ms, ["1h", "1H", None], "string") == [
        HOUR_MS,
        None,
        None,
    ]


def test_splits_pairs_on_first_slash(evaluate):
    pairs = ["A/B", "A/B/C", "A", "A/"]
    assert evaluate(instruments.base_asset, pairs, "string") == ["A"] * 4
    assert evaluate(instruments.quote_asset, pairs, "string") == ["B", "B/C", None, ""]


def test_partition_value_encoding_round_trips(evaluate):
    symbols = ["A/B", "AÑO Ω", "a~b%c+d", "X=Y", "*"]

    def round_trip(symbol):
        path = format_string(
            "/x/instrument=%s/1h/2024/1/2/f.parquet",
            lake_paths.encode_partition_value(symbol),
        )
        return lake_paths.path_segment(path, "symbol")

    assert evaluate(round_trip, symbols, "string") == symbols


def test_json_payloads_preserve_message_text(evaluate):
    text = '⚠️ "á"\n\\'
    payloads = evaluate(
        lambda channel_type: messages.payload(channel_type, lit("to"), lit(text)),
        ["telegram", "discord"],
        "string",
    )
    assert json.loads(payloads[0]) == {
        "chat_id": "to",
        "text": text,
        "parse_mode": "HTML",
    }
    assert json.loads(payloads[1]) == {"username": "to", "content": text}
