"""Tests for sources and analytics on inputs small enough to verify by hand."""

import math
from datetime import UTC, datetime

import pytest

from tests.builders import (
    MONDAY_MS,
    make_df,
    make_hourly_bars,
    make_poll,
    make_candles,
    values,
)
from wickline.analytics.cross_rates import asset_values
from wickline.analytics.quality import find_gaps
from wickline.analytics.revisions import version_history
from wickline.analytics.signals import align_rsi_asof, oversold_episodes, round_trips
from wickline.functions.timeframes import Timeframes
from wickline.schemas import (
    CANDLE_UPDATES_SCHEMA,
    CANDLES_SCHEMA,
    DOUBLE,
    EXCHANGE_POLLS_SCHEMA,
    HISTORY_PAGES_SCHEMA,
    STOCK_FEED_SCHEMA,
    TEXT,
    schema,
)
from wickline.session import session_setting
from wickline.settings import DAY_MS, HOUR_MS, MINUTE_MS
from wickline.sources.exchange import explode_poll_bars
from wickline.sources.history import get_resume_points
from wickline.sources.stocks import build_adjusted_history


def day_start_ms(day_offset: int) -> int:
    return MONDAY_MS + day_offset * DAY_MS


def test_missing_close_drops_two_bars_and_other_corruption_drops_one(spark):
    # Inject two malformed bars: one truncated, one with a timestamp in nanoseconds.
    bars = make_hourly_bars([1.0, 2.0, None, 4.0, 8.0, 16.0, 32.0, 64.0])
    bars[4], bars[6][0] = bars[4][:5], MONDAY_MS * 1e6
    valid_df = explode_poll_bars(
        make_df(
            spark, EXCHANGE_POLLS_SCHEMA, [make_poll(1, "A/B", None, bars=bars)] * 2
        )
    )
    assert values(valid_df, "position") == [1, 5, 7]
    assert values(valid_df, "returns") == pytest.approx([math.log(2)] * 3)


def test_backfill_with_missing_page_is_not_finished(spark):
    fetches = [
        (0, make_hourly_bars([1.0] * 9)),
        (0, make_hourly_bars([1.0, 2.0])),
        (2, []),
    ]
    backfill = {
        "backfill_id": 1,
        "pair": "A/B",
        "timeframe": "1h",
        "since_ms": MONDAY_MS,
        "fetched_ms": 5,
    }
    pages = [
        backfill | {"page_id": n, "page_no": page_no, "bars": bars}
        for n, (page_no, bars) in enumerate(fetches)
    ]
    resume_point = get_resume_points(
        make_df(spark, HISTORY_PAGES_SCHEMA, pages)
    ).first()
    assert (
        resume_point.pages,
        resume_point.retries,
        resume_point.lost_pages,
        resume_point.finished,
    ) == (2, 1, 1, False)
    assert resume_point.next_since_ms == MONDAY_MS + HOUR_MS + 1


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_two_stock_splits_compound_in_adjusted_history(spark, adaptive):
    downloads = {1: {1: 120.0, 2: 180.0}, 2: {2: 90.0, 3: 60.0}, 3: {3: 20.0, 4: 25.0}}
    rows = [
        {
            "download_id": download_id,
            "row_no": day,
            "ticker": "ACME",
            "timeframe": "1d",
            "fetched_ms": day_start_ms(download_id),
        }
        | {"bar_time": datetime(2024, 1, day, tzinfo=UTC), "prices": {"Close": close}}
        for download_id, closes in downloads.items()
        for day, close in closes.items()
    ]
    with session_setting(spark, "spark.sql.adaptive.enabled", adaptive):
        assert values(
            build_adjusted_history(make_df(spark, STOCK_FEED_SCHEMA, rows)), "close"
        ) == pytest.approx([20, 30, 20, 25])


def test_off_grid_candle_does_not_fill_gap(spark):
    rows = [
        make_candles([1.0], timeframe="1m", start=MONDAY_MS + offset_ms)[0]
        for offset_ms in (0, 90_000, 702 * MINUTE_MS)
    ]
    assert find_gaps(make_df(spark, CANDLES_SCHEMA, rows), Timeframes()).collect() == [
        ("AAA", "1m", MONDAY_MS + MINUTE_MS, MONDAY_MS + 701 * MINUTE_MS, 701, 2)
    ]


def test_reverting_to_earlier_values_starts_new_version(spark):
    updates = [
        make_candles([close])[0] | {"revision": n}
        for n, close in enumerate([1.0, 1.0, None, math.nan, 1.0])
    ]
    versions = version_history(make_df(spark, CANDLE_UPDATES_SCHEMA, updates))
    assert sorted(
        versions.select(
            "version", "close", "from_revision", "to_revision", "updates"
        ).collect()
    ) == [
        (1, 1.0, 0, 2, 2),
        (2, None, 2, 4, 2),
        (3, 1.0, 4, None, 1),
    ]


def test_episodes_end_at_recovery_and_round_trips_exit_only_when_overbought(spark):
    rsi = [80.0, 20.0, None, 10.0, 30.0, 25.0, 71.0, 29.0]
    candles = make_df(
        spark,
        CANDLES_SCHEMA,
        make_candles([9.0, 4.0, 1.0, 3.0, 5.0, 2.0, 8.0, 7.0], rsi=rsi),
    )
    assert [
        episode[2:] for episode in sorted(oversold_episodes(candles).collect())
    ] == [
        (day_start_ms(1), day_start_ms(3), 2, 10.0, day_start_ms(3), day_start_ms(4)),
        (day_start_ms(5), day_start_ms(5), 1, 25.0, day_start_ms(5), day_start_ms(6)),
        (day_start_ms(7), day_start_ms(7), 1, 29.0, day_start_ms(7), None),
    ]
    assert [trip[2:] for trip in sorted(round_trips(candles).collect())] == [
        (day_start_ms(1), 4.0, day_start_ms(6), 8.0, pytest.approx(math.log(2)), 2.0),
        (day_start_ms(7), 7.0, None, None, None, 7.0),
    ]


def test_asof_join_applies_hourly_rsi_from_its_close_until_next_close(spark):
    rows = make_candles([1.0] * 8, timeframe="15m") + make_candles(
        [1.0, 1.0], timeframe="1h", rsi=[20.0, None]
    )
    assert values(
        align_rsi_asof(make_df(spark, CANDLES_SCHEMA, rows), Timeframes()), "rsi_1h"
    ) == [None] * 3 + [20] * 4 + [None]


def test_asset_values_use_shortest_path_over_direct_and_inverse_rates(spark):
    rates = {"A/USD": 2.0, "USD/B": 4.0, "C/B": 100.0, "C/A": 3.0, "X/Y": 1.0}
    pairs = make_df(
        spark,
        schema(pair=TEXT, rate=DOUBLE),
        ({"pair": pair, "rate": rate} for pair, rate in rates.items()),
    )
    assert sorted(asset_values(pairs, "USD").collect()) == [
        ("A", 1, "A/USD", 2.0),
        ("B", 1, "USD/B", 0.25),
        ("C", 2, "C/A", 6.0),
        ("USD", 0, None, 1.0),
        ("X", None, None, None),
        ("Y", None, None, None),
    ]
