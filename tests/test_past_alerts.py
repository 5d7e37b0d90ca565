"""Tests for alert outcomes when candles are much denser than their timeframe implies."""

import math
import random

import pyarrow as pa
import pytest

from tests.builders import MONDAY_MS, make_df, make_candles
from tests.comparison import assert_same_rows
from wickline.analytics.past_alerts import outcomes
from wickline.functions.timeframes import Timeframes
from wickline.schemas import CANDLE_KEY, CANDLES_SCHEMA
from wickline.settings import MINUTE_MS

HORIZON_MS = 20 * MINUTE_MS


def outcomes_for_all_candles(candles):
    return outcomes(
        candles.selectExpr(*CANDLE_KEY, "'RSI_UNDER_30' AS alert_type"),
        candles,
        Timeframes(),
    )


def brute_force_outcomes(candles: list[dict]):
    for entry in candles:
        horizon_candles = [
            candle
            for candle in candles
            if 0 < candle["open_time"] - entry["open_time"] <= HORIZON_MS
        ]
        returns = [
            math.log(candle["close"] / entry["close"]) for candle in horizon_candles
        ]
        yield {name: entry[name] for name in CANDLE_KEY} | {
            "entry_close": entry["close"],
            "followers": len(horizon_candles),
            "last_return": returns[-1] if returns else None,
            "best_return": max(returns, default=None),
            "worst_return": min(returns, default=None),
            "first_gain_time": next(
                (
                    row["open_time"]
                    for row in horizon_candles
                    if row["close"] > entry["close"]
                ),
                None,
            ),
        }


def test_dense_and_regular_series_match_brute_force(spark):
    rng = random.Random(1)
    burst_offsets = [
        centre + step for centre in (0, HORIZON_MS) for step in range(-100, 100)
    ]
    offsets = sorted(
        {*burst_offsets, *rng.sample(range(3 * HORIZON_MS), 600), 9 * HORIZON_MS}
    )
    closes = [500.0]
    for _ in offsets:
        closes.append(closes[-1] + rng.randint(-2, 2))
    dense_candles = make_candles(
        closes[1:], "AAA", "1m", open_time=[MONDAY_MS + offset for offset in offsets]
    )
    regular_candles = make_candles(closes[:50], "BBB", "1m")
    result = outcomes_for_all_candles(
        make_df(spark, CANDLES_SCHEMA, dense_candles + regular_candles)
    ).toArrow()
    assert_same_rows(
        result,
        pa.Table.from_pylist(
            [
                *brute_force_outcomes(dense_candles),
                *brute_force_outcomes(regular_candles),
            ]
        ),
    )


def test_scales_to_100k_alerts_within_one_horizon(spark):
    alert_count = 100_000
    columns = [
        "'AAA' AS symbol",
        "'1m' AS timeframe",
        f"{MONDAY_MS} + id AS open_time",
        "double(id + 1) AS close",
    ]
    result = outcomes_for_all_candles(spark.range(alert_count).selectExpr(*columns))
    totals = result.selectExpr(
        "sum(followers)",
        "count_if(first_gain_time = open_time + 1)",
        "max(best_return)",
    )
    assert totals.first() == (
        alert_count * (alert_count - 1) // 2,
        alert_count - 1,
        pytest.approx(math.log(alert_count)),
    )
