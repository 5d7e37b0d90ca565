"""Test single-period returns and betas on synthetic candles."""

from collections import Counter

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.builders import MONDAY_MS, NAN, make_df, make_candles
from tests.shuffles import collect_shuffle_metrics
from wickline.analytics import market
from wickline.functions.timeframes import Timeframes
from wickline.indicators.returns import period_returns, with_prior_close
from wickline.schemas import CANDLES_SCHEMA
from wickline.session import session_setting
from wickline.settings import DAY_MS, MINUTE_MS


@pytest.fixture
def no_automatic_broadcast(spark):
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        yield


def make_oscillating_candles(symbol_ids: range, num_bars: int) -> list[dict]:
    return [
        row
        for n in symbol_ids
        for row in make_candles(
            [50.0 + (n + bar) ** 2 % 13 for bar in range(num_bars)], f"S{n}"
        )
    ]


def test_betas_shuffle_candles_once_to_compute_returns(
    spark, monkeypatch, no_automatic_broadcast
):
    captured_dfs = []
    original_checkpointed = market.checkpointed
    monkeypatch.setattr(
        market,
        "checkpointed",
        lambda df: captured_dfs.append(df) or original_checkpointed(df),
    )
    market.compute_betas(
        make_df(
            spark, CANDLES_SCHEMA, make_candles([1.0, 2.0] * 1_500, timeframe="1m")
        ),
        Timeframes(),
    )
    assert (
        3_000
        <= sum(shuffle.rows for shuffle in collect_shuffle_metrics(captured_dfs[0]))
        < 3_010
    )
    assert captured_dfs[0].count() == 2_999


def test_period_returns_spread_long_series_across_partitions(spark):
    candles = make_df(
        spark, CANDLES_SCHEMA, make_candles([1.0] * 40_000, timeframe="1m")
    )
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        returns = period_returns(candles, MINUTE_MS, market.BARS_PER_BUCKET)
        partition_counts = returns.groupBy(spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_counts) < 20_000


@pytest.mark.parametrize("stretch_bars", [1, 3, 1_000])
@pytest.mark.parametrize("fixed_ms", [None, DAY_MS])
def test_bucketed_prior_closes_match_equi_join(spark, stretch_bars, fixed_ms):
    closes = [
        1.0,
        2.0,
        3.0,
        None,
        5.0,
        0.0,
        7.0,
        NAN,
        9.0,
        -1.0,
        11.0,
        12.0,
        13.0,
        14.0,
    ]
    rows = [
        *make_candles(closes)[:12],
        make_candles(closes)[13],
        *make_candles(closes[:2]),
        *make_candles([20.0, 21.0]),
    ]
    rows += [
        *make_candles(closes, start=MONDAY_MS + 7),
        *make_candles(closes, start=-5 * DAY_MS - 1),
    ]
    rows += [
        *make_candles(closes, symbol=None),
        *make_candles(closes, timeframe=None),
        *make_candles(closes, timeframe="2h"),
    ]
    rows += [
        row | {null_column: None}
        for row in make_candles(closes)
        for null_column in ("open_time", "timeframe")
    ]
    candles = make_df(spark, CANDLES_SCHEMA, rows)
    duration = fixed_ms or Timeframes().duration_ms()
    joined_rows, bucketed_rows = (
        with_prior_close(candles, duration, bucket_size).collect()
        for bucket_size in (None, stretch_bars)
    )
    assert Counter(map(repr, bucketed_rows)) == Counter(map(repr, joined_rows))


def test_betas_avoid_shuffling_returns_for_hot_timestamps(
    spark, no_automatic_broadcast
):
    betas = market.compute_betas(
        make_df(spark, CANDLES_SCHEMA, make_oscillating_candles(range(20), 100)),
        Timeframes(),
    )
    assert sum(shuffle.rows for shuffle in collect_shuffle_metrics(betas)) < 200


def test_no_betas_for_empty_input_or_single_series(spark):
    for rows in ([], make_oscillating_candles(range(1), 30)):
        assert (
            market.compute_betas(
                make_df(spark, CANDLES_SCHEMA, rows), Timeframes()
            ).collect()
            == []
        )
