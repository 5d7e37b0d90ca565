"""Test indicators against worked examples and sequential reference implementations."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import (
    FALLING_CLOSES,
    NAN,
    RISING_CLOSES,
    make_df,
    make_candles,
    values,
)
from wickline import indicators
from wickline.indicators.incremental import RSI_STATE_SCHEMA, advance_rsi
from wickline.indicators.quantiles import price_quantiles, rolling_quantiles
from wickline.operators.frames import empty
from wickline.operators.smoothing import effective_lookback_rows
from wickline.schemas import CANDLES_SCHEMA
from wickline.session import checkpointed

EXAMPLE_CANDLES = make_candles(
    [10.0, 12, 11, 14, 13, 9, 9, 10],
    high=[11.0, 13, 13, 15, 14, 13, 10, 12],
    low=[9.0, 10, 10, 11, 12, 8, 8, 9],
)


def wilder_smooth(inputs, period):
    return pd.Series(inputs).ewm(alpha=1 / period, adjust=False).mean().to_numpy()


def reference_rsi(closes, period=14):
    changes = np.diff(closes)
    gains = wilder_smooth(changes.clip(min=0), period)
    losses = wilder_smooth(-changes.clip(max=0), period)
    with np.errstate(invalid="ignore"):
        return (100 * gains / (gains + losses))[period - 1 :]


def reference_adx(high, low, period=14):
    def smooth_with_sma_seed(inputs):
        return wilder_smooth([inputs[:period].mean(), *inputs[period:]], period)

    up, down = np.diff(high), -np.diff(low)
    plus_dm = smooth_with_sma_seed(up * (up > down.clip(min=0)))
    minus_dm = smooth_with_sma_seed(down * (down > up.clip(min=0)))
    return smooth_with_sma_seed(100 * abs(plus_dm - minus_dm) / (plus_dm + minus_dm))


@pytest.mark.parametrize(
    ("indicator", "column", "after_warm_up"),
    [
        (
            indicators.log_returns(),
            "returns",
            [0.182322, -0.087011, 0.241162, -0.074108, -0.367725, 0, 0.105361],
        ),
        (
            indicators.rsi(period=3),
            "rsi",
            [89.473684, 72.340426, 33.663366, 33.663366, 49.000951],
        ),
        (
            indicators.rsi_trailing(period=3),
            "rsi",
            [89.473684, 72.340426, 33.663366, 33.663366, 49.000951],
        ),
        (
            indicators.rsi_zero_seeded(period=3),
            "rsi",
            [57.142857, 85.365854, 64.220183, 25.830258, 25.830258, 44.494304],
        ),
        (
            indicators.adx(3),
            "plus_di",
            [40, 30.769231, 16.494845, 12.903226, 30.581867],
        ),
        (indicators.adx(3), "minus_di", [0, 0, 37.113402, 29.032258, 19.485792]),
        (indicators.adx(3), "adx", [79.487179, 65.811966, 51.262031]),
        (
            indicators.bollinger_bands(window=3),
            "bb_lower",
            [9.367007, 9.838895, 10.172228, 7.679506, 6.562097, 8.390524],
        ),
        (
            indicators.local_minimum(window=3),
            "is_minimum",
            [False] * 5 + [True, True, False],
        ),
    ],
)
def test_indicator_matches_worked_example(spark, indicator, column, after_warm_up):
    expected = [None] * (len(EXAMPLE_CANDLES) - len(after_warm_up)) + after_warm_up
    assert values(
        make_df(spark, CANDLES_SCHEMA, EXAMPLE_CANDLES).transform(indicator), column
    ) == pytest.approx(expected, abs=1e-6)


def test_quartiles_for_worked_example_and_missing_prices(spark):
    quantiles_df = price_quantiles(
        make_df(
            spark, CANDLES_SCHEMA, EXAMPLE_CANDLES + make_candles([None, NAN], "BBB")
        )
    )
    assert sorted(quantiles_df.collect()) == [
        ("AAA", "1d", 8, 9.75, 10.5, 12.25),
        ("BBB", "1d", 0, None, None, None),
    ]


def test_rsi_of_rising_falling_flat_and_short_series(spark):
    rows = (
        make_candles(RISING_CLOSES[:15], "UP")
        + make_candles(FALLING_CLOSES[:15], "DOWN")
        + make_candles([5.0] * 30)
        + make_candles(RISING_CLOSES[:14], "SHORT")
    )
    rsi_df = (
        make_df(spark, CANDLES_SCHEMA, rows)
        .transform(indicators.rsi())
        .dropna(subset="rsi")
    )
    assert sorted(rsi_df.select("symbol", "rsi").collect()) == [
        ("DOWN", 0.0),
        ("UP", 100.0),
    ]


def test_missing_close_is_skipped_by_rsi_but_nulls_rolling_window(spark):
    candles = make_df(spark, CANDLES_SCHEMA, make_candles([1.0, 2.0, NAN, 3.0, 4.0]))
    indicators_df = indicators.with_rolling(
        candles, indicators.rsi(period=2), indicators.local_minimum(window=2)
    )
    assert values(indicators_df, "rsi") == [None, None, None, 100, 100]
    assert values(indicators_df, "rolling_low") == [None, 1, None, None, 3]


def test_bollinger_bands_equal_price_for_flat_series(spark):
    bands_df = make_df(spark, CANDLES_SCHEMA, make_candles([0.1] * 20)).transform(
        indicators.bollinger_bands()
    )
    assert bands_df.select("bb_lower", "bb_upper").dropna().collect() == [(0.1, 0.1)]


def test_series_much_longer_than_lookback_matches_reference(spark):
    rng = np.random.default_rng(3)
    close = 1e5 * np.exp(
        rng.normal(0, 0.001, 10 * effective_lookback_rows(14)).cumsum()
    )
    high = close + rng.random(len(close))
    low = close - rng.random(len(close))
    # RSI must stay constant while prices are flat, however small the averages get, even across a chunk boundary.
    close[36_000:42_000] = close[36_000]
    candles = make_df(
        spark, CANDLES_SCHEMA, make_candles(close, timeframe="1m", high=high, low=low)
    )
    rsi_pdf = candles.transform(indicators.rsi()).toPandas().sort_values("open_time")
    adx_pdf = candles.transform(indicators.adx()).toPandas().sort_values("open_time")
    np.testing.assert_allclose(rsi_pdf["rsi"][14:], reference_rsi(close), rtol=1e-10)
    np.testing.assert_allclose(
        adx_pdf["adx"][27:], reference_adx(high, low), rtol=1e-10
    )


def make_prices_with_halts() -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Return synthetic prices with two trading halts, and a mask excluding all but the first 1,000 rows of each halt.

    One halt crosses a chunk boundary and the other is longer than a chunk.
    """
    rng = np.random.default_rng(12)
    close = 100 * np.exp(rng.normal(0, 0.001, 190_000).cumsum())
    high = close + rng.random(len(close))
    low = close - rng.random(len(close))
    active_mask = close > 0
    for start, end in ((25_000, 45_000), (60_000, 160_000)):
        high[start:end] = low[start:end] = close[start:end] = close[start]
        active_mask[start + 1_000 : end] = False
    return {"closes": close, "high": high, "low": low}, active_mask


def test_halt_of_any_length_preserves_rsi_and_directional_indicators(spark):
    prices, active_mask = make_prices_with_halts()
    candles = make_df(spark, CANDLES_SCHEMA, make_candles(timeframe="1m", **prices))
    last_active_idx = active_mask.cumsum() - 1
    rsi_result = indicators.with_rolling(
        candles, indicators.rsi(), indicators.rsi_zero_seeded(name="zero_seeded")
    )
    rsi_result, adx_result = (
        df.toPandas().sort_values("open_time")
        for df in (rsi_result, candles.transform(indicators.adx()))
    )
    expected_rsi = reference_rsi(prices["closes"][active_mask])[
        last_active_idx[14:] - 14
    ]
    expected_adx = reference_adx(
        prices["high"][active_mask], prices["low"][active_mask]
    )[last_active_idx[27:] - 27]
    np.testing.assert_allclose(rsi_result["rsi"][14:], expected_rsi, atol=1e-9)
    np.testing.assert_allclose(
        rsi_result["zero_seeded"][1_014:], expected_rsi[1_000:], atol=1e-9
    )
    np.testing.assert_allclose(adx_result["adx"][27:], expected_adx, atol=1e-9)
    halted_di = adx_result[["plus_di", "minus_di"]][60_000:160_000]
    assert (halted_di.min() > 1).all() and (
        halted_di.max() - halted_di.min() < 1e-9
    ).all()


def test_rsi_state_survives_halt_spanning_multiple_runs(spark):
    closes = np.append(np.random.default_rng(13).uniform(1, 2, 100), np.ones(24_000))
    rows = make_candles(closes, timeframe="1m")
    state = empty(spark, RSI_STATE_SCHEMA)
    actual = []
    for start in range(0, len(rows), 6_100):
        rsi_df, state = advance_rsi(
            checkpointed(state),
            make_df(spark, CANDLES_SCHEMA, rows[start : start + 6_100]),
        )
        actual += values(rsi_df, "rsi")
    np.testing.assert_allclose(
        actual, np.pad(reference_rsi(closes[:101]), (0, 23_999), "edge")
    )


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(0, 50).map(float), min_size=4, max_size=30),
        min_size=10,
        max_size=10,
    )
)
def test_rsi_is_computed_independently_per_series(spark, histories):
    rows = [
        row
        for i, closes in enumerate(histories)
        for row in make_candles(closes, str(i))
    ]
    rsi_pdf = (
        make_df(spark, CANDLES_SCHEMA, rows[::-1])
        .transform(indicators.rsi(period=3))
        .toPandas()
        .sort_values("open_time")
    )
    for symbol, group in rsi_pdf.groupby("symbol"):
        np.testing.assert_allclose(
            group["rsi"][3:].astype(float),
            reference_rsi(histories[int(symbol)], 3),
            atol=1e-9,
        )


def test_rsi_resumes_from_state_and_skips_processed_candles(spark):
    closes = np.random.default_rng(4).uniform(1, 2, 40)
    rows = make_candles(closes)
    state = empty(spark, RSI_STATE_SCHEMA)
    actual = []
    for batch in (
        rows[:1] + make_candles([1.0, 2.0], "IDLE"),
        rows[1:9],
        rows[5:20],
        rows[20:],
    ):
        rsi_df, state = advance_rsi(state, make_df(spark, CANDLES_SCHEMA, batch))
        actual += values(rsi_df, "rsi")
    np.testing.assert_allclose(actual, reference_rsi(closes))
    assert values(state, "candles", order="symbol") == [40, 2]


def test_rolling_quantiles_span_arrow_batches(spark):
    closes = pd.Series(np.random.default_rng(5).integers(0, 99, 25_000).astype(float))
    actual = (
        rolling_quantiles(
            make_df(spark, CANDLES_SCHEMA, make_candles(closes, timeframe="1m"))
        )
        .toPandas()
        .sort_values("open_time")
    )
    np.testing.assert_allclose(
        actual["q25"], closes.rolling(500, min_periods=1).quantile(0.25)
    )


def test_rejects_invalid_parameters(spark):
    with pytest.raises(ValueError, match="at least 2"):
        indicators.rsi(period=1)
    with pytest.raises(ValueError, match="distinct labels"):
        price_quantiles(
            make_df(spark, CANDLES_SCHEMA, EXAMPLE_CANDLES), quantiles=(0.995, 0.999)
        )
