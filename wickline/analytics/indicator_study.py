"""Compute all indicators in one table, with a configurable price column, window lengths and quantiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wickline import indicators
from wickline.indicators.quantiles import price_quantiles
from wickline.indicators.trend import RANGE_COLUMNS
from wickline.operators.joins import skew_join
from wickline.operators.quantiles import QUARTILES
from wickline.schemas import CANDLE_KEY, SERIES_KEY
from wickline.session import checkpointed
from wickline.settings import BAND_WINDOW, WILDER_PERIOD

INDICATORS = (
    "rsi",
    "research_rsi",
    "plus_di",
    "minus_di",
    "adx",
    "bb_upper",
    "bb_lower",
    "is_minimum",
)


def indicator_study(
    candles: DataFrame,
    column: str = "close",
    period: int = WILDER_PERIOD,
    window: int = BAND_WINDOW,
    quantiles: Sequence[float] = QUARTILES,
) -> DataFrame:
    """Return the `INDICATORS` for every candle, joined with the price quantiles of its series.

    RSI, Bollinger Bands, local minima and quantiles use `column`. The research RSI and ADX use their default columns.
    """
    prices = checkpointed(
        candles.select(*dict.fromkeys([*CANDLE_KEY, *RANGE_COLUMNS, column]))
    )
    with_indicators = indicators.with_rolling(
        prices,
        indicators.bollinger_bands(column, window),
        indicators.local_minimum(column, window),
        indicators.rsi(column, period),
        indicators.rsi_zero_seeded(period=period, name="research_rsi"),
        indicators.adx(period),
    )
    series_quantiles = price_quantiles(prices, column, quantiles).drop("observations")
    return skew_join(
        with_indicators.select(*CANDLE_KEY, *INDICATORS),
        series_quantiles,
        SERIES_KEY,
        ["open_time"],
        counted=prices,
    )
