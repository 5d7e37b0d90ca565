"""Technical indicators over all stored candles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wickline import indicators
from wickline.analytics.market import annualised_volatility
from wickline.functions.numbers import all_present
from wickline.indicators import quantiles as price_levels
from wickline.indicators.incremental import RSI_STATE_SCHEMA, advance_rsi
from wickline.indicators.trend import RANGE_COLUMNS
from wickline.operators.frames import empty
from wickline.operators.quantiles import QUARTILES
from wickline.operators.rolling import RollingCalculation
from wickline.plans.snapshot import CUTOFF_MS, resolve_job_home
from wickline.schemas import CANDLE_KEY, OHLCV_COLUMNS
from wickline.settings import BAND_WINDOW, WILDER_PERIOD
from wickline.sources.tables import read_table, read_timeframes
from wickline.storage.editions import Editions, write_snapshot


def log_returns(spark: SparkSession, data_dir: str, column: str = "close") -> DataFrame:
    """Compute the log return of each candle."""
    return _apply_to_all_candles(spark, data_dir, indicators.log_returns(column))


def gain_loss(spark: SparkSession, data_dir: str, column: str = "close") -> DataFrame:
    """Split each price change into gain and loss."""
    return _apply_to_priced_candles(
        spark, data_dir, indicators.gains_and_losses(column)
    )


def wilder_average(
    spark: SparkSession,
    data_dir: str,
    column: str = "close",
    period: int = WILDER_PERIOD,
) -> DataFrame:
    """Compute gains, losses and their Wilder-smoothed averages."""
    return _apply_to_priced_candles(
        spark, data_dir, indicators.wilder_averages(column, period)
    )


def rsi(
    spark: SparkSession,
    data_dir: str,
    column: str = "close",
    period: int = WILDER_PERIOD,
) -> DataFrame:
    """Compute the RSI used for alerts over each series' full history, dropping undefined values."""
    return _apply_to_priced_candles(
        spark, data_dir, indicators.rsi(column, period)
    ).dropna(subset="rsi")


def rsi_trailing(
    spark: SparkSession,
    data_dir: str,
    column: str = "close",
    period: int = WILDER_PERIOD,
) -> DataFrame:
    """Compute the trailing-window RSI that a live poll would have shown for each candle, dropping undefined values."""
    return _apply_to_priced_candles(
        spark, data_dir, indicators.rsi_trailing(column, period)
    ).dropna(subset="rsi")


def rsi_zero_seeded(
    spark: SparkSession,
    data_dir: str,
    column: str = "close",
    period: int = WILDER_PERIOD,
) -> DataFrame:
    """Compute the research RSI, whose averages are seeded with zero, dropping undefined values."""
    return _apply_to_priced_candles(
        spark, data_dir, indicators.rsi_zero_seeded(column, period)
    ).dropna(subset="rsi")


def rsi_incremental(
    spark: SparkSession,
    data_dir: str,
    cutoff_ms: int = CUTOFF_MS,
    home: str | None = None,
) -> DataFrame:
    """Compute full-history RSI for candles not covered by the latest saved state, then save the updated state.

    If `home` has no state yet, it is bootstrapped from the candles before the cutoff.
    """
    state_store = Editions(spark, f"{resolve_job_home(spark, home, 'rsi')}/rsi_state")
    candles = read_table(spark, data_dir, "candles")
    is_before_cutoff = col("open_time") < cutoff_ms
    if (saved_state := state_store.latest()) is None:
        saved_state = state_store.add(
            advance_rsi(
                empty(spark, RSI_STATE_SCHEMA), candles.filter(is_before_cutoff)
            ).state
        )
        candles = candles.filter(~is_before_cutoff)
    result = advance_rsi(saved_state, candles)
    state_store.add(result.state)
    return result.values


def directional_index(
    spark: SparkSession, data_dir: str, period: int = WILDER_PERIOD
) -> DataFrame:
    """Compute the true range and directional indicators (+DI and -DI) for each candle."""
    return _apply_to_all_candles(spark, data_dir, indicators.directional_index(period))


def adx(spark: SparkSession, data_dir: str, period: int = WILDER_PERIOD) -> DataFrame:
    """Compute the average directional index for each candle."""
    return _apply_to_all_candles(spark, data_dir, indicators.adx(period)).select(
        *CANDLE_KEY, "adx"
    )


def bollinger_bands(
    spark: SparkSession, data_dir: str, column: str = "close", window: int = BAND_WINDOW
) -> DataFrame:
    """Compute the Bollinger bands for each candle."""
    return _apply_to_all_candles(
        spark, data_dir, indicators.bollinger_bands(column, window)
    )


def local_minimum(
    spark: SparkSession, data_dir: str, column: str = "close", window: int = BAND_WINDOW
) -> DataFrame:
    """Compute the rolling minimum price and flag the candles at that minimum."""
    return _apply_to_all_candles(
        spark, data_dir, indicators.local_minimum(column, window)
    )


def price_quantiles(
    spark: SparkSession,
    data_dir: str,
    column: str = "close",
    quantiles: Sequence[float] = QUARTILES,
) -> DataFrame:
    """Compute exact price quantiles for each series, by default the quartiles of the close."""
    levels = price_levels.price_quantiles(
        read_table(spark, data_dir, "candles"), column, quantiles
    )
    return levels.withColumnRenamed("observations", "closes")


def rolling_quantiles(
    spark: SparkSession,
    data_dir: str,
    column: str = "close",
    window: int = 500,
    quantiles: Sequence[float] = QUARTILES,
) -> DataFrame:
    """Compute quantiles over the trailing `window` prices, giving low and high zones without look-ahead bias."""
    prices = read_table(spark, data_dir, "candles").select(*CANDLE_KEY, column)
    levels = price_levels.rolling_quantiles(prices, column, window, quantiles)
    return levels.drop(column).withColumnRenamed("observations", "closes")


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annualised volatility from the last 20 log returns at each candle."""
    return annualised_volatility(
        read_table(spark, data_dir, "candles"), read_timeframes(spark, data_dir)
    )


def indicator_table(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    period: int = WILDER_PERIOD,
    window: int = BAND_WINDOW,
) -> DataFrame:
    """Write and return the wide research table of all indicators per candle, computed with a single shuffle."""
    with_indicators = indicators.with_rolling(
        read_table(spark, data_dir, "candles").select(*CANDLE_KEY, *RANGE_COLUMNS),
        indicators.log_returns(),
        indicators.bollinger_bands(window=window),
        indicators.local_minimum(window=window),
        indicators.rsi_zero_seeded(period=period),
        indicators.adx(period),
    )
    columns = [
        "close",
        "returns",
        "rsi",
        "plus_di",
        "minus_di",
        "adx",
        "bb_upper",
        "bb_lower",
        "is_minimum",
    ]
    return write_snapshot(
        with_indicators.select(*CANDLE_KEY, *columns),
        f"{resolve_job_home(spark, home, 'indicators')}/indicators",
    )


def _apply_to_all_candles(
    spark: SparkSession, data_dir: str, indicator: RollingCalculation
) -> DataFrame:
    return (
        read_table(spark, data_dir, "candles")
        .select(*CANDLE_KEY, *OHLCV_COLUMNS)
        .transform(indicator)
        .drop(*OHLCV_COLUMNS)
    )


def _apply_to_priced_candles(
    spark: SparkSession, data_dir: str, indicator: RollingCalculation
) -> DataFrame:
    priced_candles = read_table(spark, data_dir, "candles").filter(
        all_present(*indicator.needs)
    )
    return (
        priced_candles.select(*CANDLE_KEY, *indicator.needs)
        .transform(indicator)
        .drop(*indicator.needs)
    )
