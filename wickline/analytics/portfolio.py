"""Backtest the RSI strategy across all symbols as a single portfolio."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, greatest, lit, when

from wickline.analytics.quality import split_by_quality
from wickline.functions.numbers import all_present
from wickline.functions.timeframes import Timeframes
from wickline.operators.pieces import CANDLE_SEQUENCE, SequenceSpec
from wickline.operators.running import (
    running_max,
    latest,
    product,
    with_preceding_aggregates,
)
from wickline.schemas import CANDLE_KEY
from wickline.session import checkpointed
from wickline.settings import OVERBOUGHT_THRESHOLD, OVERSOLD_THRESHOLD

TIMELINE_AXIS = SequenceSpec(("timeframe",), "open_time")


def backtest(
    candles: DataFrame,
    timeframes: Timeframes,
    buy_threshold: float = OVERSOLD_THRESHOLD,
    sell_threshold: float = OVERBOUGHT_THRESHOLD,
) -> DataFrame:
    """Return each timeframe's `equity` curve for buying oversold and selling overbought, with a market benchmark.

    Capital is weighted equally across the symbols with a return at each timestamp, and stays in cash for those not
    held; there are no fees. A signal takes effect from the next candle, and invalid candles are skipped. `peak_share`
    is the equity divided by its running maximum, including the initial value of 1.
    """
    valid_candles, _ = split_by_quality(candles, timeframes)
    signal = when(col("rsi") < buy_threshold, True).when(
        col("rsi") > sell_threshold, False
    )
    with_rsi = valid_candles.filter(all_present("rsi")).select(
        *CANDLE_KEY, "close", "rsi"
    )
    positions = with_preceding_aggregates(
        with_rsi, CANDLE_SEQUENCE, previous=latest("close"), holding=latest(signal)
    ).dropna(subset="previous")
    ratio = col("close") / col("previous")
    period_growth = positions.groupBy("timeframe", "open_time").agg(
        count("*").alias("symbols"),
        count_if("holding").alias("held"),
        avg(when(col("holding"), ratio).otherwise(1.0)).alias("growth"),
        avg(ratio).alias("market_growth"),
    )
    growth_columns = {"equity": "growth", "market_equity": "market_growth"}
    prior_equity = with_preceding_aggregates(
        checkpointed(period_growth),
        TIMELINE_AXIS,
        **{name: product(growth) for name, growth in growth_columns.items()}
    )
    equity_curves = prior_equity.withColumns(
        {name: col(name) * col(growth) for name, growth in growth_columns.items()}
    )
    with_peak = with_preceding_aggregates(
        checkpointed(equity_curves), TIMELINE_AXIS, peak=running_max("equity")
    )
    return with_peak.withColumn(
        "peak_share", col("equity") / greatest(lit(1.0), "peak", "equity")
    ).drop("peak")
