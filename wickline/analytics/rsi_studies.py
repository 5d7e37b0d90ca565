"""Sensitivity analysis of RSI to the lookback length, period and threshold."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from wickline.functions.momentum import is_oversold
from wickline.functions.numbers import log_return, positive, all_present
from wickline.indicators import rsi, rsi_trailing, with_rolling
from wickline.indicators.momentum import (
    rsi_after_warmup,
    with_wilder_averages,
    with_changes,
)
from wickline.operators.rolling import RollingOutputs, ChunkWindow, RollingCalculation
from wickline.operators.smoothing import make_smoothing_calculation
from wickline.schemas import CANDLE_KEY, SERIES_KEY
from wickline.settings import OVERSOLD_THRESHOLD, PRICE_CHANGES_PER_POLL

# Low-precision prices can put RSI exactly on a threshold, so it must be below by more than floating-point error.
THRESHOLD_MARGIN = 1e-9

# RSI differences smaller than this are treated as floating-point error and reported as 0.
MIN_RSI_DIFFERENCE = 1e-6


def rsi_lookback_drift(
    candles: DataFrame,
    num_changes: int = PRICE_CHANGES_PER_POLL,
    threshold: float = OVERSOLD_THRESHOLD,
) -> DataFrame:
    """Compare RSI over the last `num_changes` price changes with full-history RSI for each series.

    `short_only` and `full_only` count the candles that only one of the two variants flags as oversold.
    """
    truncation_check = RollingCalculation(
        num_changes + 1,
        lambda df, chunk: (df, {"has_forgotten": chunk.rows_before() > num_changes}),
    )
    prices_df = candles.filter(all_present("close")).select(*CANDLE_KEY, "close")
    rsi_df = with_rolling(
        prices_df,
        truncation_check,
        rsi_trailing(changes=num_changes, name="short"),
        rsi(name="full"),
    )
    abs_diff = F.abs(col("short") - col("full"))
    short_oversold, full_oversold = (
        is_oversold(name, threshold - THRESHOLD_MARGIN) for name in ("short", "full")
    )

    def zero_if_negligible(value: Column) -> Column:
        return when(value < MIN_RSI_DIFFERENCE, 0.0).otherwise(value)

    comparable_df = rsi_df.filter(col("has_forgotten") & abs_diff.isNotNull())
    return comparable_df.groupBy(*SERIES_KEY).agg(
        count("*").alias("compared"),
        zero_if_negligible(avg(abs_diff)).alias("mean_gap"),
        zero_if_negligible(F.max(abs_diff)).alias("max_gap"),
        count_if(short_oversold & ~full_oversold).alias("short_only"),
        count_if(full_oversold & ~short_oversold).alias("full_only"),
    )


def parameter_sweep(
    candles: DataFrame,
    periods: Sequence[int] = (7, 14, 21, 28),
    thresholds: Sequence[int] = (20, 25, 30, 35),
    horizon: int = 5,
) -> DataFrame:
    """Aggregate RSI signal counts and `horizon`-bar forward returns by timeframe, period and threshold.

    All periods share one partitioning, and only oversold candles are exploded across the thresholds.
    """

    def compute_lagged_rsi(df: DataFrame, chunk: ChunkWindow) -> RollingOutputs:
        df = with_changes(df, chunk, "close")
        for period in periods:
            df = with_wilder_averages(df, chunk, period).withColumn(
                f"_rsi{period}", rsi_after_warmup(period)
            )
        lagged_rsi_structs = [
            struct(
                lit(period).alias("period"),
                chunk.earlier(f"_rsi{period}", horizon).alias("rsi"),
            )
            for period in periods
        ]
        return df, {
            "readings": array(*lagged_rsi_structs),
            "entry_close": chunk.earlier("close", horizon),
        }

    prices_df = candles.filter(positive("close")).select(*CANDLE_KEY, "close")
    exits_df = with_rolling(
        prices_df,
        make_smoothing_calculation(
            compute_lagged_rsi, ("close",), max(periods), further_rows=horizon
        ),
    )
    signals_df = (
        exits_df.select(*SERIES_KEY, "close", "entry_close", inline("readings"))
        .filter(is_oversold("rsi", max(thresholds)))
        .withColumn("threshold", explode(lit(list(thresholds))))
        .filter(is_oversold("rsi", col("threshold") - THRESHOLD_MARGIN))
    )
    group_cols = ["timeframe", "period", "threshold"]
    symbol_stats_df = signals_df.groupBy(*group_cols, "symbol").agg(
        count("*").alias("signals"),
        count_if(col("close") > col("entry_close")).alias("wins"),
        F.sum(log_return("close", "entry_close")).alias("returns"),
    )
    return symbol_stats_df.groupBy(*group_cols).agg(
        F.sum("signals").alias("signals"),
        count("*").alias("symbols"),
        F.sum("wins").alias("wins"),
        (F.sum("returns") / F.sum("signals")).alias("mean_return"),
    )
