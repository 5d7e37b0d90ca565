"""RSI-based buy and sell signals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    max_by,
    min_by,
    struct,
    when,
)

from wickline.functions.instruments import base_asset
from wickline.functions.momentum import is_oversold
from wickline.functions.numbers import nan_to_null, log_return, positive, all_present
from wickline.functions.timeframes import Timeframes
from wickline.indicators import bollinger_bands, local_minimum, rsi, with_rolling
from wickline.operators.joins import skew_join
from wickline.operators.pieces import SequenceSpec
from wickline.operators.ranking import with_row_number
from wickline.operators.running import latest, sessionize, with_preceding_aggregates
from wickline.schemas import CANDLE_KEY, SERIES_KEY
from wickline.settings import BAND_WINDOW, OVERBOUGHT_THRESHOLD, OVERSOLD_THRESHOLD
from wickline.tracker.alerts import get_latest_candles

# Relative tolerance for a close below the lower band, so floating-point error alone cannot trigger a signal.
BAND_MARGIN = 1e-7


def find_dips(
    candles: DataFrame, threshold: float = OVERSOLD_THRESHOLD, window: int = BAND_WINDOW
) -> DataFrame:
    """Return candles that are oversold by full-history RSI, below the lower Bollinger Band and at a rolling low."""
    prices_df = candles.filter(positive("close")).select(*CANDLE_KEY, "close")
    indicators_df = with_rolling(
        prices_df, bollinger_bands(window=window), local_minimum(window=window), rsi()
    )
    is_below_band = col("bb_lower") - col("close") > BAND_MARGIN * col("close")
    dips_df = indicators_df.filter(
        is_oversold("rsi", threshold) & col("is_minimum") & is_below_band
    )
    return dips_df.select(*CANDLE_KEY, "close", "rsi", "bb_lower")


def oversold_episodes(
    candles: DataFrame, threshold: float = OVERSOLD_THRESHOLD
) -> DataFrame:
    """Return one row per run of consecutive oversold candles, with its time range, trough and recovery time."""
    oversold = is_oversold("rsi", threshold)
    sessionized_df = sessionize(
        candles.filter(all_present("rsi")).select(*CANDLE_KEY, "rsi"),
        opens=oversold,
        closes=~oversold,
    )
    episodes_df = sessionized_df.groupBy(*SERIES_KEY, "spell").agg(
        F.min("open_time").alias("start_time"),
        F.max(when(oversold, col("open_time"))).alias("end_time"),
        count_if(oversold).alias("bars"),
        F.min("rsi").alias("min_rsi"),
        min_by("open_time", struct("rsi", "open_time")).alias("trough_time"),
        F.max(when(~oversold, col("open_time"))).alias("recovery_time"),
    )
    return episodes_df.drop("spell")


def round_trips(
    candles: DataFrame,
    buy_threshold: float = OVERSOLD_THRESHOLD,
    sell_threshold: float = OVERBOUGHT_THRESHOLD,
) -> DataFrame:
    """Return one row per trade from an oversold candle to the next overbought one. Open trades have a null exit."""
    if buy_threshold > sell_threshold:
        raise ValueError(
            f"The buying level {buy_threshold} lies above the selling level {sell_threshold}"
        )
    is_sell_signal = col("rsi") > sell_threshold
    valid_df = candles.filter(positive("close") & all_present("rsi")).select(
        *CANDLE_KEY, "close", "rsi"
    )
    entry_close = min_by("close", "open_time")
    exit_close = F.max(when(is_sell_signal, col("close")))
    grouped_trades = sessionize(
        valid_df, opens=is_oversold("rsi", buy_threshold), closes=is_sell_signal
    ).groupBy(*SERIES_KEY, "spell")
    return grouped_trades.agg(
        F.min("open_time").alias("entry_time"),
        entry_close.alias("entry_close"),
        F.max(when(is_sell_signal, col("open_time"))).alias("exit_time"),
        exit_close.alias("exit_close"),
        log_return(exit_close, entry_close).alias("returns"),
        F.min("close").alias("lowest_close"),
    ).drop("spell")


def align_rsi_asof(
    candles: DataFrame,
    timeframes: Timeframes,
    base_timeframe: str = "15m",
    higher_timeframes: Sequence[str] = ("1h", "4h", "1d"),
    threshold: float = OVERSOLD_THRESHOLD,
) -> DataFrame:
    """As-of join each `base_timeframe` candle to the RSI of the latest closed candle of each higher timeframe.

    The join is implemented by forward-filling each higher-timeframe RSI along a single timeline per symbol.
    """
    timeline_df = candles.filter(
        col("timeframe").isin(base_timeframe, *higher_timeframes)
    ).select(
        *CANDLE_KEY,
        nan_to_null("rsi").alias("rsi"),
        timeframes.close_time().alias("close_time"),
        (col("timeframe") == base_timeframe).alias("is_base"),
    )
    # Wrap RSI in a struct so the forward fill does not skip a null RSI in favor of an older value.
    forward_fill_exprs = {
        f"at_{label}": latest(when(col("timeframe") == label, struct("rsi")))
        for label in higher_timeframes
    }
    aligned_df = with_preceding_aggregates(
        timeline_df,
        SequenceSpec(("symbol",), "close_time", ties=("is_base",)),
        **forward_fill_exprs,
    ).filter("is_base")
    rsi_cols = {f"rsi_{base_timeframe}": col("rsi")} | {
        f"rsi_{label}": col(f"at_{label}.rsi") for label in higher_timeframes
    }
    oversold_count = sum(
        is_oversold(rsi_col, threshold).cast("int") for rsi_col in rsi_cols.values()
    )
    return aligned_df.withColumns(rsi_cols).select(
        "symbol", "open_time", *rsi_cols, oversold_count.alias("oversold_count")
    )


def screener(
    watchlist: DataFrame,
    candles: DataFrame,
    timeframes: Timeframes,
    now_ms: int,
    window: int = BAND_WINDOW,
) -> DataFrame:
    """Return the latest closed candle of each watchlist series, ranked by ascending RSI within its timeframe.

    `close_share` is the fraction of the series' closes at or below the latest, and `at_low` flags a `window`-bar low.
    """
    closed_df = candles.filter(timeframes.is_closed(now_ms) & positive("close"))
    closed_df = closed_df.select(*CANDLE_KEY, "close", nan_to_null("rsi").alias("rsi"))
    recent_by_series = get_latest_candles(closed_df, window).groupBy(*SERIES_KEY)
    summary_df = recent_by_series.agg(
        *(
            max_by(name, "open_time").alias(name)
            for name in ("open_time", "close", "rsi")
        ),
        (
            (count("*") == window) & (F.min("close") == max_by("close", "open_time"))
        ).alias("at_low"),
    )
    watchlist_symbols_df = watchlist.select(base_asset("instrument").alias("symbol"))
    latest_df = summary_df.join(watchlist_symbols_df, "symbol", "left_semi")
    history_df = skew_join(
        closed_df.drop("rsi").toDF(*SERIES_KEY, "past_time", "past_close"),
        latest_df,
        SERIES_KEY,
        ["past_time"],
    )
    percentiles_df = history_df.groupBy(*latest_df.columns).agg(
        (count_if(col("past_close") <= col("close")) / count("*")).alias("close_share")
    )
    result_df = percentiles_df.select(
        *CANDLE_KEY, "close", "rsi", "close_share", "at_low"
    )
    return with_row_number(
        result_df, ["timeframe"], [asc_nulls_last("rsi"), "symbol"], "rsi_rank"
    )
