"""Find stale series, build candles from their polls, and assign skip reasons to those that produce none."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, when

from wickline.functions.messages import fetch_failure_notice
from wickline.functions.timeframes import Timeframes
from wickline.operators.ranking import deduplicate_by_precedence, top_n_per_group
from wickline.schemas import CANDLE_KEY, SERIES_KEY
from wickline.settings import LOCAL_TIMEZONE, WILDER_PERIOD
from wickline.sources.exchange import (
    get_latest_polls,
    compute_poll_rsi,
    explode_poll_candles,
)
from wickline.sources.watchlist import filter_crypto_entries, get_distinct_instruments

# The only timeframe excluded from tracking, because its bars close more often than the tracker runs.
UNTRACKED_TIMEFRAME = "1m"

# Skip reasons that trigger a notice to subscribers.
FETCH_FAILURE_REASONS = ("no_data", "fetch_failed")

POLL_JOIN_KEY = ["pair", "timeframe"]


def get_watched_series(watchlist: DataFrame, timeframes: Timeframes) -> DataFrame:
    """Return one row per watchlist instrument and tracked timeframe."""
    return get_distinct_instruments(watchlist).withColumn(
        "timeframe", timeframes.without(UNTRACKED_TIMEFRAME).each()
    )


def with_last_open_time(series: DataFrame, candles: DataFrame) -> DataFrame:
    """Add each series' latest stored open time as `last_open_time`, or 0 if it has no stored candles."""
    last_open_times = candles.groupBy(*SERIES_KEY).agg(
        F.max("open_time").alias("last_open_time")
    )
    return series.join(last_open_times, list(SERIES_KEY), "left").fillna(
        {"last_open_time": 0}
    )


def find_stale_series(
    watchlist: DataFrame, candles: DataFrame, timeframes: Timeframes, now_ms: int
) -> DataFrame:
    """Return the watched series that have no stored candles or whose latest candle has closed."""
    series = with_last_open_time(get_watched_series(watchlist, timeframes), candles)
    return series.withColumn("duration_ms", timeframes.duration_ms()).filter(
        now_ms - col("last_open_time") >= col("duration_ms")
    )


def evaluate_stale_series(
    watchlist: DataFrame,
    polls: DataFrame,
    candles: DataFrame,
    timeframes: Timeframes,
    now_ms: int,
    period: int = WILDER_PERIOD,
) -> DataFrame:
    """Join each stale crypto series to its latest poll and compute RSI. Set `reason` if it produces no candles."""
    stale = find_stale_series(
        filter_crypto_entries(watchlist), candles, timeframes, now_ms
    ).withColumnRenamed("instrument", "pair")
    return _evaluate_series(
        stale.select(*POLL_JOIN_KEY, "symbol", "entry_no"),
        polls,
        timeframes,
        now_ms,
        period,
    )


def evaluate_all_series(
    watchlist: DataFrame,
    polls: DataFrame,
    timeframes: Timeframes,
    now_ms: int,
    period: int = WILDER_PERIOD,
) -> DataFrame:
    """Like `evaluate_stale_series`, but for every watched pair in all of its tracked or polled timeframes."""
    tracked = get_watched_series(
        filter_crypto_entries(watchlist), timeframes
    ).withColumnRenamed("instrument", "pair")
    pairs = filter_crypto_entries(watchlist).select(col("instrument").alias("pair"))
    polled = (
        polls.filter(col("fetched_ms") <= now_ms)
        .select(*POLL_JOIN_KEY)
        .distinct()
        .join(pairs, "pair", "left_semi")
    )
    return _evaluate_series(
        tracked.select(*POLL_JOIN_KEY).union(polled).distinct(),
        polls,
        timeframes,
        now_ms,
        period,
    )


def _evaluate_series(
    series: DataFrame,
    polls: DataFrame,
    timeframes: Timeframes,
    now_ms: int,
    period: int,
) -> DataFrame:
    series_with_rsi = compute_poll_rsi(
        series.join(
            get_latest_polls(polls.drop("error_text"), now_ms), POLL_JOIN_KEY, "left"
        ),
        period,
    )
    evaluated = series_with_rsi.withColumn("reason", _skip_reason(timeframes, period))
    return evaluated.withColumn(
        "notice",
        when(col("reason").isin(*FETCH_FAILURE_REASONS), fetch_failure_notice("pair")),
    )


def _skip_reason(timeframes: Timeframes, period: int) -> Column:
    return (
        when(~timeframes.is_known(), "unknown_timeframe")
        .when(col("poll_id").isNull(), "no_data")
        .when(col("failed"), "fetch_failed")
        .when(col("usable_bars") <= period, "too_short")
        .when(size("rated") == 0, "no_rsi")
    )


def build_refreshed_candles(
    evaluated: DataFrame, zone: str = LOCAL_TIMEZONE
) -> DataFrame:
    """Build candles from evaluated series. If pairs share a symbol, use the first watchlist entry with candles."""
    selected_series = top_n_per_group(
        evaluated.filter(col("reason").isNull()), SERIES_KEY, ["entry_no"], 1, "_choice"
    )
    return deduplicate_by_precedence(
        explode_poll_candles(selected_series, zone), CANDLE_KEY, ["position"]
    )
