"""Find stale stock series and build candles from their latest downloads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, unix_millis, when

from wickline.functions.timeframes import Timeframes
from wickline.functions.times import local_time_text
from wickline.indicators import rsi
from wickline.operators.joins import broadcast_if_small
from wickline.operators.ranking import deduplicate_by_precedence
from wickline.schemas import CANDLE_KEY, SERIES_KEY
from wickline.session import checkpointed
from wickline.sources.stocks import (
    DOWNLOAD_KEY,
    DOWNLOAD_ROW_AXIS,
    get_recent_stock_bars,
)

STOCK = "stock"


def get_watched_stocks(watchlist: DataFrame, timeframes: Timeframes) -> DataFrame:
    """Return one row per watchlist stock and timeframe, using the full instrument name as the symbol."""
    stocks = (
        watchlist.filter(col("asset_class") == STOCK)
        .select(col("instrument").alias("symbol"))
        .distinct()
    )
    return stocks.withColumn("timeframe", timeframes.each())


def get_downloads_for_stale_series(
    watched_series: DataFrame,
    feed: DataFrame,
    candles: DataFrame,
    timeframes: Timeframes,
    now_ms: int,
) -> DataFrame:
    """Left-join each watched series that has no open candle to its latest download as of `now_ms`."""
    stale = watched_series.join(
        candles.filter(~timeframes.is_closed(now_ms)), list(SERIES_KEY), "left_anti"
    )
    feed_by_series = feed.filter(col("fetched_ms") <= now_ms).groupBy(
        col("ticker").alias("symbol"), "timeframe"
    )
    latest = feed_by_series.agg(
        F.max(struct("fetched_ms", "download_id")).alias("newest")
    ).select(*SERIES_KEY, "newest.*")
    return stale.join(latest, list(SERIES_KEY), "left")


def compute_download_rsi(
    downloads: DataFrame, feed: DataFrame, now_ms: int, lookback: str, period: int
) -> DataFrame:
    """Compute the running RSI per download over its complete rows within the lookback window."""
    download_rows = feed.join(
        broadcast_if_small(downloads.select("download_id")), "download_id", "left_semi"
    )
    bars = checkpointed(
        get_recent_stock_bars(checkpointed(download_rows), now_ms, lookback)
    )
    return bars.transform(rsi(period=period), DOWNLOAD_ROW_AXIS)


def build_stock_candles(bars_with_rsi: DataFrame, zone: str) -> DataFrame:
    """Convert bars that have an RSI to candles. If a download has duplicate timestamps, keep the last row."""
    candles = bars_with_rsi.dropna(subset="rsi").withColumn(
        "open_time", unix_millis("timestamp")
    )
    return deduplicate_by_precedence(candles, CANDLE_KEY, ["row_no"]).withColumn(
        "local_time", local_time_text("open_time", zone)
    )


def evaluate_downloads(
    downloads: DataFrame, bars_with_rsi: DataFrame, period: int
) -> DataFrame:
    """Add a skip `reason` to stale series that produce no candles, and rename columns to match evaluated polls."""
    bar_counts = bars_with_rsi.groupBy(*DOWNLOAD_KEY).agg(
        count("*").alias("usable_bars"), count("rsi").alias("candles")
    )
    reason = (
        when(col("download_id").isNull(), "no_data")
        .when(col("usable_bars") <= period, "too_short")
        .when(col("candles") == 0, "no_rsi")
    )
    evaluated = (
        downloads.join(bar_counts, list(DOWNLOAD_KEY), "left")
        .fillna({"usable_bars": 0})
        .withColumn("reason", reason)
    )
    return evaluated.withColumnsRenamed({"symbol": "pair", "download_id": "poll_id"})
