"""Jobs that parse raw feeds and watchlists into typed rows."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wickline.analytics.coverage import estimate_coverage, daily_sketches
from wickline.functions import instruments
from wickline.functions.numbers import positive
from wickline.operators.frames import stack
from wickline.operators.quantiles import QUARTILES, approximate_quantiles
from wickline.operators.ranking import deduplicate_by_precedence
from wickline.operators.resample import bars_from_ticks
from wickline.plans.snapshot import SNAPSHOT_MS, resolve_job_home
from wickline.sources import exchange, history, stocks
from wickline.sources.combined import union_bar_sources
from wickline.sources.tables import read_table, read_timeframes
from wickline.sources.watchlist import build_instrument_table
from wickline.storage.editions import Editions, write_snapshot

log = logging.getLogger(__name__)


def exchange_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid bars from all exchange polls as typed rows, with log returns and local time."""
    return exchange.explode_poll_bars(read_table(spark, data_dir, "exchange_polls"))


def history_backfill(
    spark: SparkSession, data_dir: str, now_ms: int = SNAPSHOT_MS
) -> DataFrame:
    """Merge all backfill pages into one history per series. Logs how many bars were dropped for a missing timestamp."""
    bars, missing_timestamp_count = history.merge_backfills(
        read_table(spark, data_dir, "history_pages"), now_ms
    )
    log.info("Dropped %d backfilled bars for lack of a time", missing_timestamp_count)
    return bars


def backfill_resume_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each backfill's completion status, lost page count and resume point."""
    return history.get_resume_points(read_table(spark, data_dir, "history_pages"))


def stock_bars(
    spark: SparkSession, data_dir: str, now_ms: int = SNAPSHOT_MS, lookback: str = "1mo"
) -> DataFrame:
    """Return the stock downloads within the lookback period as flattened bars with log returns."""
    return stocks.get_recent_stock_bars(
        read_table(spark, data_dir, "stock_feed"), now_ms, lookback
    )


def stock_history_merge(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Write and return one history per stock, merged from its downloads and adjusted to the latest price basis."""
    history_df = stocks.build_adjusted_history(
        read_table(spark, data_dir, "stock_feed")
    )
    return write_snapshot(
        history_df, f"{resolve_job_home(spark, home, 'stocks')}/stock_history"
    )


def normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock feed with flattened, lowercase column names."""
    return stocks.flatten_feed(read_table(spark, data_dir, "stock_feed"))


def ohlcv_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample raw trades into candles for every timeframe."""
    return bars_from_ticks(
        read_table(spark, data_dir, "ticks"), read_timeframes(spark, data_dir)
    )


def union_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored, backfilled and stock bars without deduplicating."""
    return union_bar_sources(
        *(
            read_table(spark, data_dir, name)
            for name in ("candles", "history_pages", "stock_feed")
        )
    )


def watchlist_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the crypto and stock watchlists into one instrument table, flagging symbol collisions."""
    return build_instrument_table(read_table(spark, data_dir, "watchlist"))


def base_asset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each traded pair with its storage symbol (the base asset) and its quote asset."""
    pairs = read_table(spark, data_dir, "ticks").select("pair").distinct()
    return pairs.withColumns(
        {
            "symbol": instruments.base_asset("pair"),
            "quote_asset": instruments.quote_asset("pair"),
        }
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each pair's trade price quartiles within 1% rank error, in bounded memory regardless of trade count."""
    trades = read_table(spark, data_dir, "ticks").filter(positive("price"))
    quartiles = approximate_quantiles(
        trades, ["pair"], "price", QUARTILES, rank_error=0.01
    )
    return quartiles.withColumnRenamed("observations", "prices")


def approx_feed_coverage(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Upsert daily sketches of the polled bars and use them to estimate distinct bar counts per day and overall.

    Days stored in `home` by earlier runs are kept if absent from the current polls, so old polls need not be retained.
    """
    sketch_store = Editions(
        spark, f"{resolve_job_home(spark, home, 'coverage')}/daily_sketches"
    )
    sketches = daily_sketches(read_table(spark, data_dir, "exchange_polls"))
    if (existing_sketches := sketch_store.latest()) is not None:
        combined_sketches = stack(
            existing_sketches, sketches.withColumn("is_new", lit(True))
        )
        sketches = deduplicate_by_precedence(
            combined_sketches, ["timeframe", "fetch_day"], ["is_new"]
        ).drop("is_new")
    return estimate_coverage(sketch_store.add(sketches))
