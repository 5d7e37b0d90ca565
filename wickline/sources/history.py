"""Process backfills. Each backfill fetches one pair's history, paginating until it reaches an empty page."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    max_by,
    posexplode,
    struct,
    transform,
)

from wickline.functions.instruments import base_asset
from wickline.functions.numbers import positive
from wickline.functions.positional import bar_field, bar_fields
from wickline.functions.times import calendar_parts, local_time_text
from wickline.indicators import log_returns, rsi
from wickline.operators.ranking import deduplicate_by_precedence
from wickline.schemas import CANDLE_KEY, CANDLES_SCHEMA, OHLCV_COLUMNS, SERIES_KEY
from wickline.session import checkpointed, written
from wickline.settings import LOCAL_TIMEZONE, WILDER_PERIOD

# Deduplication order: among bars with the same timestamp, the one with the highest values in these columns is kept.
PAGE_ORDER = ("fetched_ms", "page_id", "position")

BACKFILL_KEY = ("backfill_id", "pair", "timeframe")


class MergedHistory(NamedTuple):
    """The merged `bars` and the number of bars dropped for a missing timestamp."""

    bars: DataFrame
    undated: int


def explode_page_bars(pages: DataFrame, keep_null_bars: bool = False) -> DataFrame:
    """Explode pages into one row per bar, with the full pair as `symbol`. `open_time` is null if the bar has no timestamp."""
    exploded = pages.select("*", posexplode("bars").alias("position", "bar"))
    filtered = exploded if keep_null_bars else exploded.filter(col("bar").isNotNull())
    return filtered.select(
        col("pair").alias("symbol"),
        "timeframe",
        *bar_fields("bar"),
        "since_ms",
        *PAGE_ORDER
    )


def get_timestamped_bars(pages: DataFrame) -> DataFrame:
    """Return the bars that have a timestamp, without deduplicating them."""
    return explode_page_bars(pages).filter(col("open_time").isNotNull())


def get_bars_missing_timestamp(pages: DataFrame) -> DataFrame:
    """Return the bars that are null or have no timestamp."""
    return explode_page_bars(pages, keep_null_bars=True).filter(
        col("open_time").isNull()
    )


def merge_backfills(
    pages: DataFrame, now_ms: int, zone: str = LOCAL_TIMEZONE
) -> MergedHistory:
    """Merge all backfills into one history per pair and timeframe, with log returns and calendar columns.

    Bars outside their page's requested time range are dropped, and the rest are deduplicated to the latest fetch.
    Returns are computed across page boundaries and gaps. Malformed bars are kept, with null values.
    """
    observation = Observation()
    bars = explode_page_bars(pages, keep_null_bars=True).observe(
        observation, count_if(col("open_time").isNull()).alias("undated")
    )
    in_range_bars = bars.filter(col("open_time").between(col("since_ms"), now_ms))
    deduplicated = written(
        deduplicate_by_precedence(in_range_bars, CANDLE_KEY, PAGE_ORDER).select(
            *CANDLE_KEY, *OHLCV_COLUMNS
        )
    )
    history = deduplicated.transform(log_returns()).withColumns(
        calendar_parts("open_time", zone)
    )
    columns = [
        *SERIES_KEY,
        "id",
        "timestamp",
        "timestamp_local",
        *OHLCV_COLUMNS,
        "returns",
        "year",
        "month",
        "day",
        "fecha",
    ]
    # Spark discards an observation when it prunes an empty stage, so count directly in that case.
    return MergedHistory(
        history.select(*columns),
        (
            get_bars_missing_timestamp(pages).count()
            if deduplicated.isEmpty()
            else observation.get["undated"]
        ),
    )


def build_history_candles(
    pages: DataFrame, period: int = WILDER_PERIOD, zone: str = LOCAL_TIMEZONE
) -> DataFrame:
    """Build candles for the store by computing RSI over the full backfilled history and dropping bars without one.

    The store keys pairs by base asset only, so if several pairs share a base, the alphabetically first is used.
    """
    selected_pairs = pages.groupBy(base_asset("pair"), "timeframe").agg(
        F.min("pair").alias("pair")
    )
    selected_pages = pages.join(selected_pairs, ["pair", "timeframe"], "left_semi")
    bars = get_timestamped_bars(selected_pages).withColumn(
        "symbol", base_asset("symbol")
    )
    valid_bars = (
        deduplicate_by_precedence(bars, CANDLE_KEY, PAGE_ORDER)
        .filter(positive("close"))
        .select(*CANDLE_KEY, *OHLCV_COLUMNS)
    )
    bars_with_rsi = (
        checkpointed(valid_bars)
        .transform(rsi(period=period))
        .filter(col("rsi").isNotNull())
    )
    return bars_with_rsi.withColumn(
        "local_time", local_time_text("open_time", zone)
    ).select(*CANDLES_SCHEMA.names)


def get_resume_points(pages: DataFrame) -> DataFrame:
    """Return each backfill's page, retry and missing-page counts, completion status and resume timestamp.

    Only the latest fetch of each page is used. A backfill is finished when no page is missing and the last is empty.
    """
    page_stats = struct(
        "since_ms",
        array_max(transform("bars", lambda bar: bar_field(bar, "open_time"))).alias(
            "last_bar_ms"
        ),
        array_size("bars").eqNullSafe(0).alias("is_empty"),
    )
    latest_pages = pages.groupBy(*BACKFILL_KEY, "page_no").agg(
        max_by(page_stats, struct("fetched_ms", "page_id")).alias("page"),
        count("*").alias("fetches"),
    )
    last_bar_ms = F.max("page.last_bar_ms")
    missing_page_count = greatest(F.max("page_no").cast("long") + 1, lit(0)) - count_if(
        col("page_no") >= 0
    )
    return latest_pages.groupBy(*BACKFILL_KEY).agg(
        count("*").alias("pages"),
        (F.sum("fetches") - count("*")).alias("retries"),
        missing_page_count.alias("lost_pages"),
        last_bar_ms.alias("last_bar_ms"),
        coalesce(last_bar_ms + 1, F.min("page.since_ms")).alias("next_since_ms"),
        ((missing_page_count == 0) & max_by("page.is_empty", "page_no")).alias(
            "finished"
        ),
    )
