"""Process vendor stock downloads, whose prices are adjusted for the splits and dividends known at fetch time."""

import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    max_by,
    timestamp_millis,
    unix_millis,
    when,
)

from wickline.functions.numbers import nan_to_null, positive
from wickline.indicators import log_returns
from wickline.operators.frames import normalize_columns
from wickline.operators.joins import skew_join
from wickline.operators.pieces import SequenceSpec
from wickline.operators.ranking import (
    deduplicate_by_precedence,
    with_row_number,
    top_n_per_group,
)
from wickline.operators.running import product, with_preceding_aggregates
from wickline.schemas import CANDLE_KEY, OHLCV_COLUMNS, PRICE_COLUMNS, SERIES_KEY
from wickline.session import checkpointed

# Maps vendor and collector column names to the standard `timestamp` and `symbol`.
VENDOR_COLUMN_MAPPING = {
    "Date": "timestamp",
    "Datetime": "timestamp",
    "bar_time": "timestamp",
    "ticker": "symbol",
}

PERIOD_UNITS = {"d": "days", "wk": "weeks", "mo": "months", "y": "years"}

DOWNLOAD_KEY = (*SERIES_KEY, "download_id")
DOWNLOAD_ROW_AXIS = SequenceSpec(("download_id",), "row_no", slot_width=1024)
DOWNLOAD_RECENCY_AXIS = SequenceSpec(SERIES_KEY, "recency", slot_width=1024)


def get_lookback_start_ms(now_ms: int, period: str) -> int:
    """Subtract a calendar `period`, such as `5d`, `1wk`, `1mo` or `2y`, from `now_ms` in UTC and return epoch ms."""
    match = re.fullmatch(rf"(\d+)({'|'.join(PERIOD_UNITS)})", period)
    if not match:
        raise ValueError(
            f"A period is a number followed by one of {list(PERIOD_UNITS)}, not {period!r}"
        )
    start = pd.Timestamp(now_ms, unit="ms") - pd.DateOffset(
        **{PERIOD_UNITS[match[2]]: int(match[1])}
    )
    return start.value // 1_000_000


def flatten_feed(feed: DataFrame) -> DataFrame:
    """Flatten and lowercase the feed's column names, mapping vendor names to `symbol` and `timestamp`."""
    return normalize_columns(feed, VENDOR_COLUMN_MAPPING)


def get_recent_stock_bars(
    feed: DataFrame, now_ms: int, period: str = "1mo"
) -> DataFrame:
    """Return bars from the last `period` with log returns computed per download, dropping rows with missing values."""
    bounds = (
        timestamp_millis(lit(ms))
        for ms in (get_lookback_start_ms(now_ms, period), now_ms)
    )
    recent_bars = flatten_feed(feed).where(col("timestamp").between(*bounds))
    deduplicated = recent_bars.select(
        "download_id", "row_no", *SERIES_KEY, "timestamp", *OHLCV_COLUMNS
    ).distinct()
    return deduplicated.transform(log_returns(), DOWNLOAD_ROW_AXIS).dropna()


def build_adjusted_history(feed: DataFrame) -> DataFrame:
    """Build one continuous history per ticker and timeframe, back-adjusted to the price basis of its latest download.

    Each bar comes from the latest download containing its timestamp, scaled by that download's adjustment `factor`.
    """
    valid_bars = flatten_feed(feed).where(
        col("timestamp").isNotNull() & positive("close")
    )
    timestamped = valid_bars.withColumn("open_time", unix_millis("timestamp"))
    fetch_times = timestamped.groupBy(*DOWNLOAD_KEY).agg(
        F.max("fetched_ms").alias("fetched_ms")
    )
    ranked_downloads = with_row_number(
        fetch_times, SERIES_KEY, [desc("fetched_ms"), desc("download_id")], "recency"
    )
    bars = deduplicate_by_precedence(
        timestamped, [*DOWNLOAD_KEY, "open_time"], ["row_no"]
    ).select(*DOWNLOAD_KEY, "open_time", *PRICE_COLUMNS)
    bars = checkpointed(
        skew_join(
            bars, ranked_downloads.drop("fetched_ms"), DOWNLOAD_KEY, ["open_time"]
        )
    )
    latest_bars = top_n_per_group(bars, CANDLE_KEY, ["recency"], 1, "_place")
    bars_with_factors = skew_join(
        latest_bars,
        _compute_adjustment_factors(bars),
        [*SERIES_KEY, "recency"],
        ["open_time"],
    )
    adjusted_prices = [
        (nan_to_null(name) * col("factor")).alias(name) for name in PRICE_COLUMNS
    ]
    return bars_with_factors.select(
        *CANDLE_KEY, "download_id", "factor", *adjusted_prices
    )


def _compute_adjustment_factors(bars: DataFrame) -> DataFrame:
    """Compute each download's adjustment factor as the product of its link ratio and those of all later downloads.

    The link ratio is the next download's close divided by this one's at their latest shared timestamp, or 1 if none.
    """
    next_bars = bars.select(
        *CANDLE_KEY,
        (col("recency") + 1).alias("recency"),
        col("close").alias("next_close"),
    )
    ratio = col("next_close") / col("close")
    link_ratio = coalesce(
        max_by(ratio, when(ratio.isNotNull(), col("open_time"))), lit(1.0)
    )
    joined = bars.join(next_bars, [*CANDLE_KEY, "recency"], "left")
    link_ratios = checkpointed(
        joined.groupBy(*SERIES_KEY, "recency").agg(link_ratio.alias("link"))
    )
    cumulative_ratios = with_preceding_aggregates(
        link_ratios, DOWNLOAD_RECENCY_AXIS, later_links=product("link")
    )
    return cumulative_ratios.select(
        *SERIES_KEY, "recency", (col("link") * col("later_links")).alias("factor")
    )
