"""Parse exchange polls. Each poll is the raw response to one request for a pair's latest bars."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    get,
    lit,
    posexplode,
    struct,
    timestamp_millis,
    transform,
    zip_with,
)

from wickline.functions.momentum import running_rsi
from wickline.functions.numbers import log_return
from wickline.functions.positional import bar_field, bar_fields, is_usable, usable_bars
from wickline.functions.times import local_time_text
from wickline.operators.frames import with_columns_evaluated_once
from wickline.operators.ranking import deduplicate_by_precedence
from wickline.schemas import OHLCV_COLUMNS
from wickline.settings import LOCAL_TIMEZONE, WILDER_PERIOD

POLL_ORDER = ("fetched_ms", "poll_id")


def is_failed_poll() -> Column:
    """Return whether a poll received no response. An empty list of bars is not a failure."""
    return col("bars").isNull()


def get_latest_polls(polls: DataFrame, now_ms: int) -> DataFrame:
    """Return the latest poll per pair and timeframe as of `now_ms`, even if it failed."""
    return deduplicate_by_precedence(
        polls.filter(col("fetched_ms") <= now_ms), ["pair", "timeframe"], POLL_ORDER
    )


def usable_polls(
    earlier: DataFrame | None, landed: DataFrame, now_ms: int
) -> DataFrame:
    """Union retained and newly landed polls, keeping those that a run at `now_ms` or later can still use."""
    polls = landed if earlier is None else earlier.unionByName(landed)
    return get_latest_polls(polls, now_ms).unionByName(
        polls.filter(col("fetched_ms") > now_ms)
    )


def explode_poll_bars(polls: DataFrame, zone: str = LOCAL_TIMEZONE) -> DataFrame:
    """Deduplicate polls by `poll_id` and explode them into one typed row per usable bar, with its log return."""
    previous_bar = get("bars", col("position") - 1)
    return (
        polls.filter(~is_failed_poll())
        .dropDuplicates(["poll_id"])
        .select("*", posexplode("bars").alias("position", "bar"))
        .filter(is_usable("bar", previous_bar))
        .select("*", *bar_fields("bar"))
        .select(
            "poll_id",
            "position",
            col("pair").alias("symbol"),
            "timeframe",
            "open_time",
            timestamp_millis("open_time").alias("timestamp"),
            *OHLCV_COLUMNS,
            log_return("close", bar_field(previous_bar, "close")).alias("returns"),
            local_time_text("open_time", zone).alias("local_time"),
        )
    )


def compute_poll_rsi(polls: DataFrame, period: int = WILDER_PERIOD) -> DataFrame:
    """Replace each poll's `bars` with a `failed` flag, a `usable_bars` count and `rated`, the bars with non-null RSI.

    Each poll holds a few dozen bars in a single row, so no shuffle is needed.
    """
    usable_df = with_columns_evaluated_once(polls, _usable=usable_bars("bars"))
    closes_df = with_columns_evaluated_once(
        usable_df, _closes=transform("_usable", lambda bar: bar_field(bar, "close"))
    )
    bars_with_rsi = zip_with(
        "_usable",
        running_rsi("_closes", period),
        lambda bar, rsi: struct(bar.alias("bar"), rsi.alias("rsi")),
    )
    rsi_df = with_columns_evaluated_once(
        closes_df, rated=F.filter(bars_with_rsi, lambda entry: entry["rsi"].isNotNull())
    )
    summary_columns = {
        "failed": is_failed_poll(),
        "usable_bars": coalesce(array_size("_usable"), lit(0)),
    }
    return rsi_df.withColumns(summary_columns).drop("bars", "_usable", "_closes")


def explode_poll_candles(
    polls_with_rsi: DataFrame, zone: str = LOCAL_TIMEZONE
) -> DataFrame:
    """Explode `rated` into candles, keeping the poll columns. If a poll repeats a timestamp, the highest `position` takes precedence."""
    poll_columns = [name for name in polls_with_rsi.columns if name != "rated"]
    return (
        polls_with_rsi.select(
            *poll_columns, posexplode("rated").alias("position", "entry")
        )
        .select(*poll_columns, "position", *bar_fields("entry.bar"), "entry.rsi")
        .withColumn("local_time", local_time_text("open_time", zone))
    )
