"""Aggregate trades into bars and resample bars to coarser timeframes. Periods without data produce no bar."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    xxhash64,
)

from wickline.functions.numbers import nan_to_null, positive, all_present
from wickline.functions.timeframes import Timeframes
from wickline.functions.times import bar_open_time
from wickline.operators.joins import find_hot_keys
from wickline.schemas import PRICE_COLUMNS
from wickline.session import get_parallelism, written
from wickline.settings import HOUR_MS, MINUTE_MS

MINUTES_PER_HOUR = HOUR_MS // MINUTE_MS

# Target ticks per task, since a task holds its ticks and all their bars of up to an hour. Larger inputs get more tasks.
TASK_TICKS = 100_000


def trade_aggregates() -> list[Column]:
    """Return the OHLCV and `trades` aggregates for ticks. The trade id breaks ties within a millisecond."""
    sort_key = struct("trade_ms", "seq")
    return [
        min_by("price", sort_key).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        max_by("price", sort_key).alias("close"),
        F.sum(coalesce(nan_to_null("size"), lit(0.0))).alias("volume"),
        count("*").alias("trades"),
    ]


def bar_aggregates() -> list[Column]:
    """Return the OHLCV aggregates for a group of bars."""
    return [
        min_by("open", "open_time").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", "open_time").alias("close"),
        F.sum(coalesce(nan_to_null("volume"), lit(0.0))).alias("volume"),
    ]


def bars_from_ticks(ticks: DataFrame, timeframes: Timeframes) -> DataFrame:
    """Build bars for every pair and timeframe from deduplicated ticks with a positive price.

    Timeframes that evenly divide an hour are computed eagerly and materialized in the shared directory. The rest are
    resampled from the longest such timeframe that divides all of them.
    """
    intrahour_minutes = {
        label: length
        for label, length in timeframes.minutes.items()
        if MINUTES_PER_HOUR % length == 0
    }
    derived_minutes = {
        label: length
        for label, length in timeframes.minutes.items()
        if label not in intrahour_minutes
    }
    source_minutes = math.gcd(MINUTES_PER_HOUR, *derived_minutes.values())
    source = next(
        (
            label
            for label, length in intrahour_minutes.items()
            if length == source_minutes
        ),
        "_source",
    )
    bars = written(
        _build_intrahour_bars(
            ticks, Timeframes(intrahour_minutes | {source: source_minutes})
        )
    )
    # Shuffle before exploding by timeframe. Skew is bounded because a pair has at most one bar per period.
    source_bars = bars.filter(col("timeframe") == source).repartition("pair")
    derived_bars = _resample_bars(
        source_bars,
        ["pair"],
        Timeframes(derived_minutes),
        F.sum("trades").alias("trades"),
    )
    return bars.filter(timeframes.is_known()).unionByName(derived_bars)


def roll_up(
    candles: DataFrame, timeframes: Timeframes, source: str = "1m"
) -> DataFrame:
    """Resample `source` candles to every multiple of that timeframe, skipping misaligned ones or those missing a price.

    `bars` is the number of candles in each output bar, and `complete` is true when none is missing.
    """
    source_minutes = timeframes.minutes[source]
    target_timeframes = Timeframes(
        {
            label: length
            for label, length in timeframes.minutes.items()
            if length % source_minutes == 0
        }
    )
    source_candles = candles.filter(
        (col("timeframe") == source)
        & timeframes.is_on_grid()
        & all_present(*PRICE_COLUMNS)
    )
    resampled_bars = _resample_bars(
        source_candles,
        ["symbol"],
        target_timeframes.without(source),
        count("*").alias("bars"),
    )
    return resampled_bars.withColumn(
        "complete", col("bars") * source_minutes == timeframes.length_minutes()
    )


def _pair_hour() -> Column:
    return xxhash64("pair", bar_open_time("trade_ms", HOUR_MS))


def _build_intrahour_bars(ticks: DataFrame, timeframes: Timeframes) -> DataFrame:
    """Build bars that evenly divide an hour with one shuffle by pair and hour. Hot keys shuffle at each step instead."""
    trades = ticks.filter(positive("price")).select(
        "pair", "seq", "trade_ms", "price", "size"
    )
    num_partitions = max(
        get_parallelism(ticks.sparkSession), math.ceil(ticks.count() / TASK_TICKS)
    )
    is_hot_key = _pair_hour().isin(list(find_hot_keys(trades, _pair_hour())))
    unskewed_bars = _aggregate_trades(
        trades.filter(~is_hot_key).repartition(num_partitions, _pair_hour()), timeframes
    )
    return unskewed_bars.unionByName(
        _aggregate_trades(trades.filter(is_hot_key), timeframes)
    )


def _aggregate_trades(trades: DataFrame, timeframes: Timeframes) -> DataFrame:
    """Deduplicate trades and aggregate them into bars, with no further shuffle if partitioned by pair and hour.

    Trades are pre-aggregated to the longest interval that divides all timeframes, so only those bars are exploded.
    """
    base_ms = math.gcd(*timeframes.minutes.values()) * MINUTE_MS
    keys = ["_pair_hour", "pair"]
    trades = trades.withColumns(
        {"_pair_hour": _pair_hour(), "open_time": bar_open_time("trade_ms", base_ms)}
    )
    # Unlike `distinct`, a window needs no memory beyond the sort that the aggregation already requires.
    dedup_window = Window.partitionBy(
        *keys, "open_time", "seq", "trade_ms", "price", "size"
    ).orderBy(lit(0))
    deduped_trades = trades.withColumn("_copy", row_number().over(dedup_window)).filter(
        col("_copy") == 1
    )
    base_bars = deduped_trades.groupBy(*keys, "open_time").agg(*trade_aggregates())
    return _resample_bars(
        base_bars, keys, timeframes, F.sum("trades").alias("trades")
    ).drop("_pair_hour")


def _resample_bars(
    bars: DataFrame, keys: Sequence[str], timeframes: Timeframes, size: Column
) -> DataFrame:
    return (
        bars.withColumn("timeframe", timeframes.each())
        .groupBy(
            *keys,
            "timeframe",
            bar_open_time("open_time", timeframes.duration_ms()).alias("_opens"),
        )
        .agg(*bar_aggregates(), size)
        .withColumnRenamed("_opens", "open_time")
    )
