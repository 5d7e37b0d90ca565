"""Price changes and returns between consecutive candles."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_distinct,
    call_function,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    lit,
    log,
    pmod,
    stddev_samp,
    try_divide,
    when,
)

from wickline.functions.momentum import gain, loss
from wickline.functions.numbers import floor_to_multiple, log_return, positive
from wickline.operators.rolling import RollingOutputs, ChunkWindow, RollingCalculation
from wickline.schemas import CANDLE_KEY, SERIES_KEY
from wickline.settings import BAND_WINDOW


def previous_value(column: str = "close") -> RollingCalculation:
    """Compute `previous_<column>`: the column lagged by one row."""
    return RollingCalculation(
        1, lambda df, chunk: (df, {f"previous_{column}": chunk.earlier(column)})
    )


def log_returns(column: str = "close") -> RollingCalculation:
    """Compute `returns`: the log return from the previous row, null unless both prices are positive."""

    def compute(df: DataFrame, chunk: ChunkWindow) -> RollingOutputs:
        return df.withColumn("_previous", chunk.earlier(column)), {
            "returns": log_return(column, "_previous")
        }

    return RollingCalculation(1, compute)


def gains_and_losses(column: str = "close") -> RollingCalculation:
    """Compute `gain` and `loss`: the change since the last non-missing price, split into two non-negative parts."""

    def compute(df: DataFrame, chunk: ChunkWindow) -> RollingOutputs:
        changes_df = df.withColumn("_change", col(column) - chunk.earlier(column))
        return changes_df, {"gain": gain("_change"), "loss": loss("_change")}

    return RollingCalculation(1, compute, needs=(column,))


def return_deviation(
    column: str = "close", window: int = BAND_WINDOW
) -> RollingCalculation:
    """Compute `deviation`: the sample standard deviation of the last `window` log returns, null if any is missing."""

    def compute(df: DataFrame, chunk: ChunkWindow) -> RollingOutputs:
        df = df.withColumn("_previous", chunk.earlier(column))
        df = df.withColumn("_return", log_return(column, "_previous"))
        is_full_window = count("_return").over(chunk.last(window)) == window
        return df, {
            "deviation": when(
                is_full_window, stddev_samp("_return").over(chunk.last(window))
            )
        }

    return RollingCalculation(window, compute)


def with_prior_close(
    candles: DataFrame, duration_ms: Column | int, bucket_bars: int | None = None
) -> DataFrame:
    """Add `prior_close`: the close of the same series exactly one duration earlier, null if missing or not positive.

    Comparing symbols requires returns over equal time intervals, so unlike `log_returns` this never
    spans a gap. The self-join uses the full candle key, so long series cannot cause skew.

    With `bucket_bars`, the same rows are returned in a different order using a single scan and shuffle: each series is
    split into time buckets of that many durations, and the candles just before a bucket are replicated into it.
    """
    if bucket_bars:
        return _with_prior_close_bucketed(
            candles, lit(duration_ms).cast("long"), bucket_bars
        )
    prior_df = candles.filter(positive("close")).select(
        *SERIES_KEY,
        (col("open_time") + duration_ms).alias("open_time"),
        col("close").alias("prior_close"),
    )
    return candles.join(prior_df, list(CANDLE_KEY), "left")


def period_returns(
    candles: DataFrame, duration_ms: Column | int, bucket_bars: int | None = None
) -> DataFrame:
    """Return the price `ratio` and log `returns` over exactly one duration, where both closes are positive."""
    paired_df = with_prior_close(candles, duration_ms, bucket_bars).filter(
        positive("close", "prior_close")
    )
    ratio = try_divide("close", "prior_close")
    return paired_df.select(
        *CANDLE_KEY, ratio.alias("ratio"), log(ratio).alias("returns")
    )


def _with_prior_close_bucketed(
    candles: DataFrame, duration: Column, bucket_bars: int
) -> DataFrame:
    open_time = col("open_time")
    bucket, next_bar_bucket = (
        floor_to_multiple(ts, duration * bucket_bars)
        for ts in (open_time, open_time + duration)
    )
    bucketed_df = candles.withColumn(
        "_stretch", explode(array_distinct(array(bucket, next_bar_bucket)))
    )
    # Candles not aligned to the interval only match candles with the same offset.
    offset = pmod(open_time, duration)
    bar_number = call_function("div", open_time - offset, duration)
    prior_bar_window = (
        Window.partitionBy(*SERIES_KEY, "_stretch", offset)
        .orderBy(bar_number)
        .rangeBetween(-1, -1)
    )
    # Preserve join semantics: null keys never match, and a candle matches every duplicate of the prior candle.
    has_key = (
        col("symbol").isNotNull()
        & col("timeframe").isNotNull()
        & col("_stretch").isNotNull()
    )
    return (
        bucketed_df.repartition(*SERIES_KEY, "_stretch")
        .withColumn(
            "_closes",
            collect_list(when(has_key & positive("close"), col("close"))).over(
                prior_bar_window
            ),
        )
        .filter(col("_stretch").eqNullSafe(bucket))
        .withColumn("prior_close", explode_outer("_closes"))
        .drop("_stretch", "_closes")
    )
