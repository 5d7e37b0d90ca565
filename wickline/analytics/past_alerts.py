"""Audit historical alerts against the current candles and measure their forward returns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    max_by,
    when,
)

from wickline.functions.momentum import is_oversold
from wickline.functions.numbers import (
    floor_to_multiple,
    nan_to_null,
    log_return,
    positive,
)
from wickline.functions.timeframes import Timeframes
from wickline.operators.frames import stack
from wickline.operators.joins import broadcast_if_small
from wickline.schemas import CANDLE_KEY, SERIES_KEY
from wickline.session import checkpointed
from wickline.settings import OVERSOLD_THRESHOLD
from wickline.tracker.alerts import oversold_alert_type

# Maximum number of candles or block summaries per join key when joining with alerts.
FAN_OUT = 64

ENTRY_COLUMNS = (*CANDLE_KEY, "entry_close")


def _oversold_alerts(ledger: DataFrame, threshold: float) -> DataFrame:
    return ledger.filter(col("alert_type") == oversold_alert_type(threshold)).select(
        *CANDLE_KEY
    )


def audit_ledger(
    ledger: DataFrame, candles: DataFrame, threshold: float = OVERSOLD_THRESHOLD
) -> DataFrame:
    """Count each series' alerts by the current state of their candle: confirmed, revised, blank or orphaned."""
    current_rsi = candles.select(
        *CANDLE_KEY, nan_to_null("rsi").alias("rsi"), lit(True).alias("stored")
    )
    alerts_with_rsi = _oversold_alerts(ledger, threshold).join(
        current_rsi, list(CANDLE_KEY), "left"
    )
    return alerts_with_rsi.groupBy(*SERIES_KEY).agg(
        count("*").alias("alerts"),
        count_if(is_oversold("rsi", threshold)).alias("confirmed"),
        count_if(col("rsi") >= threshold).alias("revised"),
        count_if(col("stored") & col("rsi").isNull()).alias("blank"),
        count_if(col("stored").isNull()).alias("orphaned"),
        F.max("open_time").alias("last_alert_time"),
    )


def outcomes(
    ledger: DataFrame,
    candles: DataFrame,
    timeframes: Timeframes,
    periods: int = 20,
    threshold: float = OVERSOLD_THRESHOLD,
) -> DataFrame:
    """Return each alert's last, best and worst log return and first gain time within `periods` bar durations.

    The range join uses time buckets as long as that horizon, so an alert joins only the candles of two buckets. In a
    series where off-grid candles overfill a bucket, it joins a hierarchy of pre-aggregated time blocks instead.
    """
    horizon = timeframes.duration_ms() * periods
    valid_candles = candles.filter(timeframes.is_known() & positive("close")).select(
        *CANDLE_KEY, "close"
    )
    alerts = _oversold_alerts(ledger, threshold)
    bucket_counts = valid_candles.groupBy(
        *SERIES_KEY, floor_to_multiple("open_time", horizon + 1)
    ).count()
    dense_series = checkpointed(
        bucket_counts.filter(col("count") > FAN_OUT).select(*SERIES_KEY).distinct()
    )
    max_horizon = dense_series.agg(F.max(horizon)).first()[0]
    if max_horizon is None:
        return _aggregate_outcomes(alerts, valid_candles, horizon, [1])
    widths = [
        FAN_OUT**level
        for level in range(max_horizon.bit_length())
        if FAN_OUT**level <= max_horizon
    ]
    dense_series = broadcast_if_small(dense_series)
    sparse, dense = (
        valid_candles.join(dense_series, list(SERIES_KEY), how)
        for how in ("left_anti", "left_semi")
    )
    return stack(
        _aggregate_outcomes(alerts, sparse, horizon, [1]),
        _aggregate_outcomes(alerts, checkpointed(dense), horizon, widths),
    )


def _aggregate_outcomes(
    alerts: DataFrame, valid_candles: DataFrame, horizon: Column, widths: list[int]
) -> DataFrame:
    """Aggregate each alert's horizon from the widest blocks that fit, then drill down to the first gaining candle."""
    entries = valid_candles.join(
        alerts, list(CANDLE_KEY), "left_semi"
    ).withColumnRenamed("close", "entry_close")
    levels = list(
        zip(_build_block_summaries(valid_candles, widths), [*widths[1:], horizon + 1])
    )
    entry_time = col("open_time")
    horizon_end = col("open_time") + horizon + 1
    start = col("start")
    end = col("end")
    has_gain = col("best") > col("entry_close")
    in_horizon = (start > entry_time) & (end <= horizon_end)
    # Every alert matches its own candle, so the inner join keeps alerts that have no subsequent candles.
    joined = stack(
        *(
            _join_blocks_by_bucket(entries, *level, entry_time, horizon_end)
            for level in levels
        )
    )
    aggregated = joined.groupBy(*ENTRY_COLUMNS).agg(
        F.sum(when(in_horizon, col("candles")).otherwise(0)).alias("followers"),
        log_return(max_by("last", when(in_horizon, start)), "entry_close").alias(
            "last_return"
        ),
        log_return(F.max(when(in_horizon, col("best"))), "entry_close").alias(
            "best_return"
        ),
        log_return(F.min(when(in_horizon, col("worst"))), "entry_close").alias(
            "worst_return"
        ),
        F.min(when(in_horizon & has_gain, start)).alias("first_gain_time"),
    )
    first_gain = col("first_gain_time")
    refined_first_gain = F.min(
        when(has_gain & (end > first_gain), greatest(start, first_gain))
    ).alias("first_gain_time")
    for level in reversed(levels[:-1]):
        with_child_blocks = _join_blocks_by_bucket(
            aggregated, *level, coalesce(first_gain, entry_time)
        )
        aggregated = with_child_blocks.groupBy(*aggregated.columns[:-1]).agg(
            refined_first_gain
        )
    return aggregated


def _build_block_summaries(
    valid_candles: DataFrame, widths: list[int]
) -> list[DataFrame]:
    """Aggregate closes into [`start`, `end`) blocks, one DataFrame per width in ms. The first width must be 1."""
    time = col("open_time")
    close_columns = (col("close").alias(name) for name in ("last", "best", "worst"))
    levels = [
        valid_candles.select(
            *SERIES_KEY,
            time.alias("start"),
            (time + 1).alias("end"),
            lit(1).alias("candles"),
            *close_columns
        )
    ]
    aggregates = [
        F.sum("candles").alias("candles"),
        max_by("last", "start").alias("last"),
        F.max("best").alias("best"),
        F.min("worst").alias("worst"),
    ]
    for width in widths[1:]:
        merged = (
            levels[-1]
            .groupBy(*SERIES_KEY, floor_to_multiple("start", width).alias("start"))
            .agg(*aggregates)
        )
        levels.append(checkpointed(merged.withColumn("end", col("start") + width)))
    return levels


def _join_blocks_by_bucket(
    df: DataFrame, blocks: DataFrame, bucket_ms: Column | int, *times: Column
) -> DataFrame:
    """Join each row to all blocks of its series that fall in the same time bucket as any of its `times`."""
    buckets = array_distinct(
        array(*(floor_to_multiple(time, bucket_ms) for time in times))
    )
    bucketed_blocks = blocks.withColumn(
        "stretch", floor_to_multiple("start", bucket_ms)
    )
    return df.withColumn("stretch", explode(buckets)).join(
        bucketed_blocks, [*SERIES_KEY, "stretch"]
    )
