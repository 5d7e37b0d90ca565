"""Jobs for candle timestamps, calendar columns and timeframes."""

from pyspark.sql import DataFrame, SparkSession

from wickline.functions import times
from wickline.operators.resample import roll_up
from wickline.plans.snapshot import SNAPSHOT_MS
from wickline.schemas import CANDLE_KEY
from wickline.sources.tables import read_table, read_timeframes


def off_hours_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candle's local hour and weekday, and whether it opens outside stock market hours."""
    return _read_candle_keys(spark, data_dir).withColumns(
        times.stock_hours_parts("open_time")
    )


def local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each candle's open time as a string in the local time zone."""
    return _read_candle_keys(spark, data_dir).withColumn(
        "local_time", times.local_time_text("open_time")
    )


def calendar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candle's open time as a timestamp, a local wall-clock time and a UTC date."""
    return _read_candle_keys(spark, data_dir).withColumns(
        times.calendar_parts("open_time")
    )


def epoch_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each update's raw open time (seconds or milliseconds) and its value normalized to epoch milliseconds."""
    updates_df = read_table(spark, data_dir, "candle_updates").select(
        "revision", "open_time"
    )
    return updates_df.withColumn("open_time_ms", times.to_epoch_ms("open_time"))


def timeframe_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candle's duration, or null if its timeframe is unknown."""
    return _read_candle_keys(spark, data_dir).withColumn(
        "duration_ms", read_timeframes(spark, data_dir).duration_ms()
    )


def closed_candles(
    spark: SparkSession, data_dir: str, now_ms: int = SNAPSHOT_MS
) -> DataFrame:
    """Return the candles that are closed as of `now_ms`."""
    return read_table(spark, data_dir, "candles").filter(
        read_timeframes(spark, data_dir).is_closed(now_ms)
    )


def bar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the stored one-minute candles to all coarser timeframes."""
    return roll_up(
        read_table(spark, data_dir, "candles"), read_timeframes(spark, data_dir)
    )


def _read_candle_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "candles").select(*CANDLE_KEY)
