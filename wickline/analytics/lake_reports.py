"""Data lake reports. Each takes the rows returned by `scan_lake`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    dayofmonth,
    max_by,
    month,
    when,
    year,
)

from wickline.functions.lake_paths import is_data_file, path_metadata, path_segment
from wickline.functions.numbers import nan_to_null, log_return, positive, all_present
from wickline.functions.times import utc_clock_parts, utc_date
from wickline.indicators import (
    adx,
    bollinger_bands,
    local_minimum,
    previous_value,
    rsi_zero_seeded,
    with_rolling,
)
from wickline.indicators.quantiles import price_quantiles
from wickline.indicators.trend import RANGE_COLUMNS
from wickline.schemas import CANDLE_KEY, SERIES_KEY
from wickline.session import checkpointed
from wickline.sources.lake import distinct_bars, lake_time_ms


def file_catalog(lake_rows: DataFrame) -> DataFrame:
    """Return each file's path metadata, time range, and counts of rows with no date or in the wrong date partition."""
    by_file_and_date = lake_rows.withColumn("time", lake_time_ms()).groupBy(
        "file_path", utc_date("time").alias("date")
    )
    daily_stats = by_file_and_date.agg(
        count("*").alias("rows"),
        F.min("time").alias("first_ms"),
        F.max("time").alias("last_ms"),
    )
    row_date = array(year("date"), month("date"), dayofmonth("date"))
    partition_date = array(
        *(
            path_segment("file_path", level).try_cast("int")
            for level in ("year", "month", "day")
        )
    )
    is_undated = col("date").isNull()
    return daily_stats.groupBy("file_path").agg(
        *(value.alias(name) for name, value in path_metadata("file_path").items()),
        is_data_file("file_path").alias("loadable"),
        F.sum("rows").alias("row_count"),
        F.sum(when(is_undated, col("rows")).otherwise(0)).alias("undated_rows"),
        F.min("first_ms").alias("first_ms"),
        F.max("last_ms").alias("last_ms"),
        F.sum(
            when(~is_undated & (row_date != partition_date), col("rows")).otherwise(0)
        ).alias("misfiled_rows"),
    )


def research_report(lake_rows: DataFrame) -> DataFrame:
    """Return each series' time range, indicator values at its last bar, local minimum count and price quartiles."""
    bars = checkpointed(
        distinct_bars(lake_rows, all_present(*RANGE_COLUMNS)).select(
            *CANDLE_KEY, *RANGE_COLUMNS
        )
    )
    with_indicators = with_rolling(
        bars, bollinger_bands(), local_minimum(), rsi_zero_seeded(), adx()
    )
    summary = with_indicators.groupBy(*SERIES_KEY).agg(
        count("*").alias("bars"),
        F.min("open_time").alias("first_ms"),
        F.max("open_time").alias("last_ms"),
        *(
            max_by(name, "open_time").alias(name)
            for name in ("close", "rsi", "adx", "bb_upper", "bb_lower")
        ),
        count_if("is_minimum").alias("minima"),
    )
    return summary.join(price_quantiles(bars).drop("observations"), list(SERIES_KEY))


def hourly_profile(lake_rows: DataFrame) -> DataFrame:
    """Return the rising bar count, mean absolute log return and mean volume per series and UTC hour of day."""
    bars = distinct_bars(lake_rows, positive("close")).select(
        *CANDLE_KEY, "close", "volume"
    )
    with_previous = bars.transform(previous_value()).filter(
        col("previous_close").isNotNull()
    )
    return with_previous.groupBy(
        *SERIES_KEY, utc_clock_parts("open_time")["hour"].alias("hour")
    ).agg(
        count("*").alias("bars"),
        count_if(col("close") > col("previous_close")).alias("rising"),
        avg(F.abs(log_return("close", "previous_close"))).alias("mean_abs_return"),
        avg(nan_to_null("volume")).alias("mean_volume"),
    )
