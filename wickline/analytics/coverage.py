"""Approximate distinct counts of the bars delivered by overlapping polls."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    xxhash64,
)

from wickline.functions.positional import bar_field
from wickline.functions.times import utc_date

# A sketch has 2**14 registers: at most 16 KB, with a standard error under 1%.
HLL_PRECISION_BITS = 14
ALL_DAYS = "all"


def daily_sketches(polls: DataFrame) -> DataFrame:
    """Return the delivered bar count and a HyperLogLog sketch of the bar keys per timeframe and UTC fetch date."""
    bars = polls.withColumn("bar", explode("bars")).withColumn(
        "open_time", bar_field("bar", "open_time")
    )
    by_day = bars.filter(col("open_time").isNotNull()).groupBy(
        "timeframe", utc_date("fetched_ms").alias("fetch_day")
    )
    return by_day.agg(
        count("*").alias("delivered_bars"),
        hll_sketch_agg(
            xxhash64("pair", "timeframe", "open_time"), HLL_PRECISION_BITS
        ).alias("sketch"),
    )


def estimate_coverage(sketches: DataFrame) -> DataFrame:
    """Merge sketches into delivered and estimated distinct bar counts per timeframe, by day and for `all` days."""
    with_rollup = sketches.withColumn(
        "fetch_day", explode(array(col("fetch_day").cast("string"), lit(ALL_DAYS)))
    )
    return with_rollup.groupBy("timeframe", "fetch_day").agg(
        F.sum("delivered_bars").alias("delivered_bars"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_bars"),
    )
