"""Jobs that write, compact and analyse bar files in the data lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wickline.analytics import lake_reports
from wickline.functions.lake_paths import DATE_PARTITION_COLUMNS, path_metadata
from wickline.functions.times import utc_clock_parts
from wickline.plans.snapshot import resolve_job_home
from wickline.schemas import CANDLE_KEY, OHLCV_COLUMNS
from wickline.sources.lake import FILE_ORDER, lake_time_ms
from wickline.sources.tables import read_table
from wickline.storage.bar_lake import BarLake


def lake_write(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Write the backfilled bars to the lake and return a summary of each of its daily partitions."""
    home = resolve_job_home(spark, home, "lake")
    lake = BarLake(spark, f"{home}/lake")
    lake.add_pages(read_table(spark, data_dir, "history_pages"), f"{home}/undated_bars")
    return lake.day_summary().withColumnRenamed("symbol", "pair")


def lake_compaction(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Compact overlapping, mixed-schema files into a deduplicated lake with one schema, partitioned by UTC date."""
    home = resolve_job_home(spark, home, "compaction")
    lake = BarLake(spark, f"{home}/compacted_lake")
    lake.add_lake_rows(read_table(spark, data_dir, "lake_rows"), f"{home}/undated_rows")
    return lake.read_with_days().select(
        *CANDLE_KEY, *OHLCV_COLUMNS, *DATE_PARTITION_COLUMNS, "copies"
    )


def lake_file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lake file's time range and its counts of rows with no timestamp or in the wrong partition."""
    return lake_reports.file_catalog(read_table(spark, data_dir, "lake_rows"))


def lake_research_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest indicators and the price quartiles for every series in the lake."""
    return lake_reports.research_report(read_table(spark, data_dir, "lake_rows"))


def hourly_return_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each lake series' returns and volume by hour of day."""
    return lake_reports.hourly_profile(read_table(spark, data_dir, "lake_rows"))


def unified_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lake row's timestamp, coalesced from the available time columns, with its hour and minute."""
    timestamped_df = read_table(spark, data_dir, "lake_rows").select(
        *FILE_ORDER, lake_time_ms().alias("time_ms")
    )
    return timestamped_df.withColumns(utc_clock_parts(col("time_ms"))).drop("time_ms")


def lake_path_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lake row with the symbol, timeframe and date parsed from its file path."""
    return (
        read_table(spark, data_dir, "lake_rows")
        .select(*FILE_ORDER)
        .withColumns(path_metadata("file_path"))
    )
