"""Write deduplicated bars to a data lake partitioned by instrument, timeframe and UTC day."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct

from wickline.files import HadoopFileSystem
from wickline.functions.lake_paths import (
    DATA_SUFFIX,
    DATE_PARTITION_COLUMNS,
    PARTITION_KEYS,
    encode_partition_value,
    is_data_file,
    path_segment,
)
from wickline.functions.times import utc_date_parts
from wickline.operators.frames import collect_at_most
from wickline.operators.joins import broadcast_if_small
from wickline.schemas import (
    BAR_KEY_SCHEMA,
    BAR_VALUES_SCHEMA,
    CANDLE_KEY,
    INT,
    LAKE_ROWS_SCHEMA,
    LONG,
    OHLCV_COLUMNS,
    SERIES_KEY,
    schema,
)
from wickline.session import checkpointed, get_parallelism
from wickline.sources.history import (
    PAGE_ORDER,
    get_timestamped_bars,
    get_bars_missing_timestamp,
)
from wickline.sources.lake import FILE_ORDER, lake_rows_to_bars, lake_time_ms
from wickline.sources.lake_files import read_files, list_table_files
from wickline.storage.small_files import append_partitioned
from wickline.storage.tables import IdempotentAppendTable
from wickline.storage.upsert import MAX_LISTED_FOLDERS, UpsertTable

# A bar and its lineage: its position on a backfill page, or the number of source rows it was deduplicated from.
PAGED_BARS_SCHEMA = schema(
    BAR_KEY_SCHEMA, BAR_VALUES_SCHEMA, fetched_ms=LONG, page_id=LONG, position=INT
)
LAKE_BARS_SCHEMA = schema(PAGED_BARS_SCHEMA, copies=LONG)


def _series_partition_columns() -> dict[str, Column]:
    return {
        PARTITION_KEYS[level]: encode_partition_value(level) for level in SERIES_KEY
    }


def append_history(history: DataFrame, root: str) -> None:
    """Append the bars from `merge_backfills`, with all their columns, to a lake that any tool may have written.

    Existing files are not modified. Previously appended bars are skipped, so this is idempotent, even after a failure.
    """
    spark = history.sparkSession
    partition_columns = list(PARTITION_KEYS.values())
    bars = checkpointed(history.withColumns(_series_partition_columns()))
    symbol_dirs = {
        name
        for name in HadoopFileSystem(spark, root).names(root)
        if name.startswith(f"{partition_columns[0]}=")
    }
    if (
        symbol_dirs
        and (
            incoming_symbols := collect_at_most(
                bars.select(partition_columns[0]).distinct(), MAX_LISTED_FOLDERS
            )
        )
        is not None
    ):
        symbol_dirs &= {
            f"{partition_columns[0]}={name}" for (name,) in incoming_symbols
        }
    if symbol_dirs:
        join_keys = [*SERIES_KEY, "id"]
        reader = spark.read.options(
            recursiveFileLookup=True, pathGlobFilter=f"*{DATA_SUFFIX}"
        )
        existing_keys = reader.schema(bars.select(*join_keys).schema).parquet(
            *(f"{root}/{name}" for name in symbol_dirs)
        )
        bars = bars.join(existing_keys, join_keys, "left_anti")
    partitioned_bars = bars.repartition(
        get_parallelism(spark), *partition_columns
    ).sortWithinPartitions(*partition_columns, "id")
    append_partitioned(partitioned_bars, root, partition_columns)


class BarLake(UpsertTable):
    """Partitioned table of bars. Directory names are ASCII-encoded; the data files store the original values."""

    def __init__(self, spark: SparkSession, path: str):
        partition_columns = _series_partition_columns() | utc_date_parts("open_time")
        super().__init__(spark, path, LAKE_BARS_SCHEMA, CANDLE_KEY, partition_columns)

    def add_pages(self, pages: DataFrame, quarantine_path: str) -> None:
        """Upsert bars from backfill pages, keeping the most recently fetched version regardless of arrival order."""
        IdempotentAppendTable(
            self.spark, quarantine_path, PAGED_BARS_SCHEMA, PAGE_ORDER
        ).append(get_bars_missing_timestamp(pages))
        self.upsert(get_timestamped_bars(pages), PAGE_ORDER)

    def add_lake_rows(self, lake_rows: DataFrame, quarantine_path: str) -> None:
        """Upsert rows from another lake's data files, regardless of which date partitions they were stored in."""
        rows_missing_timestamp = lake_rows.filter(
            is_data_file("file_path") & lake_time_ms().isNull()
        )
        IdempotentAppendTable(
            self.spark, quarantine_path, LAKE_ROWS_SCHEMA, FILE_ORDER
        ).append(rows_missing_timestamp)
        timestamped_bars = lake_rows_to_bars(lake_rows).filter(
            col("open_time").isNotNull()
        )
        deduplicated = timestamped_bars.groupBy(*CANDLE_KEY).agg(
            max_by(struct(*OHLCV_COLUMNS), struct(*FILE_ORDER)).alias("bar"),
            count("*").alias("copies"),
        )
        self.upsert(deduplicated.select(*CANDLE_KEY, "bar.*", "copies"))

    def read_with_days(self) -> DataFrame:
        """Read all bars with their date partition columns. Intended for full scans: filters may not prune partitions.

        On a mounted file system, tasks list and read the files, so the driver need not track every day partition.
        """
        root = self.files.qualified(self.path)
        can_read_directly = (
            self.files.is_mounted()
            and self.exists()
            and self._unpublished_copy() is None
        )
        if (
            not can_read_directly
            or (paths := list_table_files(self.spark, root)) is None
        ):
            return self.read_with_folders().select(
                *self.schema.names, *DATE_PARTITION_COLUMNS
            )
        date_columns = (
            path_segment("_path", level).try_cast("int").alias(level)
            for level in DATE_PARTITION_COLUMNS
        )
        return read_files(paths, root, self.schema).select(
            *self.schema.names, *date_columns
        )

    def day_summary(self) -> DataFrame:
        """Return the bar count, time range, price range and total volume of each day partition."""
        daily_groups = self.read_with_days().groupBy(
            *SERIES_KEY, *DATE_PARTITION_COLUMNS
        )
        return daily_groups.agg(
            count("*").alias("bars"),
            F.min("open_time").alias("first_ms"),
            F.max("open_time").alias("last_ms"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
            F.sum("volume").alias("volume"),
        )

    def _apply(
        self, incoming: DataFrame, existing: DataFrame, precedence: Sequence[str]
    ) -> None:
        """Upsert existing partitions and append new ones, which have no data at risk. A rerun merges with any partial write."""
        existing_partitions = checkpointed(
            existing.select(self._folder_digest().alias("_held")).distinct()
        )
        join_condition = self._folder_digest() == col("_held")
        partition_lookup = broadcast_if_small(existing_partitions)
        if not existing_partitions.isEmpty():
            super()._apply(
                incoming.join(partition_lookup, join_condition, "left_semi"),
                existing,
                precedence,
            )
        self._append(
            self._merge(
                self._initial_rows(),
                incoming.join(partition_lookup, join_condition, "left_anti"),
                precedence,
            )
        )

    def _write_folders(self, df: DataFrame) -> None:
        if self.files.holds_data(self.path):
            super()._write_folders(df)
        else:
            self._append(df)

    def _append(self, df: DataFrame) -> None:
        append_partitioned(
            df.sortWithinPartitions(*self._layout), self.path, list(self.folders)
        )
