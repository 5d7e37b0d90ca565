"""Merge-on-read upserts whose cost scales with the changes, for tables with large partitions and small updates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    input_file_name,
    lead,
    lit,
    struct,
    xxhash64,
)

from wickline.operators.frames import stack
from wickline.operators.joins import broadcast_if_small
from wickline.session import checkpointed
from wickline.storage.tables import create_isolated_writer
from wickline.storage.upsert import UpsertTable

# A partition is compacted to its current rows once a third of its rows are superseded, or once it has this
# many files averaging fewer than `SMALL_FILE_ROWS` rows.
MAX_SMALL_FILES = 64
SMALL_FILE_ROWS = 100_000

# Maximum number of partitions compacted per upsert. Changes to any others are appended as new files for now.
MAX_REWRITTEN_PARTITIONS = 1_000


class VersionedTable(UpsertTable):
    """A table whose upserts skip no-op rows and append the rest with their key's next `version`.

    The schema must include an integer `version` column, which is null in a key's first row. Reads filter out
    superseded rows; external tools must select the highest version per key.
    """

    def read_with_folders(self) -> DataFrame:
        return self._current(self._all_versions())

    def _all_versions(self) -> DataFrame:
        return super().read_with_folders()

    def _current(self, rows: DataFrame) -> DataFrame:
        """Filter out superseded rows. Parquet statistics let the lookup of newer versions skip files without any."""
        superseded = rows.filter(col("version") > 0).select(
            *self.key, (col("version") - 1).alias("version")
        )
        versioned = rows.fillna({"version": 0})
        return versioned.join(
            broadcast_if_small(superseded), [*self.key, "version"], "left_anti"
        ).drop("version")

    def _apply(
        self, incoming: DataFrame, existing: DataFrame, precedence: Sequence[str]
    ) -> None:
        """Write the changes, compacting where needed. After a partial write, a retry adds only the missing rows."""
        matched = existing.join(
            broadcast_if_small(incoming.select(*self.key)), self.key, "left_semi"
        )
        changes = checkpointed(self._changes(incoming, matched, precedence))
        partitions_to_compact = self._worn_folders(existing, changes)
        needs_compaction = self._folder_digest().isin(partitions_to_compact)
        if partitions_to_compact:
            compacted = self._merge(
                existing.filter(needs_compaction),
                changes.filter(needs_compaction),
                ["version"],
            )
            self._replace_folders(
                compacted.withColumn("version", lit(None).cast("int"))
            )
        to_append = (
            changes.filter(~needs_compaction)
            .hint("rebalance", *self.folders)
            .sortWithinPartitions(*self._layout)
        )
        create_isolated_writer(to_append, "append").partitionBy(*self.folders).parquet(
            self.path
        )

    def _changes(
        self, incoming: DataFrame, existing: DataFrame, precedence: Sequence[str]
    ) -> DataFrame:
        """Return incoming rows that have a new key, or differ from the current row with equal or higher precedence."""
        newest_first = Window.partitionBy(*self.key).orderBy(
            desc("_incoming"), desc("version")
        )
        values = struct(
            *(name for name in self.schema.names if name not in (*self.key, "version"))
        )
        rank = struct(*(precedence or self.key))
        current = struct(
            values.alias("values"),
            rank.alias("rank"),
            coalesce("version", lit(0)).alias("version"),
        )
        combined = stack(existing, incoming.withColumn("_incoming", lit(True)))
        with_current = combined.withColumn(
            "_current", lead(current).over(newest_first)
        ).filter("_incoming")
        is_update = (rank >= col("_current.rank")) & (values != col("_current.values"))
        changes = with_current.filter(col("_current").isNull() | is_update)
        return changes.withColumn("version", col("_current.version") + 1).select(
            *incoming.columns
        )

    def _worn_folders(self, existing: DataFrame, changes: DataFrame) -> list[int]:
        """Return the hashes of the changed partitions that need compaction."""
        partition_hash = self._folder_digest().alias("folder")
        file_hash = xxhash64(input_file_name()).alias("file")
        rows = stack(
            existing.select(partition_hash, "version", file_hash),
            changes.select(partition_hash, "version"),
        )
        file_stats = rows.groupBy("folder", "file").agg(
            count("*").alias("rows"), count("version").alias("replaced")
        )
        file_count = count("*")
        row_count = F.sum("rows")
        is_fragmented = (file_count >= MAX_SMALL_FILES) & (
            row_count < file_count * SMALL_FILE_ROWS
        )
        needs_compaction = (count("file") < file_count) & (
            is_fragmented | (3 * F.sum("replaced") >= row_count)
        )
        partitions_to_compact = (
            file_stats.groupBy("folder")
            .agg(needs_compaction.alias("due"))
            .filter("due")
        )
        return [
            row.folder for row in partitions_to_compact.take(MAX_REWRITTEN_PARTITIONS)
        ]
