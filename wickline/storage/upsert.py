"""Upserts on a partitioned Parquet table, using dynamic partition overwrite."""

import uuid
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, xxhash64
from pyspark.sql.types import StructType

from wickline.operators.frames import collect_at_most, conform_to_schema, empty, stack
from wickline.operators.joins import skew_join
from wickline.operators.ranking import deduplicate_by_precedence
from wickline.session import checkpointed, get_parallelism
from wickline.storage.tables import Table, create_isolated_writer, write_table

# Maximum number of affected partitions to list in the scan's partition filter; above this, a join is used.
MAX_LISTED_FOLDERS = 50_000

# The directory name that Spark uses for a null partition value.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class UpsertTable(Table):
    """A partitioned table whose upserts rewrite only the affected partitions.

    Spark overwrites a partition by deleting it and moving the new one in, so a crash in between would lose data.
    Merged partitions are therefore written to a staging directory first. After a crash, readers use the staged
    partitions, and the next writer publishes them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        folders: dict[str, Column],
        initial: DataFrame | None = None,
    ):
        """`folders` maps partition columns to expressions over the key, whose values must be valid in directory names.

        A table that does not exist yet reads as `initial`, and its first upsert persists those rows.
        """
        super().__init__(spark, path, schema, key)
        self.folders = folders
        self.initial = initial
        self._layout = [*folders, *key]
        self._staging = f"{self.path}/_staging"
        self._first_write_marker = f"{self.path}/_FIRST_WRITE"

    def exists(self) -> bool:
        return not self.files.exists(self._first_write_marker) and (
            super().exists() or bool(self._unpublished_copy())
        )

    def create(self) -> None:
        if self.initial is not None and not self.exists():
            self.upsert(empty(self.spark, self.schema))
        super().create()

    def read(self) -> DataFrame:
        return self.read_with_folders().drop(*self.folders)

    def read_with_folders(self) -> DataFrame:
        """Read the table with its partition columns. Filtering on them enables partition pruning."""
        if not self.exists():
            return self._initial_rows()
        existing = self._read_filed(self.path)
        if (staging_dir := self._unpublished_copy()) is None:
            return existing
        staged = self._read_filed(staging_dir)
        return stack(
            staged,
            existing.join(
                staged.select(*self.folders).distinct(), list(self.folders), "left_anti"
            ),
        )

    def upsert(self, rows: DataFrame, precedence: Sequence[str] = ()) -> None:
        """Insert new keys and fully replace existing rows, even with nulls. Create the table if it does not exist.

        The row with the highest values in the `precedence` columns wins; ties go to the incoming row.
        """
        self._finish_stopped_upsert()
        # Reduce hot keys with many versions before any shuffle, as the merge's range partitioning cannot split a key.
        incoming = self._filed(
            deduplicate_by_precedence(rows, self.key, precedence or self.key)
        )
        if not self.exists():
            self._write_first(self._merge(self._initial_rows(), incoming, precedence))
            return
        # The partitions read must match the partitions rewritten, so the input must not change in between.
        incoming = checkpointed(incoming)
        existing = self._stored_beside(incoming)
        if existing is not None:
            self._apply(incoming, existing, precedence)

    def foresee(self, rows: DataFrame) -> DataFrame:
        """Preview an upsert: return the keys of `rows` with the `action` it would take, `inserted` or `replaced`."""
        existing = self.read().select(*self.key, lit("replaced").alias("action"))
        return checkpointed(
            rows.select(*self.key)
            .join(existing, self.key, "left")
            .fillna({"action": "inserted"})
        )

    def _apply(
        self, incoming: DataFrame, existing: DataFrame, precedence: Sequence[str]
    ) -> None:
        self._replace_folders(self._merge(existing, incoming, precedence))

    def _folder_digest(self) -> Column:
        """Hash the partition columns. A collision only causes an unaffected partition to be rewritten unchanged."""
        return xxhash64(*self.folders)

    def _unpublished_copy(self) -> str | None:
        for name in self.files.names(self._staging):
            staging_dir = f"{self._staging}/{name}"
            if self.files.exists(f"{staging_dir}/_COMPLETE") and not self.files.exists(
                f"{staging_dir}/_PUBLISHED"
            ):
                return staging_dir
        return None

    def _finish_stopped_upsert(self) -> None:
        """Recover an interrupted upsert. An earlier run owns the staged data, so it is marked published, not deleted."""
        if (staging_dir := self._unpublished_copy()) is not None:
            self._write_folders(self._read_filed(staging_dir))
            self.files.touch(f"{staging_dir}/_PUBLISHED")

    def _read_filed(self, root: str, *partition_paths: str) -> DataFrame:
        return (
            self.spark.read.schema(self._filed_schema)
            .option("basePath", root)
            .parquet(*(partition_paths or [root]))
        )

    @cached_property
    def _filed_schema(self) -> StructType:
        return empty(self.spark, self.schema).withColumns(self.folders).schema

    def _filed(self, rows: DataFrame) -> DataFrame:
        return conform_to_schema(rows, self.schema).withColumns(self.folders)

    def _initial_rows(self) -> DataFrame:
        return (
            empty(self.spark, self._filed_schema)
            if self.initial is None
            else self._filed(self.initial)
        )

    def _stored_beside(self, incoming: DataFrame) -> DataFrame | None:
        """Read the existing rows of the partitions affected by `incoming`, or return None if it is empty.

        Only the affected top-level directories are listed, so the cost does not grow with the rest of the table.
        """
        partition_hash = self._folder_digest().alias("_folder")
        top_level_col = self._layout[0]
        affected = incoming.select(partition_hash, top_level_col).distinct()
        partitions = collect_at_most(affected, MAX_LISTED_FOLDERS)
        if partitions is None:
            existing = self._read_filed(self.path).select("*", partition_hash)
            return skew_join(
                existing,
                affected.drop(top_level_col),
                ["_folder"],
                self.key,
                "left_semi",
            ).drop("_folder")
        if not partitions:
            return None
        affected_dirs = {f"{top_level_col}={value}" for _, value in partitions}
        partition_paths = [
            f"{self.path}/{name}"
            for name in self.files.names(self.path)
            if name in affected_dirs
        ]
        if not partition_paths:
            return empty(self.spark, self._filed_schema)
        hash_literals = ", ".join(f"{hash_value}L" for hash_value, _ in partitions)
        pruned = self._read_filed(self.path, *partition_paths).select(
            "*", partition_hash
        )
        return pruned.filter(f"_folder IN ({hash_literals})").drop("_folder")

    def _merge(
        self, existing: DataFrame, incoming: DataFrame, precedence: Sequence[str]
    ) -> DataFrame:
        """Return the highest-precedence row for each key, using a single range shuffle.

        Range partitioning co-locates rows with the same key, spreads a large table partition across tasks, and gives
        each file a narrow key range for data skipping.
        """
        combined = stack(existing, incoming.withColumn("_incoming", lit(True)))
        repartitioned = combined.repartitionByRange(
            get_parallelism(self.spark), *self._layout
        )
        return deduplicate_by_precedence(
            repartitioned, self._layout, [*precedence, "_incoming"]
        ).drop("_incoming")

    def _write_first(self, merged: DataFrame) -> None:
        """Write the initial load without staging, as no data is at risk. A marker hides the table until it completes."""
        self.files.touch(self._first_write_marker)
        self._write_folders(merged)
        self.files.remove(self._first_write_marker)
        super().create()

    def _replace_folders(self, merged: DataFrame) -> None:
        staging_dir = f"{self._staging}/{uuid.uuid4().hex}"
        staged = write_table(merged, staging_dir)
        self.files.touch(f"{staging_dir}/_COMPLETE")
        self._write_folders(staged)
        # Remove the marker first, so that a partially deleted staging directory is never treated as complete.
        self.files.remove(f"{staging_dir}/_COMPLETE")
        self.files.remove(staging_dir)

    def _write_folders(self, rows: DataFrame) -> None:
        # On an empty table, append moves whole directory trees into place, whereas overwrite moves each partition.
        mode = "overwrite" if self.files.holds_data(self.path) else "append"
        writer = create_isolated_writer(rows.sortWithinPartitions(*self._layout), mode)
        writer.option("partitionOverwriteMode", "dynamic").partitionBy(
            *self.folders
        ).parquet(self.path)

    def _home_of_empty_file(self) -> str:
        return "/".join(
            [self.path, *(f"{name}={HIVE_DEFAULT_PARTITION}" for name in self.folders)]
        )
