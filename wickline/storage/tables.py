"""Parquet tables with a declared schema and a writer-enforced unique key. Concurrent writers are not supported."""

import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col
from pyspark.sql.types import StructType

from wickline.files import HadoopFileSystem
from wickline.operators.frames import conform_to_schema, empty
from wickline.operators.joins import broadcast_if_small
from wickline.session import checkpointed

# Append-only tables up to this size are joined in full, without pre-filtering.
SHORT_LOG_BYTES = 8 * 2**20


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` as a new table and read it back. An existing table is never overwritten."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def create_isolated_writer(rows: DataFrame, mode: str) -> DataFrameWriter:
    """Create a writer with its own temporary directory.

    By default, all writes to a path share one, so a write would also commit files left behind by a killed job.
    """
    return rows.write.mode(mode).option(
        "mapreduce.job.application.attempt.id", secrets.randbits(31)
    )


def require_columns(actual: StructType, expected: StructType, table_name: str) -> None:
    """Raise ValueError unless `actual` has every expected column with the expected type."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'absent')}"
        for field in expected
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise ValueError(
            f"{table_name} does not match its schema: {'; '.join(mismatches)}"
        )


class Table:
    """A table that reads as empty until it is written."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, key: Sequence[str]
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.key = list(key)
        self.files = HadoopFileSystem(spark, path)

    def exists(self) -> bool:
        """Return whether the table has been created or written."""
        return self.files.holds_data(self.path)

    def create(self) -> None:
        """Create an empty table with the declared schema if none exists, so that other tools can open it."""
        if not self.exists():
            create_isolated_writer(empty(self.spark, self.schema), "append").parquet(
                self._home_of_empty_file()
            )

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        if not self.exists():
            return empty(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path)

    def check_schema(self) -> None:
        """Raise if a declared column is missing from the stored files or has a different type."""
        if self.exists():
            require_columns(
                self.spark.read.parquet(self.path).schema, self.schema, self.path
            )

    def _home_of_empty_file(self) -> str:
        return self.path


class IdempotentAppendTable(Table):
    """An append-only table. Appends skip existing keys, so they are idempotent."""

    def unseen(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the table.

        To avoid shuffling a large table, the scan is limited to the incoming key range, which lets Parquet skip
        older files, and is then semi-joined to the incoming keys.
        """
        if not self.exists():
            return rows
        existing = self.read()
        if self.files.size(self.path) > SHORT_LOG_BYTES:
            rows = checkpointed(rows)
            key_ranges = rows.agg(
                *(array(F.min(name), F.max(name)) for name in self.key)
            ).first()
            for name, bounds in zip(self.key, key_ranges):
                existing = existing.filter(col(name).between(*bounds))
            existing = existing.join(
                broadcast_if_small(rows.select(*self.key)), self.key, "left_semi"
            )
        return rows.join(existing, self.key, "left_anti")

    def append(self, rows: DataFrame) -> None:
        """Append one row for each new key."""
        rows = conform_to_schema(rows, self.schema).dropDuplicates(self.key)
        if self.exists():
            rows = checkpointed(self.unseen(rows))
            if rows.isEmpty():
                return
        self._add(rows)

    def _add(self, rows: DataFrame) -> None:
        create_isolated_writer(rows, "append").parquet(self.path)
