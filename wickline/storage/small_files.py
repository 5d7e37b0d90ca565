"""Appending to a table that has a great many small partition folders.

On a mounted file system, Hadoop starts a process for every file and folder that it creates, and the driver then moves
them into place one by one. That costs many times more than writing a day of bars, so there the tasks use Arrow.
"""

import uuid
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit

from wickline.files import HadoopFileSystem
from wickline.functions.lake_paths import DATA_SUFFIX
from wickline.session import register_pickle_by_value
from wickline.sources.lake_files import resolve_filesystem
from wickline.storage.tables import create_isolated_writer
from wickline.storage.upsert import HIVE_DEFAULT_PARTITION

register_pickle_by_value(__name__)


def append_partitioned(rows: DataFrame, root: str, folders: Sequence[str]) -> None:
    """Add `rows` as new files under `key=value` folders. A stop may leave some of the files, but never part of one.

    The rows must be partitioned by their values, so that a repeated task writes the same files again, and sorted by
    the `folders` within each partition. The values of those columns must be fit for folder names.
    """
    files = HadoopFileSystem(rows.sparkSession, root)
    if not files.is_mounted():
        create_isolated_writer(rows, "append").partitionBy(*folders).parquet(root)
        return
    values = {
        name: coalesce(col(name).cast("string"), lit(HIVE_DEFAULT_PARTITION))
        for name in folders
    }
    levels = (concat(lit(f"{name}="), value) for name, value in values.items())
    filed = rows.withColumn("_folder", concat_ws("/", *levels)).drop(*folders)
    files.make_folder(root)
    filed.mapInArrow(
        partial(_write_files, files.qualified(root), uuid.uuid4().hex), "path string"
    ).collect()
    files.touch(f"{root}/_SUCCESS")


def _write_files(
    root: str, write_id: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    (system, base), task = resolve_filesystem(root), TaskContext.get()
    name = f"part-{task.partitionId():05}-{write_id}{DATA_SUFFIX}"
    for folder, runs in groupby(_split_batches_by_partition(batches), itemgetter(0)):
        draft, (_, first) = f"{base}/{folder}/.{name}.{task.taskAttemptId()}.tmp", next(
            runs
        )
        system.create_dir(f"{base}/{folder}")
        with pq.ParquetWriter(
            draft, first.schema, filesystem=system, store_schema=False
        ) as writer:
            writer.write_batch(first)
            for _, rows in runs:
                writer.write_batch(rows)
        system.move(draft, f"{base}/{folder}/{name}")
    yield from ()


def _split_batches_by_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        runs = pc.run_end_encode(batch["_folder"])
        rows = batch.select(batch.schema.names[:-1])
        for folder, (start, end) in zip(
            runs.values.to_pylist(), pairwise([0, *runs.run_ends.to_pylist()])
        ):
            yield folder, rows[start:end]
