"""Discover a lake's data files and group those that can be read together.

Spark tasks list directories and read Parquet footers through Arrow file systems. Spark's built-in listing cannot
match patterns against decoded partition values, and it skips files whose names start with `_` or `.`.
"""

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from fnmatch import fnmatchcase
from functools import partial
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wickline.functions.lake_paths import (
    DATA_SUFFIX,
    PARTITION_KEYS,
    decode_partition_value,
)
from wickline.schemas import LONG, TEXT, schema
from wickline.session import register_pickle_by_value, get_parallelism, written

register_pickle_by_value(__name__)

# Matches paths that Spark's file sources would skip as hidden or interpret as a glob or URI.
SPARK_UNREADABLE_PATH_REGEX = r"/[_.][^/]*$|[*?\[\]{}\\:]"

# The types that Spark reads unsigned integers as.
UNSIGNED_TO_SIGNED_TYPES = {
    "uint8": pa.int16(),
    "uint16": pa.int32(),
    "uint32": pa.int64(),
    "uint64": pa.decimal128(20),
}

FILE_LISTING_SCHEMA = (
    "path string, size long, schema binary, hidden boolean, keyed boolean"
)

# Spark's Parquet scan prunes columns and row groups, but the driver handles every path, and opening a small file takes
# longer than reading it with Arrow. Use it only for groups of a few files, or of a bounded number of large files.
FEW_FILES = 256
MAX_LISTED_FILES = 20_000
LARGE_FILE_BYTES = 1 << 20

# Approximate per-task limits when reading whole files.
FILES_PER_TASK = 500
BYTES_PER_TASK = 1 << 26

# One (partition key, glob pattern) pair per directory level.
PartitionLevels = Sequence[tuple[str, str]]


@dataclass(frozen=True)
class PartitionPatterns:
    """A case-sensitive glob for each partition level, matched against the full decoded partition value."""

    symbol: str = "*"
    timeframe: str = "*"
    year: str = "*"
    month: str = "*"
    day: str = "*"


class FileGroup(NamedTuple):
    """Files that share a `schema`. `keyed` is true if they are in Hive-style `key=value` directories.

    `paths` is a list if the files suit Spark's Parquet scan, and otherwise a DataFrame to pass to `read_files`.
    """

    paths: list[str] | DataFrame
    schema: pa.Schema
    keyed: bool


def list_file_groups(
    spark: SparkSession, root: str, patterns: PartitionPatterns
) -> list[FileGroup]:
    """List and group the data files in matching day partitions under a qualified `root`. Other partitions are pruned."""
    levels = list(zip(PARTITION_KEYS.values(), astuple(patterns)))
    if (month_dirs := _list_month_dirs(spark, root, levels)) is None:
        return []
    files = month_dirs.mapInArrow(
        partial(_collect_file_metadata, root, levels[-1:]), FILE_LISTING_SCHEMA
    )
    files = written(
        files.withColumn("group", xxhash64("schema", "hidden", "keyed")).hint(
            "rebalance", "group"
        )
    )
    aggregates = (
        count("*").alias("files"),
        F.sum("size").alias("size"),
        F.min("path").alias("first"),
    )
    groups = (
        files.groupBy("group", "schema", "hidden", "keyed").agg(*aggregates).collect()
    )
    native_scan_paths = {
        group.group: [] for group in groups if _can_use_native_scan(group)
    }
    for group_id, path in sorted(
        files.where(col("group").isin(list(native_scan_paths)))
        .select("group", "path")
        .collect()
    ):
        native_scan_paths[group_id].append(path)

    def get_group_paths(group: Row) -> list[str] | DataFrame:
        if group.group in native_scan_paths:
            return native_scan_paths[group.group]
        num_tasks = math.ceil(
            max(group.files / FILES_PER_TASK, group.size / BYTES_PER_TASK)
        )
        return (
            files.where(col("group") == group.group)
            .select("path")
            .repartition(min(num_tasks, group.files))
        )

    return [
        FileGroup(
            get_group_paths(group),
            pa.ipc.read_schema(pa.py_buffer(group.schema)),
            group.keyed,
        )
        for group in sorted(groups, key=lambda group: group.first)
    ]


def list_table_files(spark: SparkSession, root: str) -> DataFrame | None:
    """List the `path` of each non-hidden file in the day partitions of a qualified `root`, or None if it has no partitions."""
    levels = [(key, "*") for key in PARTITION_KEYS.values()]
    month_dirs = _list_month_dirs(spark, root, levels)
    return (
        None
        if month_dirs is None
        else month_dirs.mapInArrow(
            partial(_list_visible_files, root, levels[-1:]), "path string"
        )
    )


def read_files(paths: DataFrame, root: str, file_schema: StructType) -> DataFrame:
    """Read each `path` under a qualified `root` with `file_schema`, adding the file path (`_path`) and row index (`_place`)."""
    output_schema = schema(file_schema, _path=TEXT, _place=LONG)
    return paths.mapInArrow(
        partial(_read_file_batches, root, to_arrow_schema(output_schema)), output_schema
    )


def resolve_filesystem(qualified_path: str) -> tuple[FileSystem, str]:
    """Resolve a qualified Hadoop path to an Arrow file system and the path within it."""
    scheme, _, rest = qualified_path.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def _can_use_native_scan(group: Row) -> bool:
    max_files = (
        MAX_LISTED_FILES if group.size >= group.files * LARGE_FILE_BYTES else FEW_FILES
    )
    return not group.hidden and group.files <= max_files


def _list_month_dirs(
    spark: SparkSession, root: str, levels: PartitionLevels
) -> DataFrame | None:
    """Return the matching month directories in a `folder` column, or None if no symbol matches."""
    fs, base_path = resolve_filesystem(root)
    symbol_dirs = list(_find_matching_dirs(fs, base_path, levels[:1]))
    if not symbol_dirs:
        return None
    dirs_df = spark.createDataFrame(pa.table({"folder": symbol_dirs})).repartition(
        min(get_parallelism(spark), len(symbol_dirs))
    )
    # Repartition the month directories to avoid skew, since one symbol may have most of the files.
    return dirs_df.mapInArrow(
        partial(_expand_partition_dirs, root, levels[1:-1]), "folder string"
    ).repartition(get_parallelism(spark))


def _read_file_batches(
    root: str, placed: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    (fs, base_path), column_names = resolve_filesystem(root), placed.names
    for path in (path for batch in batches for path in batch["path"]):
        fs_path = base_path + path.as_py().removeprefix(root)
        with pq.ParquetFile(
            fs_path, filesystem=fs, coerce_int96_timestamp_unit="us"
        ) as file:
            row_offset = 0
            for file_batch in file.iter_batches(
                columns=column_names[:-2], use_threads=False
            ):
                columns_by_name = dict(zip(file_batch.schema.names, file_batch.columns))
                data_columns = (
                    (
                        columns_by_name[name]
                        if name in columns_by_name
                        else pa.nulls(len(file_batch))
                    )
                    for name in column_names[:-2]
                )
                columns = [
                    *data_columns,
                    pa.repeat(path, len(file_batch)),
                    pa.array(np.arange(row_offset, row_offset + len(file_batch))),
                ]
                yield pa.RecordBatch.from_arrays(columns, schema=placed)
                row_offset += len(file_batch)


def _list_entries(fs: FileSystem, folder: str, kind: FileType) -> Iterator[FileInfo]:
    return (
        entry
        for entry in fs.get_file_info(FileSelector(folder, allow_not_found=True))
        if entry.type == kind
    )


def _find_matching_dirs(
    fs: FileSystem, folder: str, levels: PartitionLevels
) -> Iterator[str]:
    (key, pattern), *remaining_levels = levels
    for entry in _list_entries(fs, folder, FileType.Directory):
        if fnmatchcase(decode_partition_value(entry.base_name, key), pattern):
            yield from (
                _find_matching_dirs(fs, entry.path, remaining_levels)
                if remaining_levels
                else [entry.path]
            )


def _expand_partition_dirs(
    root: str, levels: PartitionLevels, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, _ = resolve_filesystem(root)
    for batch in batches:
        matching_dirs = [
            path
            for folder in batch["folder"].to_pylist()
            for path in _find_matching_dirs(fs, folder, levels)
        ]
        yield pa.record_batch({"folder": pa.array(matching_dirs, pa.string())})


def _list_visible_files(
    root: str, levels: PartitionLevels, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, base_path = resolve_filesystem(root)
    for day_dirs in _expand_partition_dirs(root, levels, batches):
        entries = (
            entry
            for day_dir in day_dirs["folder"].to_pylist()
            for entry in _list_entries(fs, day_dir, FileType.File)
        )
        relative_paths = (entry.path.removeprefix(base_path) for entry in entries)
        paths = [
            root + relative_path
            for relative_path in relative_paths
            if not re.search("/[_.]", relative_path)
        ]
        yield pa.record_batch({"path": pa.array(paths, pa.string())})


def _collect_file_metadata(
    root: str, levels: PartitionLevels, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, base_path = resolve_filesystem(root)
    for day_dirs in _expand_partition_dirs(root, levels, batches):
        files = [
            {
                "path": root + entry.path.removeprefix(base_path),
                "size": entry.size,
                "schema": _read_file_schema(fs, entry.path).serialize().to_pybytes(),
                "hidden": bool(re.search(SPARK_UNREADABLE_PATH_REGEX, entry.path)),
                "keyed": day_dir.rpartition("/")[2].startswith(
                    f"{PARTITION_KEYS['day']}="
                ),
            }
            for day_dir in day_dirs["folder"].to_pylist()
            for entry in _list_entries(fs, day_dir, FileType.File)
            if entry.base_name.endswith(DATA_SUFFIX)
        ]
        if files:
            yield pa.RecordBatch.from_pylist(files)


def _read_file_schema(fs: FileSystem, path: str) -> pa.Schema:
    """Read a file's schema using the types Spark would infer, except that timestamps keep their unit."""
    with pq.ParquetFile(path, filesystem=fs) as file:
        int96_columns = {
            column.path for column in file.schema if column.physical_type == "INT96"
        }
        column_types = {
            field.name: field.type
            for field in file.schema_arrow
            if field.type != pa.null()
        }
    for name, data_type in column_types.items():
        data_type = (
            data_type.value_type if pa.types.is_dictionary(data_type) else data_type
        )
        column_types[name] = (
            pa.timestamp("us", "UTC")
            if name in int96_columns
            else UNSIGNED_TO_SIGNED_TYPES.get(str(data_type), data_type)
        )
    return pa.schema(column_types)
