"""Shuffle integer columns as compressed bundles, for workloads with one row per token.

Stored as Spark rows, a corpus's n-grams are several times larger than the corpus. Each task therefore packs all its
entries for a shard into a single row. With very many shards these bundles would be tiny, so they are instead routed
to groups of shards and then redistributed within each group by a second shuffle.
"""

import math
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from wickline.llm.arrays import mix64, run_offsets
from wickline.llm.texts import map_batches, coalesce_arrays
from wickline.session import get_parallelism

BUNDLE_SCHEMA = "shard int, bundle array<binary>"

# Each task buffers this many entries before flushing, and each shard receives about half as many.
SHUFFLE_BUFFER_ENTRIES = 4_000_000
ENTRIES_PER_SHARD = 2_000_000

MAX_DIRECT_SHARDS = 4_096


def choose_shard_count(spark: SparkSession, entries: int) -> int:
    """Return a shard count large enough that each shard fits in task memory and every task gets one."""
    return max(math.ceil(entries / ENTRIES_PER_SHARD), get_parallelism(spark))


def encode_bundles(
    num_shards: int, shard_ids: np.ndarray, *columns: np.ndarray
) -> list:
    """Encode 64-bit columns as `BUNDLE_SCHEMA` rows, routed by `shard_ids`. A sorted first column compresses best."""
    if num_shards <= MAX_DIRECT_SHARDS:
        return _bundle_by_shard(shard_ids, *columns)
    # Each sender picks its own relay shard within a group, which balances the relay load across all shards.
    shard_ids = shard_ids.astype(np.int64)
    group_size = math.isqrt(num_shards)
    relay_offset = int(mix64(columns[0].view(np.uint64)).sum()) % group_size
    return _bundle_by_shard(
        (shard_ids - shard_ids % group_size + relay_offset) % num_shards,
        *columns,
        shard_ids,
    )


def map_shards(
    bundles_df: DataFrame,
    num_shards: int,
    func: Callable[..., Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Call `func` once per non-empty shard with its columns as signed integers. Row order is not guaranteed."""
    if num_shards > MAX_DIRECT_SHARDS:
        bundles_df = _shuffle_and_map(
            bundles_df,
            num_shards,
            lambda *columns: [_bundle_by_shard(columns[-1], *columns[:-1])],
            BUNDLE_SCHEMA,
        )
    return _shuffle_and_map(bundles_df, num_shards, func, schema)


def _bundle_by_shard(shard_ids: np.ndarray, *columns: np.ndarray) -> list:
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
    shard_offsets = run_offsets(shard_ids[order])
    compressor = zstandard.ZstdCompressor(level=1)
    bundles = []
    for start, end in pairwise(shard_offsets):
        first_column, *other_columns = (
            column[order[start:end]].view(np.int64) for column in columns
        )
        planes = [
            plane
            for column in (np.diff(first_column, prepend=0), *other_columns)
            for plane in _byte_planes(column)
        ]
        bundles.append([compressor.compress(plane.tobytes()) for plane in planes])
    return [shard_ids[order[shard_offsets[:-1]]].astype(np.int32), bundles]


def _shuffle_and_map(
    bundles_df: DataFrame,
    num_shards: int,
    func: Callable[..., Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    def process_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        decoded_bundles = (
            _decode_bundle(bundle.as_py())
            for batch in batches
            for bundle in batch["bundle"]
        )
        for columns in coalesce_arrays(decoded_bundles, sys.maxsize):
            yield from func(*columns)

    return map_batches(
        bundles_df.repartitionById(num_shards, "shard"), process_shard, schema
    )


def _byte_planes(column: np.ndarray) -> np.ndarray:
    return column.view(np.uint8).reshape(-1, 8).T


def _decode_bundle(bundle: list[bytes]) -> list[np.ndarray]:
    decompressor = zstandard.ZstdDecompressor()
    planes = [
        np.frombuffer(decompressor.decompress(plane), np.uint8) for plane in bundle
    ]
    deltas, *other_columns = (
        np.stack(planes[i : i + 8], axis=1).view(np.int64).ravel()
        for i in range(0, len(planes), 8)
    )
    return [np.cumsum(deltas), *other_columns]
