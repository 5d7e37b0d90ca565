"""Link similar items without materialising all pairs within a group.

Items that share a key form a *bucket* (the `cell` column), and a task compares the items of one *tile*, a bounded
subset of a bucket. A large bucket is first split into slightly overlapping tiles, which connects a cluster of
near-duplicates in linear work. Only the items left outside the bucket's largest component are then compared with
all others, so no link that would merge two components is missed.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from wickline.llm.texts import map_batches
from wickline.operators.components import connected_components
from wickline.operators.joins import broadcast_if_small
from wickline.session import get_parallelism, written

# The target tile size is a quarter of the items per task, clamped to these limits.
MIN_TILE_ITEMS, MAX_TILE_ITEMS = 32, 1_024
MAX_TILE_BYTES = 8 * 2**20

# One in this many items is also assigned to a second tile of its bucket, so that tiles overlap.
BRIDGE_INTERVAL = 4


class LinkTile:
    """Collects the links among the items of one tile. Items are identified by their index in the tile."""

    def __init__(self, groups: Sequence[int], sides: Sequence[int], spanning: bool):
        self.links: list[tuple[int, int]] = []
        self._groups = np.array(groups)
        self._sides = np.array(sides)
        self._spanning = spanning

    def open_pairs(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each item that has comparisons left, with a mask of the later items to compare it with."""
        for item in range(len(self._groups) - 1):
            candidate_mask = (self._groups != self._groups[item]) & (
                self._sides != self._sides[item]
            )
            candidate_mask[:item] = False
            if candidate_mask.any():
                yield item, candidate_mask

    def apart(self, item: int, other: int) -> bool:
        """Return whether the two items are in different components, so that a link would not be redundant."""
        return self._groups[item] != self._groups[other]

    def link(self, item: int, other: int) -> None:
        """Record a link between two similar items, unless they are already in the same component."""
        if self.apart(item, other):
            self.links.append((item, other))
            if self._spanning:
                self._groups[self._groups == self._groups[other]] = self._groups[item]


# Callback that takes a tile and one sequence per payload column, and links the candidate pairs that are similar.
TileComparator = Callable[..., None]


def assign_buckets(keys: DataFrame) -> DataFrame:
    """Return a (`cell`, `node`) row for each node that shares a `key`, if `leads` is true on any row of that key.

    Keys with the same minimum node form one bucket, so near-duplicates are compared once rather than once per key.
    """
    node_bounds = [F.min("node").alias("cell"), F.max("node").alias("last")]
    key_stats = keys.groupBy("key").agg(
        *node_bounds, count("*").alias("holders"), F.max("leads").alias("led")
    )
    shared_keys = written(key_stats.filter(col("led") & (col("holders") > 1)))
    large_keys = broadcast_if_small(
        shared_keys.filter(col("holders") > 2).select("key", "cell")
    )
    min_max_nodes = shared_keys.select(
        "cell", explode(array("cell", "last")).alias("node")
    )
    return written(
        min_max_nodes.union(
            keys.join(large_keys, "key").select("cell", "node")
        ).distinct()
    )


def find_similar_components(
    buckets: DataFrame, items: DataFrame, compare: TileComparator
) -> DataFrame:
    """Return the connected `component` of every `node` that is similar to another node in one of its buckets.

    `items` is a materialised table with each `node`, its size in `bytes`, and the payload columns for `compare`.
    """
    members = _bucket_members(buckets, items)
    sample_hash = xxhash64("node", "cell")
    bridge_split = when(
        sample_hash % BRIDGE_INTERVAL == 0, pmod(xxhash64(sample_hash), "parts")
    )
    split_ids = array_distinct(array_compact(array(_split_id("parts"), bridge_split)))
    tiles = members.withColumn("part", explode(split_ids)).select(
        xxhash64("cell", "part").alias("tile"),
        "node",
        col("node").alias("component"),
        col("node").alias("side"),
    )
    components = written(
        connected_components(_compare_tiles(tiles, items, compare, spanning=True))
    )

    flagged_members = _flag_minority_members(
        members.filter(col("parts") > 1), components
    )
    if flagged_members.isEmpty():
        return components
    missed_links = _compare_tiles(
        _minority_tiles(flagged_members), items, compare, spanning=True
    )
    return (
        components
        if missed_links.isEmpty()
        else written(connected_components(missed_links.union(components)))
    )


def linked_pairs(
    buckets: DataFrame, items: DataFrame, compare: TileComparator
) -> DataFrame:
    """Return the distinct similar pairs within each bucket, with `node` less than `neighbour`."""
    all_pairs_cols = {
        "component": col("node"),
        "stray": lit(True),
        "stray_parts": col("parts"),
    }
    links = _compare_tiles(
        _minority_tiles(_bucket_members(buckets, items).withColumns(all_pairs_cols)),
        items,
        compare,
        spanning=False,
    )
    return links.select(
        least(*links.columns).alias("node"), greatest(*links.columns).alias("neighbour")
    ).distinct()


def _bucket_members(buckets: DataFrame, items: DataFrame) -> DataFrame:
    """Return bucket members with their `load` (the fraction of a tile used) and their bucket's split count, `parts`."""
    target_size = buckets.count() // (4 * get_parallelism(buckets.sparkSession))
    load = greatest(
        lit(1 / min(max(target_size, MIN_TILE_ITEMS), MAX_TILE_ITEMS)),
        col("bytes") / MAX_TILE_BYTES,
    )
    members = written(buckets.join(items.select("node", load.alias("load")), "node"))
    large_buckets = written(
        members.groupBy("cell")
        .agg(ceil(F.sum("load")).alias("parts"))
        .filter(col("parts") > 1)
    )
    return members.join(broadcast_if_small(large_buckets), "cell", "left").fillna(
        {"parts": 1}
    )


def _split_id(parts: str) -> Column:
    return pmod(xxhash64("cell", "node"), parts)


def _flag_minority_members(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the members of multi-component buckets, flagging those outside the largest component as `stray`."""
    labelled = written(
        members.join(groups, "node", "left").withColumn(
            "component", coalesce("component", "node")
        )
    )
    loads = labelled.groupBy("cell", "component").agg(F.sum("load").alias("load"))
    largest = F.max(struct("load", "component"))["component"].alias("largest")
    bucket_stats = loads.groupBy("cell").agg(
        largest, ceil(F.sum("load") - F.max("load")).alias("stray_parts")
    )
    mixed_buckets = broadcast_if_small(
        written(bucket_stats.filter(col("stray_parts") > 0))
    )
    return labelled.join(mixed_buckets, "cell").withColumn(
        "stray", col("component") != col("largest")
    )


def _minority_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that pair each split of a bucket's minority members with each split of the whole bucket."""

    def build_side(
        df: DataFrame, side_id: int, replicas_col: str, *tile_keys: Column | str
    ) -> DataFrame:
        replicated = df.withColumn(
            "opposite", explode(sequence(lit(0), col(replicas_col) - 1))
        )
        tile = xxhash64("cell", *tile_keys).alias("tile")
        return replicated.select(tile, "node", "component", lit(side_id).alias("side"))

    minority_side = build_side(
        members.filter("stray"), 0, "parts", _split_id("stray_parts"), "opposite"
    )
    return minority_side.union(
        build_side(members, 1, "stray_parts", "opposite", _split_id("parts"))
    )


def _compare_tiles(
    tiles: DataFrame, items: DataFrame, compare: TileComparator, spanning: bool
) -> DataFrame:
    """Compare the items of each tile that differ in side and component. `spanning` skips pairs already connected."""

    def find_links(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        rows = (
            row
            for batch in batches
            for row in zip(*(c.to_numpy(zero_copy_only=False) for c in batch.columns))
        )
        links = []
        for _, tile_rows in groupby(rows, itemgetter(0)):
            _, nodes, components, sides, *payload = zip(*tile_rows)
            tile = LinkTile(components, sides, spanning)
            compare(tile, *payload)
            links += [(nodes[item], nodes[other]) for item, other in tile.links]
            if len(links) >= MAX_TILE_ITEMS:
                yield np.array(links).T
                links = []
        yield np.array(links, np.int64).reshape(-1, 2).T

    payload_cols = [name for name in items.columns if name not in ("node", "bytes")]
    tile_items = tiles.join(items, "node").select(
        "tile", "node", "component", "side", *payload_cols
    )
    partitioned = tile_items.repartition(
        get_parallelism(tiles.sparkSession), "tile"
    ).sortWithinPartitions("tile", "side", "node")
    return written(map_batches(partitioned, find_links, "node long, neighbour long"))
