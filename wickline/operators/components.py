"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from wickline.session import register_pickle_by_value, written

register_pickle_by_value(__name__)

# Once at most this many edges remain, run union-find in a single task to avoid several more rounds of jobs.
LAST_EDGES = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the undirected edge list (`node`, `neighbour`) with its connected `component`.

    Each iteration maps every node to the first-ranked of itself and its neighbors, then contracts the edges
    accordingly. The first iteration ranks by node ID, which collapses star graphs immediately. Later ones rank
    by a reseeded hash, which shrinks even a long chain by a constant factor each time. `edges` is read twice.
    """
    edges = edges.select("node", "neighbour")
    labels = None
    for iteration in count():
        mapping = written(_contraction_mapping(edges, iteration))
        labels = (
            mapping.toDF("node", "component")
            if labels is None
            else _relabel_nodes(labels, "component", mapping)
        )
        edges = _relabel_nodes(
            _relabel_nodes(edges, "node", mapping), "neighbour", mapping
        )
        edges = written(edges.filter(col("node") != col("neighbour")).distinct())
        num_edges = edges.count()
        if not num_edges:
            return labels
        if num_edges <= LAST_EDGES:
            return _relabel_nodes(
                labels,
                "component",
                written(edges.coalesce(1).mapInArrow(_local_union_find, edges.schema)),
            )


def _local_union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = pa.Table.from_batches(batches)
    parents = {}

    def find_root(node: object) -> object:
        while parents.setdefault(node, node) != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for edge in zip(*edges.to_pydict().values()):
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    yield pa.record_batch(
        [list(parents), list(map(find_root, parents))], schema=edges.schema
    )


def _contraction_mapping(edges: DataFrame, iteration: int) -> DataFrame:
    def priority(endpoint: str) -> Column:
        node_hash = xxhash64(endpoint, lit(iteration)) if iteration else lit(0)
        return struct(node_hash.alias("draw"), col(endpoint).alias("name"))

    min_endpoint = least(priority("node"), priority("neighbour")).alias("first")
    candidates = edges.select(
        explode(array("node", "neighbour")).alias("source"), min_endpoint
    )
    return candidates.groupBy("source").agg(F.min("first")["name"].alias("target"))


def _relabel_nodes(rows: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    lookup = mapping.toDF(column, "_target")
    return (
        rows.join(lookup, column, "left")
        .withColumn(column, coalesce("_target", column))
        .select(*rows.columns)
    )
