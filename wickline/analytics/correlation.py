"""Pairwise correlation of symbols' hourly returns, computed over each pair's shared timestamps.

Symbols are partitioned into blocks, and each task correlates one pair of blocks (a tile) with a few matrix products.
Symbol pairs are never materialised as rows: a task emits a bounded summary per symbol, even if all its symbols have
identical returns.

Shared timestamps differ for every pair, so insufficient overlap is the only exact pruning criterion. The exact search
therefore builds blocks by time range and skips those that do not overlap. The approximate peer search compares only
symbols that share one of their nearest *pivots*, provided that a sample shows this to reach the required recall.
"""

import logging
import math
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    size,
    struct,
    when,
    xxhash64,
)

from wickline.indicators.returns import period_returns
from wickline.operators.components import connected_components
from wickline.operators.joins import broadcast_if_small, skew_join
from wickline.operators.pieces import SequenceSpec
from wickline.operators.ranking import with_row_number, top_n_per_group
from wickline.operators.running import total, with_preceding_aggregates
from wickline.session import (
    checkpointed,
    register_pickle_by_value,
    get_parallelism,
    written,
)
from wickline.settings import HOUR_MS

register_pickle_by_value(__name__)
log = logging.getLogger(__name__)

MIN_SHARED_TIMESTAMPS = 24

# Approximate limits on block size. A block holds fewer symbols if it would otherwise exceed the limit on returns.
SYMBOLS_PER_BLOCK = 1_000
RETURNS_PER_BLOCK = 2_000_000

# Timestamps per matrix product. Bounds the size of a task's dense matrices regardless of history length.
TIMESTAMPS_PER_MATMUL = 2_048

# Returns whose variance is below this fraction of their mean square are constant up to rounding error.
RELATIVE_VARIANCE_EPSILON = 1e-12

# The pivot count is this factor times sqrt(symbol count). Each symbol is assigned to at most MAX_PROBES pivots.
PIVOTS_PER_SQRT_SYMBOLS = 8
MAX_PROBES = 32

# The fraction of the pivots' true peers that the candidates must cover, after allowing for sampling error.
MIN_RECALL = 0.93

PEERS_SCHEMA = "symbol string, peer string, shared long, correlation double"


class CorrelationTile(NamedTuple):
    """Correlation matrix of `symbols` (rows) against `others` (columns); -inf where undefined and for self-pairs."""

    symbols: np.ndarray
    others: np.ndarray
    shared: np.ndarray
    correlation: np.ndarray


TileSummarizer = Callable[[CorrelationTile], pd.DataFrame]


def hourly_returns(candles: DataFrame) -> DataFrame:
    """Return each symbol's log returns over exactly one hour."""
    return period_returns(candles.where(col("timeframe") == "1h"), HOUR_MS).select(
        "symbol", "open_time", "returns"
    )


def top_correlated_peers(
    returns: DataFrame,
    peers: int = 5,
    threshold: float = 0.7,
    block_symbols: int = SYMBOLS_PER_BLOCK,
) -> DataFrame:
    """Return each symbol's top `peers` most correlated symbols with a correlation of at least `threshold`.

    Correlation values are exact. Beyond a few blocks of symbols, up to 10% of the true peers may be missed.
    """
    runs, symbols = _chunk_histories(returns, block_symbols)
    summarize = partial(_top_peers_in_tile, peers=peers, threshold=threshold)
    num_symbols = symbols.count()
    assignments = (
        _candidate_assignments(runs, symbols, num_symbols, peers, threshold)
        if num_symbols > 2 * block_symbols
        else None
    )
    candidates = _over_tiles(
        runs,
        _exact_assignments(symbols) if assignments is None else assignments,
        summarize,
        summarize,
        PEERS_SCHEMA,
    )
    ranked = _rank_peers(candidates.dropDuplicates(["symbol", "peer"]), peers)
    return ranked.select("symbol", "place", "peer", "shared", "correlation")


def correlation_groups(
    returns: DataFrame, threshold: float = 0.8, block_symbols: int = SYMBOLS_PER_BLOCK
) -> DataFrame:
    """Return each symbol's degree (`links`) and connected component in the graph of correlations >= `threshold`."""
    returns = checkpointed(returns)
    runs, symbols = _chunk_histories(returns, block_symbols)
    summarize = partial(_summarize_tile_edges, threshold=threshold)
    edge_schema = "node string, neighbour string, links long"
    edges = checkpointed(
        _over_tiles(
            runs, _exact_assignments(symbols), summarize, summarize, edge_schema
        )
    )
    connected_nodes = (
        edges.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(connected_components(edges), "node")
    )
    members = checkpointed(
        returns.select("symbol")
        .distinct()
        .join(connected_nodes.withColumnRenamed("node", "symbol"), "symbol", "left")
        .withColumns(
            {
                "component": coalesce("component", "symbol"),
                "links": coalesce("links", lit(0)),
            }
        )
    )
    groups = members.groupBy("component").agg(
        F.min("symbol").alias("group_symbol"), count("*").alias("group_size")
    )
    return skew_join(members, groups, ["component"], ["symbol"]).select(
        "symbol", "group_symbol", "group_size", "links"
    )


def _chunk_histories(
    returns: DataFrame, block_symbols: int
) -> tuple[DataFrame, DataFrame]:
    """Split each symbol's returns into chunks (runs) that cover a bounded time range.

    Returns the chunks, and the symbols with enough returns along with their time range and `load` (share of a block).
    """
    time_bucket = floor(col("open_time") / (TIMESTAMPS_PER_MATMUL * HOUR_MS)).alias(
        "stretch"
    )
    list_aggs = [
        collect_list("open_time").alias("times"),
        collect_list("returns").alias("returns"),
    ]
    runs = written(
        returns.groupBy("symbol", time_bucket).agg(
            *list_aggs, *_time_range_aggs("open_time", "open_time")
        )
    )
    num_returns = F.sum(size("times"))
    load = when(
        num_returns >= MIN_SHARED_TIMESTAMPS,
        greatest(lit(1 / block_symbols), num_returns / RETURNS_PER_BLOCK),
    )
    return runs, written(
        runs.groupBy("symbol")
        .agg(*_time_range_aggs("first", "last"), load.alias("load"))
        .dropna()
    )


def _time_range_aggs(first: str, last: str) -> list[Column]:
    return [F.min(first).alias("first"), F.max(last).alias("last")]


def _rank_peers(candidates: DataFrame, limit: int) -> DataFrame:
    return top_n_per_group(
        candidates, ["symbol"], [desc("correlation"), "peer"], limit, "place"
    )


def _assign_block_pairs(members: DataFrame, *bound_columns: str) -> DataFrame:
    """Assign each symbol to the tile for its `cell`, `block` and `partner` block. `side` is 0 on diagonal tiles."""
    tile = struct(
        "cell",
        least("block", "partner").alias("one"),
        greatest("block", "partner").alias("other"),
    )
    side = signum(col("block") - col("partner"))
    return members.select(
        "symbol", tile.alias("tile"), side.alias("side"), *bound_columns
    )


def _exact_assignments(symbols: DataFrame) -> DataFrame:
    """Return tile assignments that compare each sufficiently overlapping pair once, with the time range needed."""
    members = symbols.withColumn("cell", lit(0))
    if (symbols.agg(F.sum("load")).first()[0] or 0) <= 1:
        return _assign_block_pairs(
            members.withColumns({"block": lit(0), "partner": lit(0)})
        )
    numbered = with_row_number(members, [], ["last", "first", "symbol"], "turn")
    with_block = with_preceding_aggregates(
        numbered, SequenceSpec(("cell",), "turn", slot_width=4_096), block=total("load")
    )
    with_block = written(with_block.withColumn("block", floor("block")))
    block_ranges = written(
        with_block.groupBy("block").agg(*_time_range_aggs("first", "last"))
    )
    block_pairs = block_ranges.withColumn(
        "partner",
        explode(sequence(lit(0), lit(block_ranges.agg(F.max("block")).first()[0]))),
    )
    overlap = least("last", "until") - greatest("first", "since")
    overlapping_pairs = block_pairs.join(
        block_ranges.toDF("partner", "since", "until"), "partner"
    ).where(overlap >= MIN_SHARED_TIMESTAMPS - 1)
    with_partner = with_block.join(
        overlapping_pairs.drop("first", "last"), "block"
    ).where(overlap >= MIN_SHARED_TIMESTAMPS - 1)
    return _assign_block_pairs(with_partner, "since", "until")


def _candidate_assignments(
    runs: DataFrame, symbols: DataFrame, num_symbols: int, peers: int, threshold: float
) -> DataFrame | None:
    """Return tile assignments that compare symbols sharing a pivot, or None if recall is too low or no work is saved.

    Correlating all symbols with the pivots also yields the pivots' true peers, a random sample of the exact result.
    """
    pivots = symbols.where(
        pmod(xxhash64("symbol"), num_symbols)
        < PIVOTS_PER_SQRT_SYMBOLS * math.sqrt(num_symbols)
    )
    num_blocks, num_pivot_blocks = (
        math.ceil(df.agg(F.sum("load")).first()[0] or 1) for df in (symbols, pivots)
    )
    replicated = _replicate_to_blocks(
        symbols, 0, num_blocks, num_blocks, num_pivot_blocks
    ).union(_replicate_to_blocks(pivots, num_blocks, num_pivot_blocks, 0, num_blocks))

    def tag_top_peers(
        tile: CorrelationTile, limit: int, min_correlation: float, is_sample: bool
    ) -> pd.DataFrame:
        return _top_peers_in_tile(tile, limit, min_correlation).assign(
            is_sample=is_sample
        )

    find_nearest_pivots = partial(
        tag_top_peers, limit=MAX_PROBES, min_correlation=0.0, is_sample=False
    )
    find_pivot_peers = partial(
        tag_top_peers, limit=peers, min_correlation=threshold, is_sample=True
    )
    assignments = _assign_block_pairs(replicated.withColumn("cell", lit(0)))
    matches = written(
        _over_tiles(
            runs,
            assignments,
            find_nearest_pivots,
            find_pivot_peers,
            f"{PEERS_SCHEMA}, is_sample boolean",
        )
    )
    nearest_pivots = written(
        _rank_peers(matches.where("NOT is_sample"), MAX_PROBES).selectExpr(
            "symbol", "peer AS cell", "place"
        )
    )
    probes = _min_probes_for_recall(
        _rank_peers(matches.where("is_sample"), peers).select("symbol", "peer"),
        nearest_pivots,
    )
    if probes is None:
        return None
    members = nearest_pivots.where(col("place") <= probes).join(symbols, "symbol")
    cells = written(
        members.groupBy("cell").agg(
            count("*").alias("size"), ceil(F.sum("load")).alias("blocks")
        )
    )
    pair_fraction = cells.agg(F.sum(F.pow("size", 2))).first()[0] / num_symbols**2
    log.info(
        "Listing symbols under %d pivots each leaves %.1f%% of all pairs",
        probes,
        100 * pair_fraction,
    )
    if pair_fraction >= 1:
        return None
    return _assign_block_pairs(
        _replicate_to_blocks(
            members.join(broadcast_if_small(cells), "cell"),
            0,
            col("blocks"),
            0,
            col("blocks"),
        )
    )


def _replicate_to_blocks(
    members: DataFrame,
    first: int,
    num_blocks: Column | int,
    first_partner: int,
    num_partners: Column | int,
) -> DataFrame:
    """Hash each member into one of `num_blocks` blocks starting at `first`, and replicate it per partner block."""
    partner_ids = sequence(lit(first_partner), lit(first_partner + num_partners - 1))
    return members.withColumns(
        {
            "block": first + pmod(F.hash("symbol"), lit(num_blocks)),
            "partner": explode(partner_ids),
        }
    )


def _min_probes_for_recall(
    true_peers: DataFrame, nearest_pivots: DataFrame
) -> int | None:
    """Return the fewest pivots per symbol that reach `MIN_RECALL` on `true_peers`, or None if `MAX_PROBES` do not."""
    peer_pivots = nearest_pivots.toDF("peer", "cell", "their_place")
    joined = true_peers.join(nearest_pivots, "symbol", "left").join(
        peer_pivots, ["peer", "cell"], "left"
    )
    probes_needed = F.min(
        when(col("their_place").isNotNull(), greatest("place", "their_place"))
    ).alias("needed")
    pair_counts = dict(
        joined.groupBy("symbol", "peer")
        .agg(probes_needed)
        .groupBy("needed")
        .count()
        .collect()
    )
    missed = sample_size = sum(pair_counts.values())
    for probes in range(1, MAX_PROBES + 1):
        missed -= pair_counts.get(probes, 0)
        if missed + 4 * math.sqrt(missed + 1) <= (1 - MIN_RECALL) * sample_size:
            return probes
    return None


def _over_tiles(
    runs: DataFrame,
    seats: DataFrame,
    forward: TileSummarizer,
    backward: TileSummarizer,
    columns: str,
) -> DataFrame:
    """Correlate the two blocks of each tile, given the tile assignments in `seats`.

    `forward` summarises each tile and `backward` the transpose of each off-diagonal tile. `columns` is their schema.
    """
    assigned_runs = runs.join(seats, "symbol")
    if "since" in seats.columns:
        assigned_runs = assigned_runs.where(
            (col("last") >= col("since")) & (col("first") <= col("until"))
        )

    def process_tile(pdf: pd.DataFrame) -> pd.DataFrame:
        left_runs = pdf[pdf["side"] <= 0]
        right_runs = pdf[pdf["side"] >= 0]
        if left_runs.empty or right_runs.empty:
            return pd.DataFrame()
        tile = _correlate(left_runs, right_runs)
        if not pdf["side"].any():
            return forward(tile)
        return pd.concat(
            [
                forward(tile),
                backward(
                    CorrelationTile(
                        tile.others, tile.symbols, tile.shared.T, tile.correlation.T
                    )
                ),
            ]
        )

    tile_key = ["cell", "one", "other"]
    tile_rows = assigned_runs.select("tile.*", "side", "symbol", "times", "returns")
    return (
        tile_rows.repartition(get_parallelism(runs.sparkSession), *tile_key)
        .groupBy(*tile_key)
        .applyInPandas(process_tile, columns)
    )


class _ReturnsBlock:
    """The returns of one block of symbols, sorted by time."""

    def __init__(self, runs: pd.DataFrame):
        self.symbols, symbol_indices = np.unique(
            runs["symbol"].to_numpy(), return_inverse=True
        )
        times = np.concatenate(runs["times"].to_list())
        order = np.argsort(times)
        self.times = times[order]
        self.owners = np.repeat(symbol_indices, runs["times"].map(len))[order]
        self.returns = np.concatenate(runs["returns"].to_list())[order]

    def at(self, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a zero-filled symbol-by-time matrix of returns and its 0/1 presence mask. `times` must be sorted."""
        time_slice = slice(
            np.searchsorted(self.times, times[0]),
            np.searchsorted(self.times, times[-1], side="right"),
        )
        time_indices = np.searchsorted(times, self.times[time_slice])
        is_requested = times[time_indices] == self.times[time_slice]
        indices = self.owners[time_slice][is_requested], time_indices[is_requested]
        values, has_value = np.zeros((2, len(self.symbols), len(times)))
        values[indices], has_value[indices] = self.returns[time_slice][is_requested], 1
        return values, has_value


def _correlate(left_runs: pd.DataFrame, right_runs: pd.DataFrame) -> CorrelationTile:
    left = _ReturnsBlock(left_runs)
    right = _ReturnsBlock(right_runs)
    common_times = np.intersect1d(left.times, right.times)
    sums = np.zeros((6, len(left.symbols), len(right.symbols)))
    for start in range(0, len(common_times), TIMESTAMPS_PER_MATMUL):
        times = common_times[start : start + TIMESTAMPS_PER_MATMUL]
        (x, has_x), (y, has_y) = left.at(times), right.at(times)
        factors = [
            (has_x, has_y),
            (x, has_y),
            (has_x, y),
            (x * x, has_y),
            (has_x, y * y),
            (x, y),
        ]
        for acc, (left_factor, right_factor) in zip(sums, factors):
            acc += left_factor @ right_factor.T
    shared, sum_x, sum_y, sum_xx, sum_yy, sum_xy = sums
    scaled_var_x = shared * sum_xx - sum_x**2
    scaled_var_y = shared * sum_yy - sum_y**2
    is_defined = (shared >= MIN_SHARED_TIMESTAMPS) & (
        scaled_var_x > RELATIVE_VARIANCE_EPSILON * shared * sum_xx
    )
    is_defined &= scaled_var_y > RELATIVE_VARIANCE_EPSILON * shared * sum_yy
    is_defined[np.intersect1d(left.symbols, right.symbols, return_indices=True)[1:]] = (
        False
    )
    correlation = (shared * sum_xy - sum_x * sum_y) / np.sqrt(
        np.where(is_defined, scaled_var_x * scaled_var_y, 1)
    )
    # Round so that equal correlations compare equal regardless of which tile computed them.
    correlation = np.where(is_defined, correlation.clip(-1, 1).round(12), -np.inf)
    return CorrelationTile(
        left.symbols, right.symbols, shared.astype(np.int64), correlation
    )


def _top_peers_in_tile(
    tile: CorrelationTile, peers: int, threshold: float
) -> pd.DataFrame:
    candidate_rows = np.flatnonzero(tile.correlation.max(axis=1) >= threshold)
    top_columns = np.argsort(-tile.correlation[candidate_rows], axis=1, kind="stable")[
        :, :peers
    ]
    indices = np.repeat(candidate_rows, top_columns.shape[1]), top_columns.ravel()
    pairs = pd.DataFrame(
        {"symbol": tile.symbols[indices[0]], "peer": tile.others[indices[1]]}
    )
    pairs = pairs.assign(
        shared=tile.shared[indices], correlation=tile.correlation[indices]
    )
    return pairs[pairs["correlation"] >= threshold]


def _summarize_tile_edges(tile: CorrelationTile, threshold: float) -> pd.DataFrame:
    """Return each connected symbol's degree within the tile and the smallest symbol in its tile-local component."""
    adjacency = tile.correlation >= threshold
    row_mask = adjacency.any(axis=1)
    column_mask = adjacency.any(axis=0)
    adjacency = adjacency[row_mask][:, column_mask]
    names, labels = np.unique(
        np.concatenate([tile.symbols[row_mask], tile.others[column_mask]]),
        return_inverse=True,
    )
    row_labels = labels[: len(adjacency)]
    column_labels = labels[len(adjacency) :]
    sentinel = len(names)
    while True:
        column_labels = np.minimum(
            column_labels,
            np.where(adjacency, row_labels[:, None], sentinel).min(
                axis=0, initial=sentinel
            ),
        )
        new_row_labels = np.where(adjacency, column_labels, sentinel).min(
            axis=1, initial=sentinel
        )
        if np.array_equal(new_row_labels, row_labels):
            return pd.DataFrame(
                {
                    "node": tile.symbols[row_mask],
                    "neighbour": names[row_labels],
                    "links": adjacency.sum(axis=1),
                }
            )
        row_labels = new_row_labels
