"""Approximate nearest neighbor search for the historical window most similar to each series' latest bars.

Each window is encoded as a vector of discrete cosine transform (DCT) coefficients, its `shape`. The hash is
the signs of those coefficients, lowest frequency first, with enough bits to give buckets of about a thousand
windows. A query probes its own bucket and those reached by flipping its least certain bits (multi-probe LSH;
Lv et al., VLDB 2007), so its cost does not grow with the size of the market.

A query may only match windows that ended before it started, which for a stale series is a small fraction of
the data. History is therefore split into separately indexed time partitions (`eras`), each several times the
size of all earlier ones combined, and a query searches every era that began by its start time.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    explode,
    floor,
    greatest,
    inline,
    lead,
    least,
    lit,
    log,
    log2,
    pmod,
    sequence,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
    zip_with,
)

from wickline.functions.numbers import floor_to_multiple, positive
from wickline.operators.frames import stack
from wickline.operators.joins import broadcast_if_small
from wickline.operators.rolling import (
    RollingOutputs,
    ChunkWindow,
    RollingCalculation,
    with_rolling,
)
from wickline.schemas import CANDLE_KEY, SERIES_KEY
from wickline.session import checkpointed, register_pickle_by_value, get_parallelism
from wickline.settings import HOUR_MS

register_pickle_by_value(__name__)

SHAPES_PER_BUCKET = 1_024
PROBED_BUCKETS = 32
MAX_HASH_BITS = 40
MULTIPROBE_BITS = 10
ERA_GROWTH_FACTOR = 8

# A bucket with more candidates or more queries than this is sharded across several tasks.
SHARD_ROWS = 8_192
QUERY_BATCH_SIZE = 512

BUCKET_KEY = ["timeframe", "era", "cell"]
MATCH_SCHEMA = "symbol string, timeframe string, end_time long, match_symbol string, match_end_time long, distance double"


def find_nearest_patterns(
    candles: DataFrame,
    length: int = 30,
    cell_shapes: int = SHAPES_PER_BUCKET,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Match each series' last `length` closes to a similar earlier window in the same timeframe.

    `distance` is the exact Euclidean distance between the two standardized windows, but the search is
    approximate and may miss the true nearest neighbor.
    """
    prices = candles.filter(positive("close")).select(*CANDLE_KEY, "close")
    windows = checkpointed(_windows(prices, length))
    end_times = prices.groupBy(*SERIES_KEY).agg(F.max("open_time").alias("end_time"))
    index = broadcast_if_small(
        checkpointed(
            _build_index(windows, cell_shapes, max_signs=min(length - 1, MAX_HASH_BITS))
        )
    )
    latest_windows = windows.filter("may_be_last").join(
        end_times, [*SERIES_KEY, "end_time"], "left_semi"
    )
    queries = checkpointed(latest_windows.join(index, "timeframe"))

    members = stack(
        _build_probes(queries),
        _bucket_shapes(windows.join(index.drop("oldest"), "timeframe")),
    )
    shard_key = [*BUCKET_KEY, "shape_shard", "query_shard"]
    sharded = _shard_buckets(members, shard_rows).repartition(
        get_parallelism(candles.sparkSession), *shard_key
    )
    shard_matches = sharded.groupBy(*shard_key).applyInArrow(
        _search_bucket, MATCH_SCHEMA
    )
    best_match = F.min(struct("distance", "match_symbol", "match_end_time")).alias(
        "best"
    )
    matches = (
        stack(shard_matches, _fallback_matches(queries))
        .groupBy(*SERIES_KEY, "end_time")
        .agg(best_match)
    )
    return matches.select(
        *SERIES_KEY,
        "end_time",
        "best.match_symbol",
        "best.match_end_time",
        "best.distance",
    )


def _windows(prices: DataFrame, length: int) -> DataFrame:
    """Return every non-constant sliding window of `length` closes, encoded as a `shape` vector."""

    def collect_windows(df: DataFrame, chunk: ChunkWindow) -> RollingOutputs:
        return df, {
            "closes": collect_list("close").over(chunk.last(length)),
            "start_time": chunk.earlier("open_time", length - 1),
            "may_be_last": lead("open_time").over(chunk.window).isNull(),
        }

    windows = with_rolling(prices, RollingCalculation(length - 1, collect_windows))
    valid_windows = windows.filter(
        col("start_time").isNotNull() & (array_min("closes") < array_max("closes"))
    )
    shape = arrow_udf(_shapes, "array<double>")("closes").alias("shape")
    return valid_windows.select(
        *SERIES_KEY,
        "start_time",
        col("open_time").alias("end_time"),
        "may_be_last",
        shape,
    )


def _build_index(windows: DataFrame, cell_shapes: int, max_signs: int) -> DataFrame:
    """Return each timeframe's `eras` (start time and number of hash bits) and its `oldest` window."""
    oldest = F.min(struct("end_time", "symbol", "shape")).alias("oldest")
    hour = floor_to_multiple("end_time", HOUR_MS).alias("hour")
    hourly_counts = windows.groupBy("timeframe", hour).agg(
        count("*").alias("n"), oldest
    )
    running_count = F.sum("n").over(Window.partitionBy("timeframe").orderBy("hour"))
    magnitude = greatest(
        floor(
            log(running_count / (cell_shapes * PROBED_BUCKETS))
            / math.log(ERA_GROWTH_FACTOR)
        ),
        lit(-1),
    )
    num_bits = least(
        greatest(ceil(log2(F.sum("n") / cell_shapes)), lit(0)), lit(max_signs)
    )
    eras = hourly_counts.withColumn("magnitude", magnitude).groupBy(
        "timeframe", "magnitude"
    )
    eras = eras.agg(
        F.min("hour").alias("era"),
        num_bits.alias("signs"),
        F.min("oldest").alias("oldest"),
    )
    sorted_eras = sort_array(collect_list(struct("era", "signs"))).alias("eras")
    return eras.groupBy("timeframe").agg(sorted_eras, F.min("oldest").alias("oldest"))


def _eras_as_of(time: Column) -> Column:
    return F.filter("eras", lambda era: era["era"] <= time)


def _bucket_shapes(windows: DataFrame) -> DataFrame:
    with_era = windows.withColumn("home", element_at(_eras_as_of(col("end_time")), -1))
    bucket = arrow_udf(_hash_to_buckets, "long")("shape", "home.signs").alias("cell")
    return with_era.select(
        *SERIES_KEY,
        "end_time",
        "shape",
        "home.era",
        bucket,
        lit(False).alias("is_query"),
    )


def _build_probes(queries: DataFrame) -> DataFrame:
    query_eras = queries.select("*", inline(_eras_as_of(col("start_time"))))
    buckets = explode(
        arrow_udf(_nearest_buckets, "array<long>")("shape", "signs")
    ).alias("cell")
    return query_eras.select(
        *SERIES_KEY,
        "start_time",
        "end_time",
        "shape",
        "era",
        buckets,
        lit(True).alias("is_query"),
    )


def _fallback_matches(queries: DataFrame) -> DataFrame:
    """Match queries to their timeframe's oldest window, so every query with an eligible candidate gets a result."""
    squared_diffs = zip_with("shape", "oldest.shape", lambda x, y: (x - y) * (x - y))
    return queries.filter(col("oldest.end_time") < col("start_time")).select(
        *SERIES_KEY,
        "end_time",
        col("oldest.symbol").alias("match_symbol"),
        col("oldest.end_time").alias("match_end_time"),
        sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)).alias(
            "distance"
        ),
    )


def _shard_buckets(members: DataFrame, shard_rows: int) -> DataFrame:
    """Split oversized buckets into a grid of shards, with each query-candidate pair in exactly one shard."""
    is_query = col("is_query")
    sides = {"shape_shard": ~is_query, "query_shard": is_query}
    shard_counts = members.groupBy(*BUCKET_KEY).agg(
        *(ceil(count_if(side) / shard_rows).alias(n) for n, side in sides.items())
    )
    sharded = members.join(
        broadcast_if_small(checkpointed(shard_counts.filter(greatest(*sides) > 1))),
        BUCKET_KEY,
        "left",
    )
    for name, side in sides.items():
        num_shards = greatest(name, lit(1))
        hashed_shard = array(pmod(xxhash64("symbol", "end_time"), num_shards))
        all_shards = sequence(lit(0), num_shards - 1)
        sharded = sharded.withColumn(
            name, explode(when(side, hashed_shard).otherwise(all_shards))
        )
    return sharded


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def _shapes(closes: pa.Array) -> pa.Array:
    """Standardize the closes and apply an orthonormal DCT, which preserves distances and puts low frequencies first."""
    values = _to_matrix(closes)
    length = values.shape[1]
    z_scores = (values - values.mean(axis=1, keepdims=True)) / values.std(
        axis=1, keepdims=True
    )
    basis = (
        np.cos(np.outer(np.arange(length) + 0.5, np.arange(1, length)) * np.pi / length)
        * (2 / length) ** 0.5
    )
    return _to_list_array((z_scores @ basis).ravel(), np.full(len(values), length - 1))


def _hash_to_buckets(shapes: pa.Array, signs: pa.Array) -> pa.Array:
    num_bits = signs.to_numpy()
    sign_bits = _to_matrix(shapes)[:, : num_bits.max()] > 0
    return pa.array(
        (sign_bits @ (1 << np.arange(sign_bits.shape[1]))) & ((1 << num_bits) - 1)
    )


def _nearest_buckets(shapes: pa.Array, signs: pa.Array) -> pa.Array:
    """Return the buckets to probe for each shape, ranked by the sum of squares of the coefficients that flip sign."""
    flip_masks = (
        np.arange(1 << MULTIPROBE_BITS)[:, None] >> np.arange(MULTIPROBE_BITS)
    ) & 1
    probes = []
    for shape, num_bits, bucket in zip(
        _to_matrix(shapes), signs.to_numpy(), _hash_to_buckets(shapes, signs).to_numpy()
    ):
        uncertain_bits = np.argsort(np.abs(shape[:num_bits]))[:MULTIPROBE_BITS]
        candidate_masks = flip_masks[: 1 << len(uncertain_bits), : len(uncertain_bits)]
        lowest_cost_idx = np.argsort(candidate_masks @ shape[uncertain_bits] ** 2)[
            :PROBED_BUCKETS
        ]
        probes.append(
            bucket ^ (candidate_masks[lowest_cost_idx] @ (1 << uncertain_bits))
        )
    return _to_list_array(
        np.concatenate(probes), np.array([len(buckets) for buckets in probes])
    )


def _search_bucket(members: pa.Table) -> pa.Table:
    is_query = members["is_query"].to_numpy()
    shapes = _to_matrix(members["shape"].combine_chunks())
    query_idx, candidate_idx = np.flatnonzero(is_query), np.flatnonzero(~is_query)
    start_times = members["start_time"].fill_null(0).to_numpy()
    end_times = members["end_time"].to_numpy()[candidate_idx]
    query_idx = query_idx[
        start_times[query_idx] > end_times.min(initial=np.iinfo(np.int64).max)
    ]
    match_idx = np.empty(len(query_idx), dtype=np.int64)
    for offset in range(0, len(query_idx), QUERY_BATCH_SIZE):
        batch_idx = query_idx[offset : offset + QUERY_BATCH_SIZE]
        # All shape vectors have the same norm, so the nearest one has the largest dot product.
        similarity = np.where(
            end_times < start_times[batch_idx, None],
            shapes[batch_idx] @ shapes[candidate_idx].T,
            -np.inf,
        )
        match_idx[offset : offset + len(batch_idx)] = candidate_idx[
            similarity.argmax(axis=1)
        ]
    return pa.table(
        {
            **{
                name: members[name].take(query_idx)
                for name in (*SERIES_KEY, "end_time")
            },
            "match_symbol": members["symbol"].take(match_idx),
            "match_end_time": members["end_time"].take(match_idx),
            "distance": np.linalg.norm(shapes[query_idx] - shapes[match_idx], axis=1),
        }
    )
