"""Split long sequences into chunks of bounded size, so that window functions do not overload a single task.

Rows are first counted per sequence, and nothing is split if no sequence is oversized. Otherwise the oversized ones
are counted again per *bucket*, a short range of positions. Cumulative sums over those few counts determine each
bucket's chunk and which later chunks need it for lookback, and the rows are partitioned accordingly.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lag,
    lead,
    lit,
    sequence,
    when,
)

from wickline.functions.numbers import floor_to_multiple, all_present
from wickline.operators.frames import collect_at_most
from wickline.operators.joins import MAX_BROADCAST_ROWS
from wickline.schemas import SERIES_KEY
from wickline.session import checkpointed, get_parallelism
from wickline.settings import DAY_MS

CHUNK_ROWS_SETTING = "spark.wickline.pieceRows"
DEFAULT_CHUNK_ROWS = 20_000

# Minimum ratio of chunk size to lookback rows, unless the chunk size is configured explicitly.
CHUNK_TO_LOOKBACK_RATIO = 4

# Up to this many oversized sequences are listed in an IN filter, so the per-bucket count can skip most of the input.
MAX_LISTED_SEQUENCES = 2_000

# Target rows per task. The partition count is raised above the session's parallelism to stay within it.
TASK_ROWS = 2_000_000

PIECE, IS_COPY = "_piece", "_is_copy"


class Lookback(NamedTuple):
    """The number of preceding `rows` a chunk requires, counting only rows with values in all `needs` columns.

    Once those columns have been constant for `settles_after` rows, further unchanged rows may be omitted.
    """

    rows: int
    needs: tuple[str, ...] = ()
    settles_after: int | None = None


Lookbacks = Sequence[Lookback]


@dataclass(frozen=True)
class SequenceSpec:
    """Defines a sequence: rows partitioned by `keys` and ordered by the integer column `position`, then by `ties`.

    `slot_width` is the initial bucket width, sized to hold a few thousand rows. It never affects results.
    """

    keys: tuple[str, ...]
    position: str
    slot_width: int = DAY_MS
    ties: tuple[str, ...] = ()

    @property
    def order(self) -> tuple[str, ...]:
        """All ordering columns."""
        return (self.position, *self.ties)


CANDLE_SEQUENCE = SequenceSpec(SERIES_KEY, "open_time")


class ChunkedFrame(NamedTuple):
    """Rows partitioned by their keys and `_piece`. `_is_copy` flags rows replicated into a chunk for lookback."""

    rows: DataFrame
    any_cut: bool


def split_into_pieces(
    rows: DataFrame, axis: SequenceSpec, lookbacks: Lookbacks
) -> ChunkedFrame:
    """Partition the rows into chunks, each with copies of the preceding rows that its lookbacks require."""
    spark = rows.sparkSession
    default_rows = max(
        [
            DEFAULT_CHUNK_ROWS,
            *(CHUNK_TO_LOOKBACK_RATIO * lookback.rows for lookback in lookbacks),
        ]
    )
    chunk_rows = int(spark.conf.get(CHUNK_ROWS_SETTING, str(default_rows)))
    total_rows, oversized_df = _count_sequences(rows, axis.keys, chunk_rows)
    num_partitions = max(get_parallelism(spark), -(-total_rows // TASK_ROWS))
    if oversized_df is None:
        unsplit_df = rows.withColumns({PIECE: lit(0), IS_COPY: lit(False)})
        return ChunkedFrame(
            unsplit_df.repartition(num_partitions, *axis.keys), any_cut=False
        )

    bucket, counts_df, num_buckets, max_bucket_rows = _count_buckets(
        oversized_df, axis, lookbacks, chunk_rows
    )
    mapping_df = _assign_buckets_to_chunks(
        counts_df, axis.keys, lookbacks, chunk_rows, max_bucket_rows
    )
    own_chunk = coalesce("_home", lit(0))
    last_chunks = [
        when(_has_required_values(lookback.needs), col(f"_reach{rule}"))
        for rule, lookback in enumerate(lookbacks)
    ]
    chunked_df = (
        rows.withColumn("_slot", bucket)
        .join(
            broadcast(mapping_df) if num_buckets <= MAX_BROADCAST_ROWS else mapping_df,
            [*axis.keys, "_slot"],
            "left",
        )
        .withColumn(
            PIECE,
            (
                explode(sequence(own_chunk, greatest(own_chunk, *last_chunks)))
                if last_chunks
                else own_chunk
            ),
        )
        .select(*rows.columns, PIECE, (col(PIECE) != own_chunk).alias(IS_COPY))
    )
    return ChunkedFrame(
        chunked_df.repartition(num_partitions, *axis.keys, PIECE), any_cut=True
    )


def _has_required_values(needs: Sequence[str]) -> Column:
    return all_present(*needs) if needs else lit(True)


def _count_sequences(
    rows: DataFrame, keys: Sequence[str], chunk_rows: int
) -> tuple[int, DataFrame | None]:
    """Return the total row count and a subset containing every sequence longer than a chunk, or None if none is."""
    is_oversized = reduce(
        and_, (col(key).isNotNull() for key in keys), col("count") > chunk_rows
    )
    sizes_df = (
        rows.groupBy(*keys)
        .count()
        .groupBy(when(is_oversized, col(keys[0])))
        .sum("count")
    )
    sizes = collect_at_most(sizes_df, MAX_LISTED_SEQUENCES)
    if sizes is None:
        return rows.count(), rows
    oversized_keys = [key for key, _ in sizes if key is not None]
    return sum(size for _, size in sizes), (
        rows.filter(col(keys[0]).isin(oversized_keys)) if oversized_keys else None
    )


def _count_buckets(
    rows: DataFrame, axis: SequenceSpec, lookbacks: Lookbacks, chunk_rows: int
) -> tuple[Column, DataFrame, int, int]:
    """Return the bucket expression, per-bucket counts, number of buckets and largest bucket size.

    The bucket width is reduced until every bucket fits the row limit or the width reaches 1.
    """
    width = axis.slot_width
    row_limit = chunk_rows
    agg_exprs = [count("*").alias("_rows")]
    for rule, (_, needs, settles_after) in enumerate(lookbacks):
        agg_exprs.append(count_if(_has_required_values(needs)).alias(f"_seen{rule}"))
        if settles_after:
            row_limit = min(row_limit, settles_after // 2)
            mins, maxes = (
                array(
                    *(
                        agg_fn(when(_has_required_values(needs), col(name)))
                        for name in needs
                    )
                )
                for agg_fn in (F.min, F.max)
            )
            agg_exprs.append(when(mins == maxes, mins).alias(f"_constant{rule}"))
    while True:
        bucket = floor_to_multiple(axis.position, width)
        counts_df = checkpointed(
            rows.groupBy(*axis.keys, bucket.alias("_slot")).agg(*agg_exprs)
        )
        num_buckets, max_bucket_rows = counts_df.agg(count("*"), F.max("_rows")).first()
        if max_bucket_rows <= row_limit or width == 1:
            return bucket, counts_df, num_buckets, max_bucket_rows
        width = max(1, width * row_limit // (8 * max_bucket_rows))


def _exclude_settled_buckets(
    counts_df: DataFrame, keys: Sequence[str], rule: int, settles_after: int
) -> DataFrame:
    """Zero the valid row count of buckets that only extend a constant run longer than `settles_after` rows."""
    valid_count = col(f"_seen{rule}")
    constant_values = col(f"_constant{rule}")
    bucket_window = Window.partitionBy(*keys, valid_count > 0).orderBy("_slot")
    extends_run = coalesce(
        constant_values == lag(constant_values).over(bucket_window), lit(False)
    )
    flagged_df = counts_df.withColumns(
        {
            "_before": F.sum(valid_count).over(bucket_window) - valid_count,
            "_prolongs": extends_run,
        }
    )
    run_length = col("_before") - F.max(when(~col("_prolongs"), col("_before"))).over(
        bucket_window
    )
    return flagged_df.withColumn(
        f"_seen{rule}", when(run_length > settles_after, 0).otherwise(valid_count)
    )


def _assign_buckets_to_chunks(
    counts_df: DataFrame,
    keys: Sequence[str],
    lookbacks: Lookbacks,
    chunk_rows: int,
    max_bucket_rows: int,
) -> DataFrame:
    """Map each bucket to its own chunk and, per lookback, the last chunk that needs it.

    Buckets that map only to chunk 0 are omitted.
    """
    sequence_window = Window.partitionBy(*keys)
    bucket_window = sequence_window.orderBy("_slot")
    last_chunks, cumulative_counts = {}, {}
    for rule, (lookback_rows, _, settles_after) in enumerate(lookbacks):
        if settles_after:
            counts_df = _exclude_settled_buckets(counts_df, keys, rule, settles_after)
            # Settled rows are still counted in the buckets where a constant run starts, settles and ends.
            lookback_rows += 3 * max_bucket_rows
        cumulative_counts[f"_so_far{rule}"] = F.sum(f"_seen{rule}").over(bucket_window)
        # A bucket is needed by the successor of any bucket that ends fewer than `lookback_rows` valid rows after it.
        range_window = sequence_window.orderBy(f"_so_far{rule}").rangeBetween(
            Window.unboundedPreceding, lookback_rows - 1
        )
        last_chunks[f"_reach{rule}"] = when(
            col(f"_seen{rule}") > 0, F.max("_next_home").over(range_window)
        )
    cumulative_rows = F.sum("_rows").over(bucket_window)
    fills_chunk = floor(cumulative_rows / chunk_rows) > floor(
        (cumulative_rows - col("_rows")) / chunk_rows
    )
    ends_chunk = fills_chunk & lead("_slot").over(bucket_window).isNotNull()
    totals_df = counts_df.withColumns(
        {"_ends_piece": ends_chunk.cast("int"), **cumulative_counts}
    )
    totals_df = totals_df.withColumn(
        "_next_home", F.sum("_ends_piece").over(bucket_window)
    )
    mapping_df = totals_df.withColumns(
        {"_home": col("_next_home") - col("_ends_piece"), **last_chunks}
    )
    return mapping_df.select(*keys, "_slot", "_home", *last_chunks).filter(
        array_max(array("_home", *last_chunks)) > 0
    )
