"""Running aggregates over a sequence's entire history: last non-null value, maximum, sum and product.

When a long sequence is split, each chunk is first reduced to one partial aggregate. A prefix scan runs over only
those rows, and its result is joined back and combined with the running aggregate within each chunk.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    last,
    lit,
    max_by,
    struct,
    when,
)

from wickline.functions.numbers import ColumnOrName, to_column
from wickline.operators.pieces import (
    CANDLE_SEQUENCE,
    PIECE,
    SequenceSpec,
    split_into_pieces,
)


@dataclass(frozen=True)
class RunningAggregate:
    """An associative aggregate of `value`, defined for a group, an ordered window and merging two partial results."""

    value: Column
    in_group: Callable[[Column, Column], Column]
    in_window: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def latest(value: ColumnOrName) -> RunningAggregate:
    """Return an aggregate for the last non-null value, which is null if there is none."""
    return RunningAggregate(
        to_column(value),
        lambda x, sort_key: max_by(x, when(x.isNotNull(), sort_key)),
        lambda x: last(x, ignorenulls=True),
        lambda earlier, later: coalesce(later, earlier),
    )


def running_max(value: ColumnOrName) -> RunningAggregate:
    """Return a running maximum, which is null for empty input."""
    return RunningAggregate(to_column(value), lambda x, _: F.max(x), F.max, greatest)


def total(value: ColumnOrName) -> RunningAggregate:
    """Return a running sum, which is 0 for empty input."""
    return RunningAggregate(
        to_column(value),
        lambda x, _: F.sum(x),
        F.sum,
        lambda earlier, later: coalesce(earlier, lit(0)) + coalesce(later, lit(0)),
    )


def product(value: ColumnOrName) -> RunningAggregate:
    """Return a running product, which is 1 for empty input."""
    return RunningAggregate(
        to_column(value),
        lambda x, _: F.product(x),
        F.product,
        lambda earlier, later: coalesce(earlier, lit(1.0)) * coalesce(later, lit(1.0)),
    )


def with_preceding_aggregates(
    rows: DataFrame, axis: SequenceSpec, **aggregates: RunningAggregate
) -> DataFrame:
    """Add a column per aggregate, computed over all preceding rows of the sequence, excluding the current row."""
    chunked_df, is_split = split_into_pieces(rows, axis, lookbacks=[])
    if is_split:
        chunked_df = chunked_df.join(
            _preceding_chunk_aggregates(chunked_df, axis, aggregates),
            [*axis.keys, PIECE],
            "left",
        )
    chunk_window = (
        Window.partitionBy(*axis.keys, PIECE)
        .orderBy(*axis.order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def merge_partials(name: str, agg: RunningAggregate) -> Column:
        carry = col(f"_carry_{name}") if is_split else lit(None)
        return agg.combine(carry, agg.in_window(agg.value).over(chunk_window)).alias(
            name
        )

    return chunked_df.select(
        *rows.columns, *(merge_partials(name, agg) for name, agg in aggregates.items())
    )


def _preceding_chunk_aggregates(
    chunked_df: DataFrame, axis: SequenceSpec, aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    """For each chunk, compute every aggregate over all preceding chunks."""
    sort_key = struct(*axis.order) if axis.ties else col(axis.position)
    preceding_window = (
        Window.partitionBy(*axis.keys)
        .orderBy(PIECE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partials_df = chunked_df.groupBy(*axis.keys, PIECE).agg(
        *(
            agg.in_group(agg.value, sort_key).alias(name)
            for name, agg in aggregates.items()
        )
    )
    carry_cols = {
        f"_carry_{name}": agg.in_window(col(name)).over(preceding_window)
        for name, agg in aggregates.items()
    }
    return partials_df.withColumns(carry_cols).drop(*aggregates)


def sessionize(
    rows: DataFrame, opens: Column, closes: Column, axis: SequenceSpec = CANDLE_SEQUENCE
) -> DataFrame:
    """Return the rows of each session, from a row matching `opens` to the next matching `closes`, inclusive.

    An open during a session or a close outside one has no effect. No row may match both conditions. The `spell`
    column identifies the session within its sequence and may be null.
    """
    position = col(axis.position)
    boundaries_df = with_preceding_aggregates(
        rows,
        axis,
        _opened=latest(when(opens, position)),
        spell=latest(when(closes, position)),
    )
    in_session = col("_opened").isNotNull() & (
        col("spell").isNull() | (col("_opened") > col("spell"))
    )
    return boundaries_df.filter(opens | in_session).drop("_opened")
