"""Wilder's smoothing, `s[i] = s[i-1] * (1 - 1/period) + x[i]`, implemented with built-in window sums.

Unrolled, `s[i]` is the sum of `x[j] * decay**(i-j)`, which is `decay**i` times a running sum of
`x[j] / decay**j`. Those powers would overflow on a long series, so the sum restarts in blocks and each block
adds the decayed final value of the previous block. A block ends when its weight nears the underflow limit of a
double, so older inputs have no representable effect.

While prices are flat, the smoothed price changes decay towards zero but keep their ratios, which define RSI and the
directional indicators. The recursion therefore pauses before they underflow and resumes at the next price change.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    floor,
    greatest,
    last,
    lit,
    when,
)

from wickline.operators.rolling import RollingOutputs, ChunkWindow, RollingCalculation

MIN_WEIGHT = 2.0**-1000

# Centres the weights in the exponent range of a double. Scaling by a power of two loses no precision.
WEIGHT_SCALE = 2.0**500


def effective_lookback_rows(period: int) -> int:
    """Return the number of rows after which an input no longer affects the recursion: 9,354 for period 14."""
    if period < 2:
        raise ValueError(f"A smoothing period must be at least 2, not {period}")
    return math.ceil(math.log(MIN_WEIGHT) / math.log(1 - 1 / period))


def settling_rows(period: int) -> int:
    """Return the number of unchanged rows after which the recursion pauses: 7,015 for period 14, a decay of 2**-750."""
    return effective_lookback_rows(period) * 3 // 4


def make_smoothing_calculation(
    compute: Callable[[DataFrame, ChunkWindow], RollingOutputs],
    price_cols: tuple[str, ...],
    period: int,
    further_rows: int = 0,
) -> RollingCalculation:
    """Build a calculation that smooths changes in `price_cols`, with `further_rows` of extra lookback on the result."""
    return RollingCalculation(
        effective_lookback_rows(period) + further_rows,
        compute,
        price_cols,
        settling_rows(period),
    )


def with_unchanged_count(
    df: DataFrame, chunk: ChunkWindow, price_cols: Sequence[str]
) -> DataFrame:
    """Add `_row` (zero-based), each `_previous_<price>`, and `_unchanged` (rows since any price last changed)."""
    lag_cols = {f"_previous_{name}": chunk.earlier(name) for name in price_cols}
    has_changed = array(*price_cols) != array(*lag_cols)
    last_change_row = F.max(when(has_changed, col("_row"))).over(chunk.so_far)
    numbered_df = df.withColumns({"_row": chunk.rows_before(), **lag_cols})
    return numbered_df.withColumn("_unchanged", col("_row") - last_change_row)


def with_decayed_sums(
    df: DataFrame,
    chunk: ChunkWindow,
    inputs: dict[str, Column],
    period: int,
    step: Column,
) -> DataFrame:
    """Add the exponentially decayed sum of each named input. `df` must come from `with_unchanged_count`.

    `step` increases by one per row. Rows up to step 0 are summed without decay to seed the
    recursion. Results are null until the first non-null input.
    """
    decay = 1 - 1 / period
    block_rows = effective_lookback_rows(period)
    is_paused = col("_unchanged") > settling_rows(period)
    df = df.withColumn(
        "_step", greatest(step - count_if(is_paused).over(chunk.so_far), lit(0))
    )
    step, inputs = col("_step"), {
        name: when(~is_paused, value) for name, value in inputs.items()
    }
    cumulative_decay = col("_decayed")
    weight = cumulative_decay * WEIGHT_SCALE
    block_window = (
        Window.partitionBy(*chunk.partition, "_block")
        .orderBy(*chunk.order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Ordering by block first preserves the row order and lets both windows share one sort.
    prior_blocks_window = (
        Window.partitionBy(*chunk.partition)
        .orderBy("_block")
        .rangeBetween(Window.unboundedPreceding, -1)
    )

    def get_carryover(name: str) -> Column:
        previous_block_sum = last(
            when(col("_ends_block"), col(name)), ignorenulls=True
        ).over(prior_blocks_window)
        return coalesce(previous_block_sum, lit(0.0)) * decay * cumulative_decay

    block_cols = {
        "_block": floor(step / block_rows),
        "_decayed": F.pow(lit(decay), step % block_rows),
        "_ends_block": step % block_rows == block_rows - 1,
    }
    return (
        df.withColumns(block_cols)
        .withColumns(
            {
                name: F.sum(value / weight).over(block_window) * weight
                for name, value in inputs.items()
            }
        )
        .withColumns({name: col(name) + get_carryover(name) for name in inputs})
    )
