"""Rolling window calculations over series of any length.

A calculation uses ordinary window functions and declares its lookback. It runs on overlapping chunks of each
series: every chunk starts with a copy of its lookback rows, and the copies are dropped afterwards.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, lag, row_number, when

from wickline.functions.numbers import ColumnOrName, all_present
from wickline.operators.pieces import (
    CANDLE_SEQUENCE,
    IS_COPY,
    PIECE,
    SequenceSpec,
    Lookback,
    split_into_pieces,
)


@dataclass(frozen=True)
class ChunkWindow:
    """Window expressions over one chunk of a series."""

    partition: tuple[str, ...]
    order: tuple[str, ...]

    @property
    def window(self) -> WindowSpec:
        """The ordered window over the chunk."""
        return Window.partitionBy(*self.partition).orderBy(*self.order)

    @property
    def so_far(self) -> WindowSpec:
        """The cumulative frame from the chunk's first row to the current row."""
        return self.window.rowsBetween(Window.unboundedPreceding, 0)

    def last(self, rows: int, skip: int = 0) -> WindowSpec:
        """Return the trailing frame of `rows` rows that ends `skip` rows before the current row."""
        return self.window.rowsBetween(1 - rows - skip, -skip)

    def earlier(self, value: ColumnOrName, rows: int = 1) -> Column:
        """Return `value` lagged by `rows` rows."""
        return lag(value, rows).over(self.window)

    def rows_before(self) -> Column:
        """Count the preceding rows in the series. Exact up to the lookback, and at least the lookback beyond that."""
        return row_number().over(self.window) - 1


RollingOutputs = tuple[DataFrame, dict[str, Column]]


@dataclass(frozen=True)
class RollingCalculation:
    """A calculation over each row and at most `lookback` preceding rows.

    `compute` returns the DataFrame, with any intermediate columns added, and the output expressions. Rows with a
    missing value in any `needs` column are excluded from the calculation and get null outputs. Once those columns
    have been constant for `settles_after` rows, if set, further unchanged rows do not count towards the lookback.
    """

    lookback: int
    compute: Callable[[DataFrame, ChunkWindow], RollingOutputs]
    needs: tuple[str, ...] = ()
    settles_after: int | None = None

    def __call__(
        self, rows: DataFrame, axis: SequenceSpec = CANDLE_SEQUENCE
    ) -> DataFrame:
        """Apply this calculation on its own, as in `candles.transform(rsi())`."""
        return with_rolling(rows, self, axis=axis)


def with_rolling(
    rows: DataFrame,
    *calculations: RollingCalculation,
    axis: SequenceSpec = CANDLE_SEQUENCE
) -> DataFrame:
    """Add the output columns of all calculations, which share one partitioning. No row is added or dropped."""
    sorted_by_lookback = sorted(
        calculations, key=lambda calculation: calculation.lookback
    )
    max_lookbacks = {
        (calculation.needs, calculation.settles_after): calculation.lookback
        for calculation in sorted_by_lookback
    }
    chunked_df = split_into_pieces(
        rows,
        axis,
        [Lookback(num_rows, *rule) for rule, num_rows in max_lookbacks.items()],
    ).rows
    for calculation in calculations:
        chunked_df = _apply(
            chunked_df, calculation, ChunkWindow((*axis.keys, PIECE), axis.order)
        )
    return chunked_df.filter(~col(IS_COPY)).drop(PIECE, IS_COPY)


def _apply(
    rows: DataFrame, calculation: RollingCalculation, chunk: ChunkWindow
) -> DataFrame:
    if calculation.needs:
        flagged_df = rows.withColumn("_visible", all_present(*calculation.needs))
        intermediate_df, outputs = calculation.compute(
            flagged_df, ChunkWindow((*chunk.partition, "_visible"), chunk.order)
        )
        outputs = {
            name: when(col("_visible"), value) for name, value in outputs.items()
        }
    else:
        intermediate_df, outputs = calculation.compute(rows, chunk)
    return intermediate_df.withColumns(outputs).select(
        *dict.fromkeys([*rows.columns, *outputs])
    )
