"""Wilder's directional movement system. Rows with a missing high, low or close are skipped."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, when

from wickline.functions.numbers import ratio_or_zero
from wickline.operators.rolling import RollingOutputs, ChunkWindow, RollingCalculation
from wickline.operators.smoothing import (
    effective_lookback_rows,
    make_smoothing_calculation,
    with_decayed_sums,
    with_unchanged_count,
)
from wickline.settings import WILDER_PERIOD

RANGE_COLUMNS = ("high", "low", "close")


def _directional_movement(move: str, opposite_move: str) -> Column:
    """Return the move if it is positive and exceeds the opposite move, otherwise zero."""
    return when(
        (col(move) > col(opposite_move)) & (col(move) > 0), col(move)
    ).otherwise(0.0)


def _directional_indicators(
    df: DataFrame, chunk: ChunkWindow, period: int
) -> RollingOutputs:
    row_index = col("_row")
    moves_df = with_unchanged_count(df, chunk, RANGE_COLUMNS).withColumns(
        {
            "_up": col("high") - col("_previous_high"),
            "_down": col("_previous_low") - col("low"),
        }
    )
    true_range = when(
        row_index > 0,
        greatest("high", "_previous_close") - least("low", "_previous_close"),
    )
    inputs = {
        "_range": true_range,
        "_plus": _directional_movement("_up", "_down"),
        "_minus": _directional_movement("_down", "_up"),
    }
    return with_decayed_sums(moves_df, chunk, inputs, period, row_index - period), {
        "true_range": true_range,
        "plus_di": when(row_index >= period, 100 * ratio_or_zero("_plus", "_range")),
        "minus_di": when(row_index >= period, 100 * ratio_or_zero("_minus", "_range")),
    }


def directional_index(period: int = WILDER_PERIOD) -> RollingCalculation:
    """Compute `true_range` and, from row `period`, the directional indicators `plus_di` and `minus_di`."""
    return make_smoothing_calculation(
        lambda df, chunk: _directional_indicators(df, chunk, period),
        RANGE_COLUMNS,
        period,
    )


def adx(period: int = WILDER_PERIOD) -> RollingCalculation:
    """Compute the `directional_index` columns and, from row `2 * period - 1`, the trend strength `adx`."""

    def compute(df: DataFrame, chunk: ChunkWindow) -> RollingOutputs:
        df, outputs = _directional_indicators(df, chunk, period)
        df = df.withColumns(
            {"_plus_di": outputs["plus_di"], "_minus_di": outputs["minus_di"]}
        )
        plus_di = col("_plus_di")
        minus_di = col("_minus_di")
        dx = 100 * ratio_or_zero(F.abs(plus_di - minus_di), plus_di + minus_di)
        step = col("_row") - (2 * period - 1)
        smoothed_df = with_decayed_sums(df, chunk, {"_adx": dx / period}, period, step)
        return smoothed_df, outputs | {"adx": when(step >= 0, col("_adx"))}

    # The two smoothing passes are chained, so their lookbacks add up.
    return make_smoothing_calculation(
        compute, RANGE_COLUMNS, period, further_rows=effective_lookback_rows(period)
    )
