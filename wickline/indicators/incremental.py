"""Incremental full-history RSI that resumes from one state row per series instead of rereading the history."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    greatest,
    lit,
    max_by,
    try_divide,
)

from wickline.functions.numbers import all_present
from wickline.indicators.momentum import rsi_after_warmup, weighted_moves, with_changes
from wickline.operators.frames import stack
from wickline.operators.joins import skew_join
from wickline.operators.rolling import RollingOutputs, ChunkWindow, RollingCalculation
from wickline.operators.smoothing import make_smoothing_calculation, with_decayed_sums
from wickline.schemas import (
    BAR_KEY_SCHEMA,
    CANDLE_KEY,
    DOUBLE,
    LONG,
    SERIES_KEY,
    schema,
)
from wickline.settings import WILDER_PERIOD

# Per-series state: the last candle, the averages at that candle and the number of candles processed.
RSI_STATE_SCHEMA = schema(
    BAR_KEY_SCHEMA, close=DOUBLE, avg_gain=DOUBLE, avg_loss=DOUBLE, candles=LONG
)

# If flat prices decay the sum of the saved averages below this floor, both are scaled up, preserving their ratio.
MIN_MOVEMENT = 2.0**-200


class RsiUpdate(NamedTuple):
    """The non-null RSI values of the new candles, and the updated state."""

    values: DataFrame
    state: DataFrame


def advance_rsi(
    state: DataFrame, candles: DataFrame, period: int = WILDER_PERIOD
) -> RsiUpdate:
    """Compute RSI for each series' new candles, resuming from `state`, which may be empty.

    The values match a full recomputation. Candles that the state already covers are ignored, so the
    update is idempotent, and a series without new candles keeps its state.
    """
    high_watermarks_df = state.select(*SERIES_KEY, col("open_time").alias("_covered"))
    new_candles_df = (
        skew_join(
            candles.filter(all_present("close")),
            high_watermarks_df,
            SERIES_KEY,
            ["open_time"],
            "left",
        )
        .filter(col("_covered").isNull() | (col("open_time") > col("_covered")))
        .select(*CANDLE_KEY, "close")
    )
    rsi_df = stack(state, new_candles_df).transform(_rolling_rsi_from_state(period))
    new_values_df = rsi_df.filter(
        col("candles").isNull() & col("rsi").isNotNull()
    ).select(*CANDLE_KEY, "rsi")
    next_state_df = rsi_df.groupBy(*SERIES_KEY).agg(
        *(
            max_by(name, "open_time").alias(name)
            for name in ("open_time", "close", "avg_gain", "avg_loss")
        ),
        F.sum(coalesce("candles", lit(1))).alias("candles"),
    )
    return RsiUpdate(new_values_df, next_state_df)


def _rolling_rsi_from_state(period: int) -> RollingCalculation:
    """Build the RSI calculation for series whose first row may be a state row summarizing all earlier candles."""

    def compute(df: DataFrame, chunk: ChunkWindow) -> RollingOutputs:
        state_candle_count = first("candles").over(chunk.so_far)
        row_index = col("_row")
        df = with_changes(df, chunk, "close").withColumn(
            "_row", row_index + coalesce(state_candle_count - 1, lit(0))
        )
        scale_factor = greatest(
            lit(1.0), try_divide(lit(MIN_MOVEMENT), col("avg_gain") + col("avg_loss"))
        )
        moves = weighted_moves(period, is_seed=row_index == 1)
        inputs = {
            name: coalesce(col(f"avg{name}") * scale_factor, move)
            for name, move in moves.items()
        }
        outputs = {
            "avg_gain": col("_gain"),
            "avg_loss": col("_loss"),
            "rsi": rsi_after_warmup(period),
        }
        return with_decayed_sums(df, chunk, inputs, period, row_index), outputs

    return make_smoothing_calculation(compute, ("close",), period)
