"""Three variants of the relative strength index (RSI). All of them skip rows with a missing price."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, lit, size, when

from wickline.functions.momentum import final_averages, gain, loss, rsi_from_averages
from wickline.operators.frames import with_columns_evaluated_once
from wickline.operators.rolling import RollingOutputs, ChunkWindow, RollingCalculation
from wickline.operators.smoothing import (
    make_smoothing_calculation,
    with_decayed_sums,
    with_unchanged_count,
)
from wickline.settings import PRICE_CHANGES_PER_POLL, WILDER_PERIOD


def with_changes(df: DataFrame, chunk: ChunkWindow, column: str) -> DataFrame:
    """Add the helper columns from `with_unchanged_count` and `_change`, the difference from the previous row."""
    return with_unchanged_count(df, chunk, [column]).withColumn(
        "_change", col(column) - col(f"_previous_{column}")
    )


def weighted_moves(period: int, is_seed: Column) -> dict[str, Column]:
    """Return the contribution of `_change` to `_gain` and `_loss`, weighted 1 on the seed row, else 1/period."""
    divisor = when(is_seed, 1).otherwise(period)
    return {"_gain": gain("_change") / divisor, "_loss": loss("_change") / divisor}


def with_wilder_averages(
    changes: DataFrame, chunk: ChunkWindow, period: int, zero_seeded: bool = False
) -> DataFrame:
    """Add Wilder's averages `_gain` and `_loss` to the output of `with_changes`."""
    is_seed = lit(False) if zero_seeded else col("_row") == 1
    return with_decayed_sums(
        changes, chunk, weighted_moves(period, is_seed), period, col("_row")
    )


def rsi_after_warmup(period: int) -> Column:
    """Compute RSI from the output of `with_wilder_averages`; null until `period` changes have been averaged."""
    return when(col("_row") >= period, rsi_from_averages("_gain", "_loss"))


def with_list_rsi(
    df: DataFrame, changes: str, period: int = WILDER_PERIOD, name: str = "rsi"
) -> DataFrame:
    """Add the final RSI of each row's `changes` array; null if it has fewer than `period` elements."""
    average_gain, average_loss = final_averages(changes, period)
    averages_df = with_columns_evaluated_once(
        df, _gain=average_gain, _loss=average_loss
    )
    rsi_value = when(size(changes) >= period, rsi_from_averages("_gain", "_loss"))
    return averages_df.withColumn(name, rsi_value).drop("_gain", "_loss")


def wilder_averages(
    column: str = "close", period: int = WILDER_PERIOD
) -> RollingCalculation:
    """Compute `gain`, `loss` and their averages `avg_gain` and `avg_loss`, which are null before row `period`."""

    def compute(df: DataFrame, chunk: ChunkWindow) -> RollingOutputs:
        is_warmed_up = col("_row") >= period
        return with_wilder_averages(with_changes(df, chunk, column), chunk, period), {
            "gain": gain("_change"),
            "loss": loss("_change"),
            "avg_gain": when(is_warmed_up, col("_gain")),
            "avg_loss": when(is_warmed_up, col("_loss")),
        }

    return make_smoothing_calculation(compute, (column,), period)


def rsi(
    column: str = "close", period: int = WILDER_PERIOD, name: str = "rsi"
) -> RollingCalculation:
    """Compute the RSI used by alerts over the full history, seeding the averages with the first change.

    The result is null before row `period` and until the price first changes.
    """

    def compute(df: DataFrame, chunk: ChunkWindow) -> RollingOutputs:
        return with_wilder_averages(with_changes(df, chunk, column), chunk, period), {
            name: rsi_after_warmup(period)
        }

    return make_smoothing_calculation(compute, (column,), period)


def rsi_zero_seeded(
    column: str = "close", period: int = WILDER_PERIOD, name: str = "rsi"
) -> RollingCalculation:
    """Compute the zero-seeded RSI used in research. It starts one row before `rsi` and is 100 with no losses."""

    def compute(df: DataFrame, chunk: ChunkWindow) -> RollingOutputs:
        averages_df = with_wilder_averages(
            with_changes(df, chunk, column), chunk, period, zero_seeded=True
        )
        rsi_value = when(col("_loss") == 0, 100.0).otherwise(
            rsi_from_averages("_gain", "_loss")
        )
        return averages_df, {name: when(col("_row") >= period - 1, rsi_value)}

    return make_smoothing_calculation(compute, (column,), period)


def rsi_trailing(
    column: str = "close",
    period: int = WILDER_PERIOD,
    changes: int = PRICE_CHANGES_PER_POLL,
    name: str = "rsi",
) -> RollingCalculation:
    """Recompute `rsi` over each row's last `changes` price changes, matching what a live poll would report.

    The `changes` output column holds the number of changes in the window.
    """

    def compute(df: DataFrame, chunk: ChunkWindow) -> RollingOutputs:
        recent_changes = collect_list("_change").over(chunk.last(changes))
        df = with_changes(df, chunk, column).withColumn("_recent", recent_changes)
        return with_list_rsi(df, "_recent", period, "_rsi"), {
            "changes": size("_recent"),
            name: col("_rsi"),
        }

    return RollingCalculation(changes, compute, needs=(column,))
