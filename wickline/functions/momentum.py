"""RSI expressions, including RSI over the short arrays of closes held in a single poll or in streaming state."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    element_at,
    get,
    greatest,
    lit,
    size,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from wickline.functions.numbers import ColumnOrName, to_column
from wickline.settings import OVERSOLD_THRESHOLD, WILDER_PERIOD


def gain(change: ColumnOrName) -> Column:
    """Return the price change if positive, otherwise 0. A null change stays null."""
    return when(to_column(change) <= 0, 0.0).otherwise(to_column(change))


def loss(change: ColumnOrName) -> Column:
    """Return the absolute price change if negative, otherwise 0. A null change stays null."""
    return gain(-to_column(change))


def rsi_from_averages(average_gain: ColumnOrName, average_loss: ColumnOrName) -> Column:
    """Compute RSI as the average gain's percentage of the sum of both averages, or null if both are zero."""
    return 100 * try_divide(
        average_gain, to_column(average_gain) + to_column(average_loss)
    )


def is_oversold(
    rsi: ColumnOrName = "rsi", threshold: Column | float = OVERSOLD_THRESHOLD
) -> Column:
    """Check whether RSI is strictly below the threshold. False for a missing RSI."""
    return to_column(rsi).isNotNull() & (to_column(rsi) < threshold)


def array_diff(closes: ColumnOrName) -> Column:
    """Return the differences between consecutive elements in an array of closes."""
    num_changes = greatest(size(closes) - 1, lit(0))
    return zip_with(
        F.slice(closes, 2, num_changes),
        F.slice(closes, 1, num_changes),
        lambda current, previous: current - previous,
    )


def final_averages(
    changes: ColumnOrName, period: int = WILDER_PERIOD
) -> tuple[Column, Column]:
    """Return the final Wilder-smoothed average gain and loss of an array of changes, seeded with the first change."""

    def smooth(component_fn: Callable[[Column], Column]) -> Column:
        # The first step smooths the seed with itself, so it is a no-op.
        return aggregate(
            changes,
            component_fn(get(changes, 0)),
            lambda acc, change: acc + (component_fn(change) - acc) / period,
        )

    zero = lit(0.0)
    return smooth(lambda change: greatest(zero, change)), smooth(
        lambda change: greatest(zero, -change)
    )


def running_rsi(closes: ColumnOrName, period: int = WILDER_PERIOD) -> Column:
    """Compute the RSI at each element of an array of closes. The first `period` values are null."""

    def append_averages(acc: Column, change: Column) -> Column:
        previous = element_at(acc, -1)
        components = {"gain": gain(change), "loss": loss(change)}
        averages = (
            coalesce(previous[name] + (x - previous[name]) / period, x).alias(name)
            for name, x in components.items()
        )
        return concat(acc, array(struct(*averages)))

    running_averages = aggregate(
        array_diff(closes),
        array(lit(None).cast("struct<gain:double,loss:double>")),
        append_averages,
    )
    return transform(
        running_averages,
        lambda averages, index: when(
            index >= period, rsi_from_averages(averages["gain"], averages["loss"])
        ),
    )
