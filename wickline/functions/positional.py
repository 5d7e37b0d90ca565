"""Parsing of raw exchange bars: `[time, open, high, low, close, volume]` arrays that may be null or truncated."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import get

from wickline.functions.numbers import ColumnOrName, to_column, nan_to_null
from wickline.functions.times import valid_epoch_ms_or_null
from wickline.schemas import OHLCV_COLUMNS

BAR_FIELD_NAMES = ("open_time", *OHLCV_COLUMNS)


def bar_field(bar: ColumnOrName, name: str) -> Column:
    """Extract one field from a bar array, or null if it is NaN, absent or an out-of-range timestamp."""
    value = get(bar, BAR_FIELD_NAMES.index(name))
    return (
        valid_epoch_ms_or_null(value).cast("long")
        if name == "open_time"
        else nan_to_null(value)
    )


def bar_fields(bar: ColumnOrName) -> list[Column]:
    """Extract all six fields of a bar array as named columns."""
    return [bar_field(bar, name).alias(name) for name in BAR_FIELD_NAMES]


def is_usable(bar: ColumnOrName, previous_bar: ColumnOrName) -> Column:
    """Check that a bar is complete and that its close and the previous close are positive, so its return is defined."""
    is_valid = (bar_field(bar, "close") > 0) & (bar_field(previous_bar, "close") > 0)
    for name in BAR_FIELD_NAMES:
        is_valid &= bar_field(bar, name).isNotNull()
    return is_valid


def usable_bars(bars: ColumnOrName) -> Column:
    """Filter an array to its usable bars, preserving order. The first has no previous bar and is always dropped."""
    bars = to_column(bars)
    return F.filter(bars, lambda bar, index: is_usable(bar, get(bars, index - 1)))
