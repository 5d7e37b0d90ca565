"""Numeric expressions for prices that may be missing (null or NaN)."""

import json
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    from_json,
    isnan,
    lit,
    log,
    nanvl,
    pmod,
    rint,
    try_divide,
    when,
)

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, passing an existing Column through unchanged."""
    return col(value) if isinstance(value, str) else value


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Build an array or map literal of type `data_type`. `F.lit` would make one JVM call per element."""
    return from_json(lit(json.dumps(value)), data_type)


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null. Apply this before comparisons, since Spark orders NaN above every number."""
    return nanvl(value, lit(None).cast("double"))


def all_present(*values: ColumnOrName) -> Column:
    """Check that none of the values is null or NaN."""
    return reduce(
        and_, (to_column(value).isNotNull() & ~isnan(value) for value in values)
    )


def positive(*values: ColumnOrName) -> Column:
    """Check that all values are present and greater than zero. The result is never null."""
    return reduce(
        and_, (all_present(value) & (to_column(value) > 0) for value in values)
    )


def log_return(close: ColumnOrName, previous_close: ColumnOrName) -> Column:
    """Return ln(close / previous_close), or null unless both are positive."""
    return when(positive(close, previous_close), log(try_divide(close, previous_close)))


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide the numerator by the denominator, returning 0 when the denominator is zero."""
    return when(to_column(denominator) == 0, 0.0).otherwise(
        try_divide(numerator, denominator)
    )


def floor_to_multiple(value: ColumnOrName, step: Column | int) -> Column:
    """Round an integer value down to the nearest multiple of `step`."""
    return to_column(value) - pmod(value, lit(step))


def round_half_even(
    value: ColumnOrName, decimals: int, tolerance: float = 1e-9
) -> Column:
    """Round half to even, treating values within `tolerance` of a midpoint as ties."""
    scale = 10.0**decimals
    scaled = to_column(value) * scale
    midpoint = floor(scaled) + 0.5
    return (
        rint(
            when(F.abs(scaled - midpoint) <= tolerance * scale, midpoint).otherwise(
                scaled
            )
        )
        / scale
    )
