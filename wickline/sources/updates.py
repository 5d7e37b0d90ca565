"""Conform incoming bars from collectors to the candle store schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit, nullif, unix_millis, when
from pyspark.sql.types import (
    DataType,
    DateType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from wickline.functions.times import to_epoch_ms, wall_clock_to_epoch_ms
from wickline.operators.frames import conform_to_schema
from wickline.schemas import CANDLE_KEY, CANDLE_UPDATES_SCHEMA, CANDLES_SCHEMA


def normalize_candles(
    bars: DataFrame,
    symbol: str | None = None,
    timeframe: str | None = None,
    schema: StructType = CANDLES_SCHEMA,
) -> DataFrame:
    """Conform a DataFrame of bars to the candle schema, setting `symbol` and `timeframe` if provided.

    `open_time` may be a timestamp, a date, epoch seconds or epoch milliseconds. NaN values and missing columns
    become null, and extra columns are dropped.
    """
    literal_columns = {
        name: lit(value)
        for name, value in (("symbol", symbol), ("timeframe", timeframe))
        if value is not None
    }
    open_time = _epoch_ms(col("open_time"), bars.schema["open_time"].dataType)
    return conform_to_schema(
        bars.withColumns({**literal_columns, "open_time": open_time}), schema
    )


def _epoch_ms(time_col: Column, data_type: DataType) -> Column:
    if isinstance(data_type, TimestampType):
        return unix_millis(time_col)
    if isinstance(data_type, TimestampNTZType | DateType):
        return wall_clock_to_epoch_ms(time_col.cast("timestamp_ntz"))
    return to_epoch_ms(time_col.try_cast("long"))


def get_valid_updates(updates: DataFrame) -> DataFrame:
    """Normalize updates and drop those with a null key column."""
    return normalize_candles(updates, schema=CANDLE_UPDATES_SCHEMA).dropna(
        subset=list(CANDLE_KEY)
    )


def update_rejection_reason() -> Column:
    """Return a rejection reason listing an update's missing key columns, or null if the update is valid."""
    key_columns = {
        "symbol": col("symbol"),
        "timeframe": col("timeframe"),
        "open_time": to_epoch_ms("open_time"),
    }
    reasons = concat_ws(
        ",",
        *(
            when(value.isNull(), f"missing_{name}")
            for name, value in key_columns.items()
        ),
    )
    return nullif(reasons, lit(""))
