"""Conversions between epoch times, UTC dates and local wall-clock times."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    convert_timezone,
    date_from_unix_date,
    dayofmonth,
    expr,
    floor,
    lit,
    minute,
    month,
    pmod,
    substring_index,
    timestamp_add,
    timestamp_millis,
    try_multiply,
    when,
    year,
)

from wickline.functions.numbers import ColumnOrName, to_column
from wickline.settings import DAY_MS, GRID_ORIGIN_MS, LOCAL_TIMEZONE

# Epoch values below this are interpreted as seconds, all others as milliseconds.
SECONDS_LIMIT = 100_000_000_000

# Stock trading hours in local time: 02:00 to 17:59, Monday (0) to Friday (4).
FIRST_STOCK_HOUR = 2
LAST_STOCK_HOUR = 17
LAST_STOCK_WEEKDAY = 4

# The first and last millisecond of the years 1 to 9999.
VALID_EPOCH_MS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)

_DATE_PATTERN = r"\A\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?\z"


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def valid_epoch_ms_or_null(epoch_ms: ColumnOrName) -> Column:
    """Replace out-of-range epoch values with null, since they would make date functions fail."""
    return when(to_column(epoch_ms).between(*VALID_EPOCH_MS_RANGE), to_column(epoch_ms))


def to_epoch_ms(epoch: ColumnOrName) -> Column:
    """Normalize epoch seconds or milliseconds to milliseconds, inferring the unit per row."""
    epoch = to_column(epoch)
    return when(epoch < SECONDS_LIMIT, try_multiply(epoch, lit(1000))).otherwise(epoch)


def wall_clock_to_epoch_ms(utc_timestamp: ColumnOrName) -> Column:
    """Convert a TIMESTAMP_NTZ, interpreted as UTC, to epoch milliseconds."""
    return floor(
        (to_column(utc_timestamp) - _epoch()).cast("decimal(20,6)") * 1000
    ).cast("long")


def text_to_epoch_ms(text: ColumnOrName) -> Column:
    """Parse a UTC `yyyy-MM-dd` or `yyyy-MM-dd HH:mm:ss` string to epoch milliseconds, or null if invalid."""
    text = to_column(text)
    return when(
        text.rlike(_DATE_PATTERN),
        wall_clock_to_epoch_ms(text.try_cast("timestamp_ntz")),
    )


def epoch_ms_to_wall_clock(
    epoch_ms: ColumnOrName, zone: str = LOCAL_TIMEZONE
) -> Column:
    """Convert epoch milliseconds to the wall-clock time in `zone`, as a TIMESTAMP_NTZ."""
    utc_timestamp = timestamp_add(
        "MILLISECOND", valid_epoch_ms_or_null(epoch_ms), _epoch()
    )
    return convert_timezone(lit("UTC"), lit(zone), utc_timestamp)


def local_time_text(epoch_ms: ColumnOrName, zone: str = LOCAL_TIMEZONE) -> Column:
    """Format the local time as `yyyy-MM-dd HH:mm`. Values repeat when DST ends, so never use this as a key."""
    return substring_index(
        epoch_ms_to_wall_clock(epoch_ms, zone).cast("string"), ":", 2
    )


def utc_date(epoch_ms: ColumnOrName) -> Column:
    """Return the UTC calendar date."""
    return date_from_unix_date(floor(to_column(epoch_ms) / DAY_MS).cast("int"))


def utc_date_parts(epoch_ms: ColumnOrName) -> dict[str, Column]:
    """Return the UTC `year`, `month` and `day` columns."""
    date = utc_date(epoch_ms)
    return {"year": year(date), "month": month(date), "day": dayofmonth(date)}


def utc_clock_parts(epoch_ms: ColumnOrName) -> dict[str, Column]:
    """Return the timestamp as `datetime`, along with its UTC `hour` and `minute`."""
    utc_timestamp = epoch_ms_to_wall_clock(epoch_ms, "UTC")
    return {
        "datetime": timestamp_millis(epoch_ms),
        "hour": F.hour(utc_timestamp),
        "minute": minute(utc_timestamp),
    }


def calendar_parts(
    epoch_ms: ColumnOrName, zone: str = LOCAL_TIMEZONE
) -> dict[str, Column]:
    """Return a history table's time columns. Only `timestamp_local` is local; the date (`fecha`) and its parts are UTC."""
    return {
        "id": to_column(epoch_ms),
        "timestamp": timestamp_millis(epoch_ms),
        "timestamp_local": epoch_ms_to_wall_clock(epoch_ms, zone),
        **utc_date_parts(epoch_ms),
        "fecha": utc_date(epoch_ms),
    }


def stock_hours_parts(
    epoch_ms: ColumnOrName, zone: str = LOCAL_TIMEZONE
) -> dict[str, Column]:
    """Return `local_hour`, `local_weekday` (0 is Monday) and an `off_hours` flag for times outside trading hours."""
    local_timestamp = epoch_ms_to_wall_clock(epoch_ms, zone)
    hour = F.hour(local_timestamp)
    weekday = F.weekday(local_timestamp)
    in_trading_hours = hour.between(FIRST_STOCK_HOUR, LAST_STOCK_HOUR) & (
        weekday <= LAST_STOCK_WEEKDAY
    )
    return {
        "local_hour": hour,
        "local_weekday": weekday,
        "off_hours": ~in_trading_hours,
    }


def bar_open_time(epoch_ms: ColumnOrName, duration_ms: Column | int) -> Column:
    """Return the open time of the bar of length `duration_ms` that contains `epoch_ms`."""
    epoch_ms = to_column(epoch_ms)
    return epoch_ms - pmod(epoch_ms - GRID_ORIGIN_MS, lit(duration_ms))
