"""Alert messages and request payloads for chat services."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    format_string,
    lit,
    struct,
    to_json,
    when,
)

from wickline.functions.numbers import ColumnOrName, to_column

# Templates for messages sent to subscribers: the oversold alert and the fetch failure notice.
ALERT_FORMAT = "⚠️ RSI %s %s\n%s\nRSI = %s"
NOTICE_FORMAT = "error al buscar informacion de %s"
NO_LOCAL_TIME = "None"


def two_decimals(value: ColumnOrName) -> Column:
    """Format a number to two decimal places with half-even rounding, since `%.2f` would round half up."""
    return call_function("format_number", to_column(value), lit("0.00"))


def alert_message() -> Column:
    """Build the alert message from the `symbol`, `timeframe`, `local_time` and `rsi` columns."""
    local_time = coalesce("local_time", lit(NO_LOCAL_TIME))
    return format_string(
        ALERT_FORMAT, "symbol", "timeframe", local_time, two_decimals("rsi")
    )


def fetch_failure_notice(pair: ColumnOrName) -> Column:
    """Build the message reporting that a pair's bars could not be fetched."""
    return format_string(NOTICE_FORMAT, pair)


def payload(
    channel: ColumnOrName, target: ColumnOrName, message: ColumnOrName
) -> Column:
    """Build the JSON request body that sends `message` to `target`, or null for an unsupported channel type."""
    channel = to_column(channel)
    target = to_column(target)
    message = to_column(message)
    telegram_body = struct(
        target.alias("chat_id"), message.alias("text"), lit("HTML").alias("parse_mode")
    )
    discord_body = struct(target.alias("username"), message.alias("content"))
    return when(channel == "telegram", to_json(telegram_body)).when(
        channel == "discord", to_json(discord_body)
    )
