"""Column groups and the declared schema of every input table."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

SERIES_KEY = ("symbol", "timeframe")
CANDLE_KEY = (*SERIES_KEY, "open_time")
ALERT_KEY = (*CANDLE_KEY, "alert_type")
PRICE_COLUMNS = ("open", "high", "low", "close")
OHLCV_COLUMNS = (*PRICE_COLUMNS, "volume")

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
INSTANT = TimestampType()


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas` followed by `columns`."""
    base_fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


BAR_KEY_SCHEMA = schema(symbol=TEXT, timeframe=TEXT, open_time=LONG)
BAR_VALUES_SCHEMA = schema(**dict.fromkeys(OHLCV_COLUMNS, DOUBLE))

# Bars in the raw exchange format: each is [time in epoch ms, open, high, low, close, volume].
BAR_ARRAY_TYPE = ArrayType(ArrayType(DOUBLE))

CANDLES_SCHEMA = schema(BAR_KEY_SCHEMA, BAR_VALUES_SCHEMA, rsi=DOUBLE, local_time=TEXT)
ALERTS_SCHEMA = schema(BAR_KEY_SCHEMA, alert_type=TEXT)
CANDLE_UPDATES_SCHEMA = schema(schema(revision=LONG), CANDLES_SCHEMA, submitted_ms=LONG)
TIMEFRAMES_SCHEMA = schema(timeframe=TEXT, minutes=INT)
CHANNELS_SCHEMA = schema(channel_id=LONG, channel=TEXT, target=TEXT)
WATCHLIST_SCHEMA = schema(entry_no=LONG, instrument=TEXT, asset_class=TEXT)
TICKS_SCHEMA = schema(
    seq=LONG, pair=TEXT, trade_ms=LONG, price=DOUBLE, size=DOUBLE, received_ms=LONG
)
EXCHANGE_POLLS_SCHEMA = schema(
    poll_id=LONG,
    pair=TEXT,
    timeframe=TEXT,
    fetched_ms=LONG,
    bars=BAR_ARRAY_TYPE,
    error_text=TEXT,
)
HISTORY_PAGES_SCHEMA = schema(
    page_id=LONG,
    backfill_id=LONG,
    page_no=INT,
    pair=TEXT,
    timeframe=TEXT,
    since_ms=LONG,
    fetched_ms=LONG,
    bars=BAR_ARRAY_TYPE,
)
STOCK_FEED_SCHEMA = schema(
    download_id=LONG,
    row_no=INT,
    ticker=TEXT,
    timeframe=TEXT,
    fetched_ms=LONG,
    bar_time=INSTANT,
    prices=schema(Close=DOUBLE, High=DOUBLE, Low=DOUBLE, Open=DOUBLE, Volume=LONG),
)
LAKE_ROWS_SCHEMA = schema(
    schema(
        file_path=TEXT,
        row_no=INT,
        timestamp_ms=LONG,
        timestamp_ts=INSTANT,
        date_text=TEXT,
        datetime_ts=INSTANT,
    ),
    BAR_VALUES_SCHEMA,
)

INPUT_TABLE_SCHEMAS = {
    "alerts": ALERTS_SCHEMA,
    "candle_updates": CANDLE_UPDATES_SCHEMA,
    "candles": CANDLES_SCHEMA,
    "channels": CHANNELS_SCHEMA,
    "exchange_polls": EXCHANGE_POLLS_SCHEMA,
    "history_pages": HISTORY_PAGES_SCHEMA,
    "lake_rows": LAKE_ROWS_SCHEMA,
    "stock_feed": STOCK_FEED_SCHEMA,
    "ticks": TICKS_SCHEMA,
    "timeframes": TIMEFRAMES_SCHEMA,
    "watchlist": WATCHLIST_SCHEMA,
}
