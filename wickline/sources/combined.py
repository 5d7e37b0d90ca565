"""Combine bars from all sources into one DataFrame."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, unix_millis

from wickline.operators.frames import conform_to_schema, stack
from wickline.schemas import CANDLES_SCHEMA, LONG, TEXT, schema
from wickline.sources.history import explode_page_bars
from wickline.sources.stocks import flatten_feed

COMBINED_BARS_SCHEMA = schema(schema(source=TEXT), CANDLES_SCHEMA, fetched_ms=LONG)


def union_bar_sources(
    candles: DataFrame, pages: DataFrame, stock_feed: DataFrame
) -> DataFrame:
    """Union stored, backfilled and stock bars, tagged with their `source`. No rows are deduplicated or dropped."""
    sources = {
        "store": candles,
        "history": explode_page_bars(pages),
        "stock": flatten_feed(stock_feed).withColumn(
            "open_time", unix_millis("timestamp")
        ),
    }
    return conform_to_schema(
        stack(
            *(bars.withColumn("source", lit(name)) for name, bars in sources.items())
        ),
        COMBINED_BARS_SCHEMA,
    )
