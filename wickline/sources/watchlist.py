"""Manually maintained watchlists of crypto pairs and stocks. Names are matched exactly, including any typos."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by

from wickline.functions.instruments import base_asset, quote_asset
from wickline.operators.ranking import with_row_number

CRYPTO = "crypto"


def get_distinct_instruments(watchlist: DataFrame) -> DataFrame:
    """Return one row per instrument, with its first `entry_no`, its number of `entries` and its storage `symbol`.

    The storage symbol defaults to the base asset if the watchlist has no `symbol` column.
    """
    symbol = (
        min_by("symbol", "entry_no")
        if "symbol" in watchlist.columns
        else base_asset("instrument")
    )
    return watchlist.groupBy("asset_class", "instrument").agg(
        F.min("entry_no").alias("entry_no"),
        count("*").alias("entries"),
        symbol.alias("symbol"),
    )


def filter_crypto_entries(watchlist: DataFrame) -> DataFrame:
    """Return the crypto entries, which are polled from an exchange."""
    return watchlist.filter(col("asset_class") == CRYPTO)


def build_instrument_table(watchlist: DataFrame) -> DataFrame:
    """Combine both watchlists into one table, crypto first. `collides` flags instruments that share a storage symbol."""
    ordered = with_row_number(
        get_distinct_instruments(watchlist),
        [],
        [col("asset_class") != CRYPTO, "entry_no"],
        "position",
    )
    collision_flags = ordered.groupBy("symbol").agg((count("*") > 1).alias("collides"))
    quote = quote_asset("instrument").alias("quote_asset")
    return ordered.join(collision_flags, "symbol").select(
        "asset_class", "instrument", "position", "symbol", quote, "entries", "collides"
    )
