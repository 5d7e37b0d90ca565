"""Parsing of instrument names: `BASE/QUOTE` for a pair, a plain ticker for a stock."""

from pyspark.sql import Column
from pyspark.sql.functions import get, split, substring_index

from wickline.functions.numbers import ColumnOrName


def base_asset(instrument: ColumnOrName) -> Column:
    """Return the text before the first slash, or the whole name if none. Candles are stored under this symbol."""
    return substring_index(instrument, "/", 1)


def quote_asset(instrument: ColumnOrName) -> Column:
    """Return the text after the first slash, or null if there is no slash."""
    return get(split(instrument, "/", 2), 1)
