"""Partition paths in the bar data lake: `<symbol>/<timeframe>/<year>/<month>/<day>/<name>`.

External tools name partition directories by value only. This package writes Hive-style `key=value` directories.
"""

from urllib.parse import unquote_plus

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    lit,
    replace,
    substring_index,
    translate,
    try_url_decode,
    url_encode,
    when,
)

from wickline.functions.numbers import ColumnOrName, to_column
from wickline.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Maps each partition level, outermost first, to its key in `key=value` directory names.
PARTITION_KEYS = {
    "symbol": "instrument",
    "timeframe": "interval",
    "year": "year",
    "month": "month",
    "day": "day",
}
DATE_PARTITION_COLUMNS = ("year", "month", "day")
DATA_SUFFIX = ".parquet"


def encode_partition_value(value: ColumnOrName) -> Column:
    """Reversibly encode a partition value as ASCII: `A/B` becomes `A~2FB`, and the empty string becomes `~`."""
    escaped = replace(url_encode(value), lit("*"), lit("%2A"))
    return when(to_column(value) == "", "~").otherwise(translate(escaped, "%", "~"))


def decode_partition_value(dir_name: str, key: str) -> str:
    """Decode the value of partition `key` from a directory name, consistently with `path_segment`."""
    if not dir_name.startswith(f"{key}="):
        return dir_name
    encoded = dir_name.removeprefix(f"{key}=")
    return "" if encoded == "~" else unquote_plus(encoded.replace("~", "%"))


def path_segment(path: ColumnOrName, level: str) -> Column:
    """Extract the value of one partition level. Levels are counted from the end, so any lake root works."""
    position_from_end = len(PARTITION_KEYS) + 1 - list(PARTITION_KEYS).index(level)
    segment = substring_index(substring_index(path, "/", -position_from_end), "/", 1)
    encoded = substring_index(segment, "=", -1)
    decoded = when(encoded == "~", "").otherwise(
        try_url_decode(translate(encoded, "~", "%"))
    )
    return when(segment.startswith(f"{PARTITION_KEYS[level]}="), decoded).otherwise(
        segment
    )


def path_metadata(path: ColumnOrName) -> dict[str, Column]:
    """Extract `symbol`, `timeframe` and `file_date` from a file path, without normalizing the date parts."""
    return {
        "symbol": path_segment(path, "symbol"),
        "timeframe": path_segment(path, "timeframe"),
        "file_date": concat_ws(
            "-", *(path_segment(path, level) for level in DATE_PARTITION_COLUMNS)
        ),
    }


def is_data_file(path: ColumnOrName) -> Column:
    """Check whether a path is a Parquet data file rather than a leftover from an interrupted write."""
    return to_column(path).endswith(DATA_SUFFIX)
