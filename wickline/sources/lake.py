"""Read a data lake of bars: a directory tree of small Parquet files whose time columns vary in name and type.

Spark's Parquet source requires one type per column, but `timestamp` can be numeric in one file and a timestamp
in another. Files are therefore read in groups that share a schema and unioned into *lake rows*, which have one
column per time representation, followed by any extra columns from the files.
"""

from collections import defaultdict
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    expr,
    lit,
    replace,
    substring_index,
    timestamp_add,
    timestamp_micros,
    timestamp_millis,
    unix_millis,
    url_decode,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import NumericType

from wickline.files import HadoopFileSystem
from wickline.functions.lake_paths import (
    DATE_PARTITION_COLUMNS,
    PARTITION_KEYS,
    is_data_file,
    path_metadata,
    path_segment,
)
from wickline.functions.times import (
    valid_epoch_ms_or_null,
    text_to_epoch_ms,
    utc_clock_parts,
    epoch_ms_to_wall_clock,
    wall_clock_to_epoch_ms,
)
from wickline.operators.frames import empty, stack
from wickline.operators.ranking import deduplicate_by_precedence, with_row_number
from wickline.schemas import CANDLE_KEY, LAKE_ROWS_SCHEMA, OHLCV_COLUMNS, SERIES_KEY
from wickline.session import checkpointed, session_setting, get_parallelism
from wickline.sources.lake_files import (
    FileGroup,
    PartitionPatterns,
    list_file_groups,
    read_files,
)

# Deduplication order: among lake rows for the same bar, the one with the highest values in these columns is kept.
FILE_ORDER = ("file_path", "row_no")

# By default, Spark launches a listing job for as few as a few dozen paths, with one task per path.
LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
LISTING_THRESHOLD_CONF = "spark.sql.sources.parallelPartitionDiscovery.threshold"
PARALLEL_LISTING_THRESHOLD = 256

# Without this, Spark rejects files with nanosecond timestamps, which pandas writes. It must stay set while rows are read.
NANOS_AS_LONG_CONF = "spark.sql.legacy.parquet.nanosAsLong"


def scan_lake(
    spark: SparkSession, root: str, patterns: PartitionPatterns = PartitionPatterns()
) -> DataFrame:
    """Read all data files in matching day partitions as lake rows. The result is empty if nothing matches.

    `file_path` starts with the root directory's name. Columns with incompatible types across files are cast to string.
    """
    root = HadoopFileSystem(spark, root).qualified(root)
    group_dfs = [
        _normalize_lake_rows(_read_file_group(spark, root, group), group)
        for group in list_file_groups(spark, root, patterns)
    ]
    column_types = defaultdict(set)
    for field in (field for df in group_dfs for field in df.schema):
        column_types[field.name].add(
            "number" if isinstance(field.dataType, NumericType) else field.dataType
        )
    string_casts = {
        name: _quoted_col(name).cast("string")
        for name in column_types
        if len(column_types[name]) > 1
    }
    aligned_dfs = (
        df.withColumns(
            {name: string_casts[name] for name in df.columns if name in string_casts}
        )
        for df in group_dfs
    )
    return stack(empty(spark, LAKE_ROWS_SCHEMA), *aligned_dfs)


def load_instruments(
    spark: SparkSession, root: str, patterns: Sequence[str]
) -> DataFrame:
    """Load the lake rows of the instruments matching each `pattern`, with their decoded names and `datetime`."""
    pattern_dfs = (
        scan_lake(spark, root, PartitionPatterns(pattern)).withColumn(
            "pattern", lit(pattern)
        )
        for pattern in patterns
    )
    path_columns = {
        "instrument": path_segment("file_path", "symbol"),
        "timeframe": path_segment("file_path", "timeframe"),
    }
    return stack(*pattern_dfs).withColumns(
        path_columns | {"datetime": timestamp_millis(lake_time_ms())}
    )


def _read_file_group(spark: SparkSession, root: str, group: FileGroup) -> DataFrame:
    """Read a file group with nanosecond timestamps as longs, adding the file path (`_path`) and row index (`_place`)."""
    arrow_schema = pa.schema(
        field.with_type(pa.int64()) if _is_nanosecond_timestamp(field.type) else field
        for field in group.schema
    )
    spark_schema = from_arrow_schema(arrow_schema, prefer_timestamp_ntz=True)
    if isinstance(group.paths, DataFrame):
        return read_files(group.paths, root, spark_schema)
    if arrow_schema != group.schema:
        spark.conf.set(NANOS_AS_LONG_CONF, "true")
    with (
        session_setting(spark, LISTING_PARALLELISM_CONF, get_parallelism(spark)),
        session_setting(spark, LISTING_THRESHOLD_CONF, PARALLEL_LISTING_THRESHOLD),
    ):
        df = (
            spark.read.schema(spark_schema)
            .option("recursiveFileLookup", True)
            .parquet(*group.paths)
        )
    path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    return df.select(
        "*", path.alias("_path"), col("_metadata.row_index").alias("_place")
    )


def _normalize_lake_rows(df: DataFrame, group: FileGroup) -> DataFrame:
    columns = {
        level: path_segment("_path", level).try_cast("int")
        for level in DATE_PARTITION_COLUMNS
        if group.keyed
    }
    columns["row_no"] = col("_place")
    for field in group.schema:
        name, value = _normalize_lake_column(field)
        columns[name] = (
            coalesce(columns[name], value)
            if name.startswith("timestamp_") and name in columns
            else value
        )
    columns["file_path"] = substring_index("_path", "/", -len(PARTITION_KEYS) - 2)
    typed_columns = {
        field.name: columns[field.name].try_cast(field.dataType)
        for field in LAKE_ROWS_SCHEMA
        if field.name in columns
    }
    return df.select(
        *(value.alias(name) for name, value in (columns | typed_columns).items())
    )


def _normalize_lake_column(field: pa.Field) -> tuple[str, Column]:
    """Map a file column to its lake row name and expression. Timestamps without a time zone are treated as UTC."""
    value = _quoted_col(field.name)
    is_tz_aware = getattr(field.type, "tz", None) is not None
    if _is_nanosecond_timestamp(field.type):
        micros = expr(f"`{field.name}` DIV 1000")
        epoch = expr("TIMESTAMP_NTZ '1970-01-01'")
        value = (
            timestamp_micros(micros)
            if is_tz_aware
            else timestamp_add("MICROSECOND", micros, epoch)
        )
    name = "timestamp" if field.name == "open_time" else field.name
    if name not in ("timestamp", "date", "datetime"):
        return name, value
    if pa.types.is_temporal(field.type):
        epoch_ms = (
            unix_millis(value)
            if is_tz_aware
            else wall_clock_to_epoch_ms(value.cast("timestamp_ntz"))
        )
    elif name == "date":
        return "date_text", value
    elif name == "timestamp" and pa.types.is_primitive(field.type):
        return "timestamp_ms", value
    else:
        epoch_ms = text_to_epoch_ms(value.cast("string"))
    if name == "date":
        return "date_text", substring_index(
            epoch_ms_to_wall_clock(epoch_ms, "UTC").cast("string"), ".", 1
        )
    return f"{name}_ts", value if is_tz_aware else timestamp_millis(epoch_ms)


def _is_nanosecond_timestamp(data_type: pa.DataType) -> bool:
    return pa.types.is_timestamp(data_type) and data_type.unit == "ns"


def _quoted_col(name: str) -> Column:
    return col(f"`{name}`")


def lake_time_ms() -> Column:
    """Return a lake row's timestamp in epoch ms from its first valid time column, or null if there is none."""
    return coalesce(
        valid_epoch_ms_or_null("timestamp_ms"),
        unix_millis("timestamp_ts"),
        text_to_epoch_ms("date_text"),
        unix_millis("datetime_ts"),
    )


def in_time_order(lake_rows: DataFrame) -> DataFrame:
    """Sort rows by timestamp across all series, nulls last, and add a zero-based `position`.

    Extra file columns follow the OHLCV columns, unless their names collide with an output column.
    """
    timestamped = lake_rows.withColumn("_ms", lake_time_ms()).withColumns(
        utc_clock_parts("_ms")
    )
    extra_columns = (
        name
        for name in lake_rows.columns
        if name not in (*LAKE_ROWS_SCHEMA.names, "position")
    )
    columns = [
        _quoted_col(name)
        for name in dict.fromkeys(
            ["datetime", "hour", "minute", *OHLCV_COLUMNS, *extra_columns]
        )
    ]
    # A sort scans its input twice, and checkpointing the rows is cheaper than reopening the lake's small files.
    materialized = checkpointed(timestamped.select(*FILE_ORDER, *columns))
    ordered = with_row_number(
        materialized, [], [asc_nulls_last("datetime"), *FILE_ORDER], "_no"
    )
    return ordered.select(*FILE_ORDER, (col("_no") - 1).alias("position"), *columns)


def lake_rows_to_bars(lake_rows: DataFrame) -> DataFrame:
    """Convert data file rows to bars, taking the series key from the path. `open_time` is null if a row has no timestamp."""
    rows_with_metadata = lake_rows.where(is_data_file("file_path")).withColumns(
        path_metadata("file_path")
    )
    return rows_with_metadata.select(
        *SERIES_KEY,
        lake_time_ms().alias("open_time"),
        *OHLCV_COLUMNS,
        "file_date",
        *FILE_ORDER,
    )


def with_file_metadata(lake_rows: DataFrame) -> DataFrame:
    """Return data file rows with their `datetime` and the symbol, timeframe and date parsed from the file path."""
    datetime = timestamp_millis("open_time").alias("datetime")
    return lake_rows_to_bars(lake_rows).select(
        *FILE_ORDER, *SERIES_KEY, "file_date", datetime, *OHLCV_COLUMNS
    )


def distinct_bars(lake_rows: DataFrame, is_valid: Column) -> DataFrame:
    """Deduplicate timestamped bars, keeping the last row in file order that satisfies `is_valid`."""
    return deduplicate_by_precedence(
        lake_rows_to_bars(lake_rows).where(col("open_time").isNotNull() & is_valid),
        CANDLE_KEY,
        FILE_ORDER,
    )
