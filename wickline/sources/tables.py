"""Read the input tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from wickline.functions.timeframes import Timeframes
from wickline.operators.frames import collect_at_most
from wickline.schemas import INPUT_TABLE_SCHEMAS

MAX_TIMEFRAMES = 1_000


def read_raw_table(
    spark: SparkSession,
    name: str,
    path: str,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read `path` with the schema of input table `name`, in any format Spark supports, such as JSON or CSV."""
    return (
        spark.read.schema(INPUT_TABLE_SCHEMAS[name])
        .format(file_format)
        .options(**options)
        .load(path)
    )


def get_table_path(data_dir: str, name: str) -> str:
    """Return a table's path under `data_dir`, which may be a single Parquet file or a directory of Parquet files."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from `data_dir`."""
    return read_raw_table(spark, name, get_table_path(data_dir, name))


def read_timeframes(spark: SparkSession, data_dir: str) -> Timeframes:
    """Read the configured timeframes."""
    rows = collect_at_most(read_table(spark, data_dir, "timeframes"), MAX_TIMEFRAMES)
    if rows is None:
        raise ValueError(f"The timeframes table holds more than {MAX_TIMEFRAMES} rows")
    return Timeframes(
        {
            row.timeframe: row.minutes
            for row in sorted(rows, key=lambda row: row.minutes)
        }
    )
