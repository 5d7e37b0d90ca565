"""Builders for small synthetic test inputs."""

from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wickline.schemas import CHANNELS_SCHEMA
from wickline.settings import HOUR_MS, MINUTE_MS, TIMEFRAME_MINUTES

# Monday 2024-01-01 00:00 UTC.
MONDAY_MS = 1_704_067_200_000
NAN = float("nan")

FALLING_CLOSES = [100.0 - step for step in range(30)]
RISING_CLOSES = FALLING_CLOSES[::-1]


def make_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table from dictionaries, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_table(schema, rows), schema)


def append_parquet_file(
    directory: Path, schema: StructType, rows: Iterable[dict]
) -> None:
    """Write the rows to a new Parquet file in the directory."""
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_table(schema, rows),
        directory / f"{len(list(directory.iterdir()))}.parquet",
    )


def make_candles(
    closes: Sequence,
    symbol: str = "AAA",
    timeframe: str = "1d",
    start: int = MONDAY_MS,
    **columns,
) -> list[dict]:
    """Build consecutive candles from close prices. Pass extra columns as lists with one value per candle."""
    interval_ms = TIMEFRAME_MINUTES.get(timeframe, 60) * MINUTE_MS
    return [
        {
            "symbol": symbol,
            "timeframe": timeframe,
            "open_time": start + i * interval_ms,
            "close": close,
        }
        | {name: column_values[i] for name, column_values in columns.items()}
        for i, close in enumerate(closes)
    ]


def make_hourly_bars(closes: Sequence, start: int = MONDAY_MS) -> list[list]:
    return [
        [float(start + i * HOUR_MS), 1.0, 200.0, 0.5, close, 10.0]
        for i, close in enumerate(closes)
    ]


def make_poll(poll_id: int, pair: str, closes: Sequence | None, **columns) -> dict:
    """Build an hourly poll fetched while its 30th bar was still open. Pass `closes=None` for a failed poll."""
    bars = None if closes is None else make_hourly_bars(closes)
    defaults = {
        "timeframe": "1h",
        "fetched_ms": MONDAY_MS + 29 * HOUR_MS + poll_id,
        "bars": bars,
    }
    return {"poll_id": poll_id, "pair": pair} | defaults | columns


def channels(spark: SparkSession) -> DataFrame:
    """Return two supported channels and one unsupported channel. The chat id and names are fake."""
    rows = [
        (1, "telegram", "-42"),
        (2, "discord", 'Búho "de noche"'),
        (3, "pigeon", "loft"),
    ]
    return make_df(
        spark,
        CHANNELS_SCHEMA,
        (dict(zip(CHANNELS_SCHEMA.names, channel)) for channel in rows),
    )


def values(df: DataFrame, column: str, order: str = "open_time") -> list:
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[order])]


def list_parquet_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))
