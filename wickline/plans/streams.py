"""Streaming jobs, each run by replaying a recorded table in several batches with a restart between batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wickline.plans.snapshot import read_optional_table, import_snapshot_alerts
from wickline.schemas import OHLCV_COLUMNS
from wickline.session import new_scratch_dir
from wickline.sources.tables import read_table, read_timeframes
from wickline.storage.bar_lake import DATE_PARTITION_COLUMNS
from wickline.streaming.backlog import replay
from wickline.streaming.pages import LakeIngestJob
from wickline.streaming.polls import FetchOutageJob, LiveTrackerJob
from wickline.streaming.revisions import CandleUpsertJob, LiveRsiJob, RevisionAlertJob
from wickline.streaming.ticks import ClosedBarJob, TickAlertJob
from wickline.tracker.alerts import OversoldRule


def stream_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the tracker on the poll stream from an empty store, and return the candles, flagging those with alerts."""
    rule = OversoldRule(read_timeframes(spark, data_dir))
    job = LiveTrackerJob(
        spark,
        new_scratch_dir(spark, "live-tracker"),
        read_table(spark, data_dir, "channels"),
        rule,
    )
    replay(job, read_table(spark, data_dir, "exchange_polls"))
    return job.candles()


def stream_candle_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the revision stream into the store and return the stored candles."""
    job = CandleUpsertJob(
        spark,
        new_scratch_dir(spark, "live-upserts"),
        read_optional_table(spark, data_dir, "candles"),
    )
    replay(job, read_table(spark, data_dir, "candle_updates"))
    return job.store.candles("revision")


def stream_closed_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the trade stream into one-minute candles, emitting each once it is final."""
    job = ClosedBarJob(spark, new_scratch_dir(spark, "live-bars"))
    replay(job, read_table(spark, data_dir, "ticks"))
    return job.bars()


def stream_rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RSI of each bar in the revision stream as of the arrival of a newer bar."""
    job = LiveRsiJob(spark, new_scratch_dir(spark, "live-rsi"))
    replay(job, read_table(spark, data_dir, "candle_updates"))
    return job.values()


def stream_alerts_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise each alert from the revision stream exactly once, and return the raised alerts."""
    rule = OversoldRule(read_timeframes(spark, data_dir))
    job = RevisionAlertJob(
        spark,
        new_scratch_dir(spark, "live-alerts"),
        read_table(spark, data_dir, "channels"),
        rule,
    )
    import_snapshot_alerts(job.ledger, data_dir)
    replay(job, read_table(spark, data_dir, "candle_updates"))
    return job.raised()


def stream_tick_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the oversold 15-minute candles aggregated from the trade stream."""
    job = TickAlertJob(spark, new_scratch_dir(spark, "live-tick-alerts"))
    replay(job, read_table(spark, data_dir, "ticks"))
    return job.alerts()


def stream_lake_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest backfill pages into an empty lake as they arrive, and return the lake's bars."""
    job = LakeIngestJob(spark, new_scratch_dir(spark, "live-lake"))
    replay(job, read_table(spark, data_dir, "history_pages"))
    pair = col("symbol").alias("pair")
    return job.lake.read_with_days().select(
        pair,
        "timeframe",
        "open_time",
        *OHLCV_COLUMNS,
        "page_id",
        *DATE_PARTITION_COLUMNS
    )


def stream_fetch_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each pair's fetch outages in the poll stream, including ongoing ones."""
    job = FetchOutageJob(spark, new_scratch_dir(spark, "live-outages"))
    replay(job, read_table(spark, data_dir, "exchange_polls"))
    return job.closed().unionByName(job.ongoing()).drop("notice")
