"""Jobs that load, query and validate the candle store."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wickline.analytics import quality
from wickline.analytics.indicator_study import indicator_study
from wickline.analytics.revisions import version_history
from wickline.functions.times import to_epoch_ms
from wickline.operators.frames import stack
from wickline.plans.snapshot import SNAPSHOT_MS, resolve_job_home, read_optional_table
from wickline.schemas import (
    ALERT_KEY,
    CANDLE_KEY,
    INPUT_TABLE_SCHEMAS,
    OHLCV_COLUMNS,
    SERIES_KEY,
)
from wickline.session import checkpointed
from wickline.sources.history import build_history_candles
from wickline.sources.tables import read_table, read_timeframes, get_table_path
from wickline.sources.updates import normalize_candles
from wickline.storage.alert_book import AlertLedger
from wickline.storage.candle_store import CandleStore, in_range
from wickline.storage.editions import write_snapshot
from wickline.storage.tables import Table, require_columns
from wickline.tracker.alerts import get_latest_candles
from wickline.tracker.run import TrackerPaths

# Chart panels for one symbol, as (timeframe, first open time, last open time). None means unbounded.
CHART_SYMBOL = "ZENTHA"
CHART_PANELS = (
    ("1m", 1_672_531_200_000, 1_706_504_400_000),
    ("1h", 1_706_400_000_000, None),
    ("1d", None, 1_705_881_600_000),
    ("5m", None, None),
)

# The series and open time range of the single-series study, and the quantiles that mark low and high prices.
STUDY_RANGE = (CHART_SYMBOL, "1m", 1_706_400_000_000, 1_706_504_400_000)
STUDY_QUANTILES = (0.1, 0.9)


def candle_upsert(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Upsert the collectors' updates, keeping the highest revision per key, and return the stored candles."""
    return _open_updated_store(
        spark, data_dir, resolve_job_home(spark, home, "upsert")
    ).candles("revision")


def store_indicator_study(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Upsert the updates, then compute indicators on the lows of all series and the highs within `STUDY_RANGE`."""
    store = _open_updated_store(spark, data_dir, resolve_job_home(spark, home, "study"))
    market_study = indicator_study(
        store.read_range(), "low", period=9, window=30, quantiles=STUDY_QUANTILES
    )
    series_study = indicator_study(
        store.read_range(*STUDY_RANGE),
        "high",
        period=21,
        window=50,
        quantiles=STUDY_QUANTILES,
    )
    return market_study.select(lit("market").alias("study"), "*").union(
        series_study.select(lit("single"), "*")
    )


def backfill_into_store(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Upsert backfilled history and return the stored candles, each marked `inserted`, `replaced` or `kept`."""
    store = _open_store(spark, data_dir, resolve_job_home(spark, home, "backfill"))
    backfill_candles = checkpointed(
        build_history_candles(read_table(spark, data_dir, "history_pages"))
    )
    actions = store.foresee(backfill_candles)
    store.upsert(backfill_candles)
    return (
        store.candles()
        .join(actions, list(CANDLE_KEY), "left")
        .fillna({"action": "kept"})
    )


def candle_range_read(
    spark: SparkSession,
    data_dir: str,
    symbol: str = CHART_SYMBOL,
    panels: Sequence[tuple[str, int | None, int | None]] = CHART_PANELS,
) -> DataFrame:
    """Read one symbol's candles for all panels in a single scan, ordered by timeframe and open time."""
    predicate = reduce(or_, (in_range(symbol, *panel) for panel in panels))
    return (
        read_table(spark, data_dir, "candles")
        .filter(predicate)
        .orderBy("timeframe", "open_time")
    )


def latest_n_bars(
    spark: SparkSession, data_dir: str, now_ms: int = SNAPSHOT_MS, count: int = 30
) -> DataFrame:
    """Return the latest `count` candles of each series, flagging those that are final."""
    timeframes = read_timeframes(spark, data_dir)
    latest_candles = get_latest_candles(
        read_table(spark, data_dir, "candles"), count
    ).select(*CANDLE_KEY, "recency", *OHLCV_COLUMNS)
    return latest_candles.withColumns(
        {
            "close_time": timeframes.close_time(),
            "is_final": timeframes.is_closed(now_ms),
        }
    )


def table_key_check(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Validate the schemas of the store, the ledger and the updates, and count their null and duplicate keys.

    If the store or ledger is missing from the snapshot, an empty table with its schema is created in `home`.
    """
    paths = TrackerPaths.under(resolve_job_home(spark, home, "key-check"))
    candles = _read_validated_table(
        spark, data_dir, "candles", CandleStore(spark, paths.candles)
    )
    alerts = _read_validated_table(
        spark, data_dir, "alerts", AlertLedger(spark, paths.ledger)
    )
    updates = _read_validated_table(spark, data_dir, "candle_updates").withColumn(
        "open_time", to_epoch_ms("open_time")
    )
    return stack(
        quality.key_integrity_report(candles, CANDLE_KEY, "candles"),
        quality.key_integrity_report(alerts, ALERT_KEY, "alerts"),
        quality.key_integrity_report(updates, CANDLE_KEY, "candle_updates"),
    )


def candle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps in each stored series and the backfill pages needed to fill each gap."""
    return quality.find_gaps(
        read_table(spark, data_dir, "candles"), read_timeframes(spark, data_dir)
    )


def bar_quality_audit(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Split the candles into clean and quarantine tables, and return the quarantined keys with failure reasons."""
    home = resolve_job_home(spark, home, "audit")
    valid_candles, invalid_candles = quality.split_by_quality(
        read_table(spark, data_dir, "candles"), read_timeframes(spark, data_dir)
    )
    write_snapshot(valid_candles, f"{home}/clean_candles")
    return write_snapshot(invalid_candles, f"{home}/quarantined_candles").select(
        *CANDLE_KEY, "reasons"
    )


def timeframe_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile higher-timeframe candles with the roll-up of separately fetched lower-timeframe candles."""
    return quality.reconcile(
        read_table(spark, data_dir, "candles"), read_timeframes(spark, data_dir)
    )


def candle_version_history(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Write and return every version of each submitted candle, with the revision range in which it was valid."""
    versions = version_history(read_table(spark, data_dir, "candle_updates"))
    return write_snapshot(
        versions, f"{resolve_job_home(spark, home, 'versions')}/candle_versions"
    )


def candle_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform every submitted row to the candle schema, without merging or rejecting any."""
    return normalize_candles(read_table(spark, data_dir, "candle_updates"))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candles with no missing values in any column."""
    return read_table(spark, data_dir, "candles").dropna()


def chronological_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all candles by open time, then by series key."""
    return read_table(spark, data_dir, "candles").orderBy("open_time", *SERIES_KEY)


def _open_store(spark: SparkSession, data_dir: str, home: str) -> CandleStore:
    return CandleStore(
        spark,
        TrackerPaths.under(home).candles,
        read_optional_table(spark, data_dir, "candles"),
    )


def _open_updated_store(spark: SparkSession, data_dir: str, home: str) -> CandleStore:
    store = _open_store(spark, data_dir, home)
    store.merge_updates(
        read_table(spark, data_dir, "candle_updates"), f"{home}/rejected_updates"
    )
    return store


def _read_validated_table(
    spark: SparkSession, data_dir: str, name: str, substitute: Table | None = None
) -> DataFrame:
    path = get_table_path(data_dir, name)
    if substitute is not None and read_optional_table(spark, data_dir, name) is None:
        substitute.create()
        substitute.check_schema()
        return substitute.read()
    require_columns(spark.read.parquet(path).schema, INPUT_TABLE_SCHEMAS[name], path)
    return read_table(spark, data_dir, name)
