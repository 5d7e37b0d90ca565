"""Tracker jobs, from fetch planning to alert queueing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wickline.functions.messages import alert_message as message_text
from wickline.functions.momentum import is_oversold
from wickline.operators.joins import broadcast_if_small
from wickline.plans.snapshot import (
    SNAPSHOT_MS,
    resolve_job_home,
    read_optional_table,
    import_snapshot_alerts,
)
from wickline.schemas import ALERT_KEY, CANDLE_KEY, SERIES_KEY
from wickline.sources.tables import read_table, read_timeframes
from wickline.storage.alert_book import AlertLedger, Outbox
from wickline.tracker import refresh
from wickline.tracker.alerts import (
    OversoldRule,
    exclude_raised_alerts,
    oversold_alert_type,
    get_penultimate_candles,
)
from wickline.tracker.run import SKIPPED_SERIES_SCHEMA, Tracker, TrackerPaths
from wickline.tracker.stocks import get_watched_stocks


def tracker_run(
    spark: SparkSession,
    data_dir: str,
    now_ms: int = SNAPSHOT_MS,
    home: str | None = None,
) -> DataFrame:
    """Run the tracker once: refresh every stale watched series, then raise and return new oversold alerts."""
    tracker = _build_tracker(
        spark,
        data_dir,
        resolve_job_home(spark, home, "tracker"),
        read_table(spark, data_dir, "channels"),
    )
    import_snapshot_alerts(tracker.ledger, data_dir)
    watchlist = read_table(spark, data_dir, "watchlist")
    polls = read_table(spark, data_dir, "exchange_polls")
    return tracker.run(watchlist, polls, now_ms).drop("alert_type")


def stock_feed_to_alerts(
    spark: SparkSession,
    data_dir: str,
    now_ms: int = SNAPSHOT_MS,
    lookback: str = "1mo",
    home: str | None = None,
) -> DataFrame:
    """Run the tracker once on the watched stocks and return their candles, with the message of each new alert."""
    tracker = _build_tracker(
        spark,
        data_dir,
        resolve_job_home(spark, home, "stocks"),
        read_table(spark, data_dir, "channels"),
    )
    import_snapshot_alerts(tracker.ledger, data_dir)
    watchlist = read_table(spark, data_dir, "watchlist")
    new_alerts = tracker.run_stocks(
        watchlist, read_table(spark, data_dir, "stock_feed"), now_ms, lookback
    )
    watched_stocks = broadcast_if_small(
        get_watched_stocks(watchlist, tracker.rule.timeframes)
    )
    candles = tracker.store.candles().join(
        watched_stocks, list(SERIES_KEY), "left_semi"
    )
    return candles.join(
        new_alerts.select(*CANDLE_KEY, "message"), list(CANDLE_KEY), "left"
    )


def refresh_candles(
    spark: SparkSession,
    data_dir: str,
    now_ms: int = SNAPSHOT_MS,
    home: str | None = None,
) -> DataFrame:
    """Refresh every stale watched series from its latest poll and return the stored candles."""
    tracker = _build_tracker(spark, data_dir, resolve_job_home(spark, home, "refresh"))
    tracker.refresh(
        read_table(spark, data_dir, "watchlist"),
        read_table(spark, data_dir, "exchange_polls"),
        now_ms,
    )
    return tracker.store.candles()


def rsi_alerts(
    spark: SparkSession,
    data_dir: str,
    now_ms: int = SNAPSHOT_MS,
    home: str | None = None,
) -> DataFrame:
    """Alert on each series whose penultimate candle is closed, oversold and not yet in the ledger."""
    paths = TrackerPaths.under(resolve_job_home(spark, home, "alerts"))
    outbox = Outbox(spark, paths.outbox, read_table(spark, data_dir, "channels"))
    due_alerts = _due_alerts(spark, data_dir, now_ms).select(
        *ALERT_KEY, "rsi", "local_time", "message"
    )
    return (
        _load_ledger(spark, data_dir, paths)
        .record(due_alerts, outbox)
        .drop("alert_type")
    )


def alert_outbox(
    spark: SparkSession,
    data_dir: str,
    now_ms: int = SNAPSHOT_MS,
    home: str | None = None,
) -> DataFrame:
    """Queue a payload for every new alert and channel, and return the oversold alerts in the outbox."""
    paths = TrackerPaths.under(resolve_job_home(spark, home, "outbox"))
    outbox = Outbox(spark, paths.outbox, read_table(spark, data_dir, "channels"))
    outbox.queue(
        exclude_raised_alerts(
            _due_alerts(spark, data_dir, now_ms), read_table(spark, data_dir, "alerts")
        )
    )
    return (
        outbox.read()
        .filter(col("alert_type") == oversold_alert_type())
        .drop("alert_type")
    )


def alert_ledger_append(
    spark: SparkSession,
    data_dir: str,
    now_ms: int = SNAPSHOT_MS,
    home: str | None = None,
) -> DataFrame:
    """Mute the due alerts by recording them without queueing messages, and return the updated ledger."""
    ledger = _load_ledger(
        spark, data_dir, TrackerPaths.under(resolve_job_home(spark, home, "ledger"))
    )
    ledger.append(_due_alerts(spark, data_dir, now_ms))
    return ledger.read()


def missed_alerts(
    spark: SparkSession,
    data_dir: str,
    now_ms: int = SNAPSHOT_MS,
    home: str | None = None,
) -> DataFrame:
    """Backfill alerts after downtime: record and return every closed oversold candle missing from the ledger."""
    rule = OversoldRule(read_timeframes(spark, data_dir))
    overdue_ms = (now_ms - rule.timeframes.close_time()).alias("overdue_ms")
    candidate_alerts = rule.matches(
        read_table(spark, data_dir, "candles"), now_ms
    ).select(*ALERT_KEY, "rsi", overdue_ms)
    ledger = _load_ledger(
        spark, data_dir, TrackerPaths.under(resolve_job_home(spark, home, "missed"))
    )
    return ledger.record(candidate_alerts).drop("alert_type")


def stale_series(
    spark: SparkSession, data_dir: str, now_ms: int = SNAPSHOT_MS
) -> DataFrame:
    """Plan the next fetch: list each watched instrument and timeframe that has no candles or is due for a new one."""
    watchlist = read_table(spark, data_dir, "watchlist")
    candles = read_table(spark, data_dir, "candles")
    stale = refresh.find_stale_series(
        watchlist, candles, read_timeframes(spark, data_dir), now_ms
    )
    return stale.select(
        "asset_class",
        "instrument",
        "timeframe",
        "symbol",
        "duration_ms",
        "last_open_time",
    )


def latest_open_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored open time of each watched series, or 0 if it has no candles."""
    watched_series = refresh.get_watched_series(
        read_table(spark, data_dir, "watchlist"), read_timeframes(spark, data_dir)
    )
    series_keys = watched_series.select("symbol", "timeframe").distinct()
    return refresh.with_last_open_time(
        series_keys, read_table(spark, data_dir, "candles")
    )


def series_quarantine(
    spark: SparkSession,
    data_dir: str,
    now_ms: int = SNAPSHOT_MS,
    home: str | None = None,
) -> DataFrame:
    """Write and return the watched series that a refresh could not process, each with its failure reason."""
    tracker = _build_tracker(
        spark, data_dir, resolve_job_home(spark, home, "quarantine")
    )
    watchlist = read_table(spark, data_dir, "watchlist")
    polls = read_table(spark, data_dir, "exchange_polls")
    tracker.report(
        refresh.evaluate_all_series(watchlist, polls, tracker.rule.timeframes, now_ms),
        now_ms,
    )
    return (
        tracker.skipped.read()
        .filter(col("checked_ms") == now_ms)
        .select(*SKIPPED_SERIES_SCHEMA.names)
    )


def penultimate_candle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the penultimate candle of each series, which is the one the alert check evaluates."""
    return get_penultimate_candles(read_table(spark, data_dir, "candles"))


def oversold_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all candles whose stored RSI is oversold."""
    return read_table(spark, data_dir, "candles").filter(is_oversold())


def unsent_alerts(
    spark: SparkSession, data_dir: str, now_ms: int = SNAPSHOT_MS
) -> DataFrame:
    """Dry-run the alert check and return the keys it would add to the ledger."""
    due_alerts = _due_alerts(spark, data_dir, now_ms).select(*ALERT_KEY)
    return exclude_raised_alerts(due_alerts, read_table(spark, data_dir, "alerts"))


def alert_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the alert message for each oversold candle."""
    return oversold_filter(spark, data_dir).select(
        *CANDLE_KEY, message_text().alias("message")
    )


def _build_tracker(
    spark: SparkSession, data_dir: str, home: str, channels: DataFrame | None = None
) -> Tracker:
    rule = OversoldRule(read_timeframes(spark, data_dir))
    candles = read_optional_table(spark, data_dir, "candles")
    return Tracker(
        spark, TrackerPaths.under(home), channels, rule, initial_candles=candles
    )


def _load_ledger(
    spark: SparkSession, data_dir: str, paths: TrackerPaths
) -> AlertLedger:
    return import_snapshot_alerts(AlertLedger(spark, paths.ledger), data_dir)


def _due_alerts(spark: SparkSession, data_dir: str, now_ms: int) -> DataFrame:
    return OversoldRule(read_timeframes(spark, data_dir)).due(
        read_table(spark, data_dir, "candles"), now_ms
    )
