"""Orchestration of a single scheduled tracker run against its stored tables."""

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from wickline.schemas import CANDLE_KEY, INT, LONG, SERIES_KEY, TEXT, schema
from wickline.session import checkpointed
from wickline.settings import LOCAL_TIMEZONE, WILDER_PERIOD
from wickline.storage.alert_book import AlertLedger, Outbox
from wickline.storage.candle_store import CandleStore
from wickline.storage.tables import IdempotentAppendTable
from wickline.tracker import stocks
from wickline.tracker.alerts import OversoldRule
from wickline.tracker.refresh import (
    POLL_JOIN_KEY,
    evaluate_stale_series,
    build_refreshed_candles,
)

SKIPPED_SERIES_SCHEMA = schema(
    pair=TEXT, timeframe=TEXT, reason=TEXT, poll_id=LONG, usable_bars=INT, notice=TEXT
)
FETCH_FAILED_ALERT_TYPE = "FETCH_FAILED"


@dataclass(frozen=True)
class TrackerPaths:
    """Storage paths for the tracker's tables."""

    candles: str
    ledger: str
    outbox: str
    skipped_series: str

    @classmethod
    def under(cls, home: str) -> "TrackerPaths":
        """Build paths with one subdirectory per table under `home`."""
        return cls(*(f"{home}/{field.name}" for field in fields(cls)))


class Tracker:
    """Refreshes the candle store from landed polls and raises alerts. Messages are queued but not sent.

    Writes are idempotent, and each happens before any write that would cause a retry to skip it. A run
    that is interrupted at any point and restarted therefore produces the same tables as an uninterrupted one.
    """

    def __init__(
        self,
        spark: SparkSession,
        paths: TrackerPaths,
        channels: DataFrame | None = None,
        rule: OversoldRule = OversoldRule(),
        period: int = WILDER_PERIOD,
        zone: str = LOCAL_TIMEZONE,
        initial_candles: DataFrame | None = None,
    ):
        """Without `channels`, no messages are queued. `initial_candles` seeds the store if it does not exist yet."""
        self.rule = rule
        self.period = period
        self.zone = zone
        self.store = CandleStore(spark, paths.candles, initial_candles)
        self.ledger = AlertLedger(spark, paths.ledger)
        self.outbox = (
            None if channels is None else Outbox(spark, paths.outbox, channels)
        )
        self.skipped = IdempotentAppendTable(
            spark,
            paths.skipped_series,
            schema(SKIPPED_SERIES_SCHEMA, checked_ms=LONG),
            [*POLL_JOIN_KEY, "checked_ms"],
        )

    def run(self, watchlist: DataFrame, polls: DataFrame, now_ms: int) -> DataFrame:
        """Refresh the candles, apply the alert rule, and return the alerts raised by this run."""
        self.refresh(watchlist, polls, now_ms)
        return self.raise_alerts(now_ms)

    def refresh(self, watchlist: DataFrame, polls: DataFrame, now_ms: int) -> None:
        """Upsert candles from the latest poll of each stale series, creating the store if it does not exist."""
        timeframes = self.rule.timeframes
        # A series is fresh only if it has a candle that is still open, so there is no need to scan the full history.
        recent_candles = self.store.candles_since(now_ms - timeframes.longest_ms)
        evaluated = checkpointed(
            evaluate_stale_series(
                watchlist, polls, recent_candles, timeframes, now_ms, self.period
            )
        )
        self.report(evaluated, now_ms)
        self.store.upsert(
            build_refreshed_candles(evaluated, self.zone).withColumn(
                "refreshed_ms", lit(now_ms)
            )
        )

    def run_stocks(
        self, watchlist: DataFrame, feed: DataFrame, now_ms: int, lookback: str = "1mo"
    ) -> DataFrame:
        """Refresh each stale watched stock series from its latest download, then raise alerts for watched stocks."""
        timeframes = self.rule.timeframes
        watched_series = checkpointed(stocks.get_watched_stocks(watchlist, timeframes))
        recent_candles = self.store.candles_since(now_ms - timeframes.longest_ms)
        downloads = checkpointed(
            stocks.get_downloads_for_stale_series(
                watched_series, feed, recent_candles, timeframes, now_ms
            )
        )
        bars_with_rsi = checkpointed(
            stocks.compute_download_rsi(downloads, feed, now_ms, lookback, self.period)
        )
        self._log_skipped(
            stocks.evaluate_downloads(downloads, bars_with_rsi, self.period), now_ms
        )
        self.store.upsert(
            stocks.build_stock_candles(bars_with_rsi, self.zone).withColumn(
                "refreshed_ms", lit(now_ms)
            )
        )
        return self.raise_alerts(now_ms, watched_series)

    def raise_alerts(self, now_ms: int, series: DataFrame | None = None) -> DataFrame:
        """Raise alerts for `series`, or all stored series. `refreshed` flags candles written by the run at `now_ms`."""
        self.ledger.create()
        latest = self.store.last_two_candles()
        candidates = self.rule.due(
            (
                latest
                if series is None
                else latest.join(series, list(SERIES_KEY), "left_semi")
            ),
            now_ms,
        )
        is_refreshed = col("refreshed_ms").eqNullSafe(now_ms).alias("refreshed")
        return self.ledger.record(
            candidates.select(
                *CANDLE_KEY, "alert_type", "rsi", "message", is_refreshed
            ),
            self.outbox,
        )

    def report(self, evaluated: DataFrame, now_ms: int) -> None:
        """Log the skipped series and queue a notice for each failed fetch."""
        self._log_skipped(evaluated, now_ms)
        if self.outbox is None:
            return
        # Key each notice by the failed poll's fetch time (0 if there is no poll) so later runs do not duplicate it.
        notices = evaluated.filter(col("notice").isNotNull()).select(
            col("pair").alias("symbol"),
            "timeframe",
            coalesce("fetched_ms", lit(0)).alias("open_time"),
            lit(FETCH_FAILED_ALERT_TYPE).alias("alert_type"),
            col("notice").alias("message"),
        )
        self.outbox.queue(notices)

    def _log_skipped(self, evaluated: DataFrame, now_ms: int) -> None:
        self.skipped.append(
            evaluated.filter(col("reason").isNotNull()).withColumn(
                "checked_ms", lit(now_ms)
            )
        )
