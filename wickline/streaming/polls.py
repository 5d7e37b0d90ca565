"""Streaming jobs over exchange polls: continuous tracking and feed outage detection."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    session_window,
    struct,
    timestamp_millis,
    unix_millis,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from wickline.functions.messages import fetch_failure_notice
from wickline.operators.joins import skew_join
from wickline.operators.ranking import deduplicate_by_precedence
from wickline.schemas import ALERT_KEY, CANDLES_SCHEMA, LONG, TEXT, schema
from wickline.session import checkpointed
from wickline.settings import MINUTE_MS
from wickline.sources.exchange import (
    POLL_ORDER,
    is_failed_poll,
    compute_poll_rsi,
    explode_poll_candles,
)
from wickline.storage.tables import IdempotentAppendTable
from wickline.streaming.runtime import StreamJob
from wickline.tracker.alerts import OversoldRule, get_penultimate_candles
from wickline.tracker.run import Tracker, TrackerPaths

FAILED_POLLS_SCHEMA = schema(
    poll_id=LONG, pair=TEXT, timeframe=TEXT, fetched_ms=LONG, error_text=TEXT
)
OUTAGES_SCHEMA = schema(
    pair=TEXT, first_ms=LONG, last_ms=LONG, failures=LONG, last_error=TEXT, notice=TEXT
)


class LiveTrackerJob(StreamJob):
    """Upserts each poll's candles under the full pair name, and evaluates the alert rule on its penultimate candle.

    The store keeps the latest poll's version of each candle, so out-of-order and duplicate polls are safe.
    """

    arrival = "fetched_ms"

    def __init__(
        self,
        spark: SparkSession,
        home: str,
        channels: DataFrame,
        rule: OversoldRule = OversoldRule(),
    ):
        super().__init__(spark, home)
        self.tracker = Tracker(spark, TrackerPaths.under(home), channels, rule)
        self.failed_polls = IdempotentAppendTable(
            spark, f"{home}/failed_polls", FAILED_POLLS_SCHEMA, ["poll_id"]
        )

    def stages(self, source: DataFrame) -> Iterator[list[DataStreamWriter]]:
        yield [
            self._per_batch(source, "tracker", self._track),
            self._per_batch(source, "failures", self._log_failures),
        ]

    def candles(self) -> DataFrame:
        """Return the stored candles, with an `alerted` flag marking those that triggered an alert."""
        alerted = (
            self.tracker.ledger.read()
            .select(*self.tracker.store.key, lit(True).alias("alerted"))
            .distinct()
        )
        return (
            self.tracker.store.candles()
            .join(alerted, self.tracker.store.key, "left")
            .fillna({"alerted": False})
        )

    def _candles_of(self, polls: DataFrame) -> DataFrame:
        with_rsi = explode_poll_candles(
            compute_poll_rsi(polls.filter(~is_failed_poll()), self.tracker.period),
            self.tracker.zone,
        )
        candles = with_rsi.withColumnRenamed("pair", "symbol").select(
            *CANDLES_SCHEMA.names, *POLL_ORDER, "position"
        )
        return deduplicate_by_precedence(
            candles, ["poll_id", "open_time"], ["position"]
        )

    def _track(self, polls: DataFrame, _: int) -> None:
        """Record alerts before upserting candles, so that the upsert never delays an alert."""
        candles = checkpointed(self._candles_of(polls))
        alerts = self.tracker.rule.matches(
            get_penultimate_candles(candles, ["poll_id"]), col("fetched_ms")
        )
        self.tracker.ledger.record(
            deduplicate_by_precedence(alerts, ALERT_KEY, POLL_ORDER),
            self.tracker.outbox,
        )
        self.tracker.store.upsert(candles, POLL_ORDER)

    def _log_failures(self, polls: DataFrame, _: int) -> None:
        self.failed_polls.append(polls.filter(is_failed_poll()))


class FetchOutageJob(StreamJob):
    """Sessionizes each pair's failed polls into outages, and appends each with its notice once its session closes.

    Polls must arrive in `fetched_ms` order, within a tolerance of `lateness_ms`.
    """

    arrival = "fetched_ms"

    def __init__(
        self,
        spark: SparkSession,
        home: str,
        gap_ms: int = 30 * MINUTE_MS,
        lateness_ms: int = 10 * MINUTE_MS,
    ):
        super().__init__(spark, home)
        self.gap_ms = gap_ms
        self.lateness_ms = lateness_ms

    def stages(self, source: DataFrame) -> Iterator[list[DataStreamWriter]]:
        with_event_time = source.withColumn(
            "fetched_at", timestamp_millis("fetched_ms")
        )
        # Referencing the event time blocks filter pushdown below the watermark, which successful polls must also advance.
        failures = (
            with_event_time.withWatermark(
                "fetched_at", f"{self.lateness_ms} milliseconds"
            )
            .filter(when(is_failed_poll(), col("fetched_at")).isNotNull())
            .dropDuplicates(["poll_id", "fetched_at"])
        )
        failure_log = source.filter(is_failed_poll()).select(*FAILED_POLLS_SCHEMA.names)
        yield [
            self._into_table(self._chained(failures), "outages"),
            self._into_table(failure_log, "failed_polls"),
        ]

    def closed(self) -> DataFrame:
        """Return the outages that have ended."""
        return self._read_table("outages", OUTAGES_SCHEMA)

    def ongoing(self) -> DataFrame:
        """Return the outages that are still open, built from the failures after each pair's last closed outage."""
        last_closed = (
            self.closed().groupBy("pair").agg(F.max("last_ms").alias("closed_ms"))
        )
        failures = skew_join(
            self._read_table("failed_polls", FAILED_POLLS_SCHEMA),
            last_closed,
            ["pair"],
            ["poll_id"],
            "left",
        )
        open_failures = failures.filter(
            col("closed_ms").isNull() | (col("fetched_ms") > col("closed_ms"))
        )
        deduplicated = open_failures.dropDuplicates(["poll_id"])
        return self._chained(
            deduplicated.withColumn("fetched_at", timestamp_millis("fetched_ms"))
        )

    def _chained(self, failures: DataFrame) -> DataFrame:
        sessions = failures.groupBy(
            "pair", session_window("fetched_at", f"{self.gap_ms} milliseconds")
        ).agg(
            count("*").alias("failures"),
            F.max(struct(*POLL_ORDER, "error_text")).alias("last"),
        )
        return sessions.select(
            "pair",
            unix_millis("session_window.start").alias("first_ms"),
            col("last.fetched_ms").alias("last_ms"),
            "failures",
            col("last.error_text").alias("last_error"),
            fetch_failure_notice("pair").alias("notice"),
        )
