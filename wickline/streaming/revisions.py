"""Streaming jobs that process candle revisions submitted by collectors."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from wickline.operators.frames import empty
from wickline.operators.ranking import top_n_per_group
from wickline.schemas import (
    ALERT_KEY,
    ALERTS_SCHEMA,
    BAR_KEY_SCHEMA,
    DOUBLE,
    LONG,
    TEXT,
    schema,
)
from wickline.sources.updates import get_valid_updates
from wickline.storage.alert_book import AlertLedger, Outbox
from wickline.storage.candle_store import CandleStore
from wickline.storage.editions import Editions
from wickline.streaming.live_rsi import (
    BAR_STATE_SCHEMA,
    compute_bar_state,
    get_close_updates,
    compute_revised_bar_rsi,
)
from wickline.streaming.runtime import StreamJob
from wickline.tracker.alerts import OversoldRule
from wickline.tracker.run import TrackerPaths

LIVE_RSI_SCHEMA = schema(BAR_KEY_SCHEMA, close=DOUBLE, rsi=DOUBLE, revision=LONG)
REVISION_ALERTS_SCHEMA = schema(ALERTS_SCHEMA, revision=LONG, rsi=DOUBLE, message=TEXT)


class CandleUpsertJob(StreamJob):
    """Upserts updates into the candle store. The store tracks revisions, so updates can arrive arbitrarily late."""

    arrival = "revision"

    def __init__(
        self, spark: SparkSession, home: str, initial_candles: DataFrame | None = None
    ):
        super().__init__(spark, home)
        self.store = CandleStore(
            spark, TrackerPaths.under(home).candles, initial_candles
        )

    def stages(self, source: DataFrame) -> Iterator[list[DataStreamWriter]]:
        yield [self._per_batch(source, "candle_upserts", self._merge)]

    def _merge(self, updates: DataFrame, _: int) -> None:
        self.store.merge_updates(updates, f"{self.home}/rejected_updates")


class LiveRsiJob(StreamJob):
    """Appends each bar's RSI to a table as soon as a newer bar arrives. Updates must arrive in revision order.

    Each micro-batch writes its RSI values and bar state to snapshots versioned by batch ID, so replays are idempotent.
    """

    arrival = "revision"

    def __init__(self, spark: SparkSession, home: str):
        super().__init__(spark, home)
        self._values = Editions(spark, f"{home}/rsi")
        self._memories = Editions(spark, f"{home}/known_bars")
        self._own_memories: set[int] = set()

    def stages(self, source: DataFrame) -> Iterator[list[DataStreamWriter]]:
        yield [self._per_batch(get_close_updates(source), "rsi", self._rate)]

    def values(self) -> DataFrame:
        """Return all RSI values emitted so far."""
        return self._read_table("rsi", LIVE_RSI_SCHEMA).select(*LIVE_RSI_SCHEMA.names)

    def _rate(self, closes: DataFrame, batch_id: int) -> None:
        spark = closes.sparkSession
        reader = spark.read.schema(BAR_STATE_SCHEMA)
        previous_state = (
            reader.parquet(self._memories.folder(batch_id))
            if batch_id
            else empty(spark, BAR_STATE_SCHEMA)
        )
        self._values.add(compute_revised_bar_rsi(previous_state, closes), batch_id + 1)
        if self._memories.last_number() <= batch_id:
            self._memories.add(compute_bar_state(previous_state, closes), batch_id + 1)
            self._own_memories.add(batch_id + 1)
        # Safe to delete: a replay never reads a state snapshot this old.
        if batch_id - 1 in self._own_memories:
            self._own_memories.remove(batch_id - 1)
            self._memories.files.remove(self._memories.folder(batch_id - 1))


class RevisionAlertJob(StreamJob):
    """Raises an alert on the first revision in which a candle is closed and oversold. Alerts are never retracted."""

    arrival = "revision"

    def __init__(
        self,
        spark: SparkSession,
        home: str,
        channels: DataFrame,
        rule: OversoldRule = OversoldRule(),
    ):
        super().__init__(spark, home)
        paths = TrackerPaths.under(home)
        self.rule = rule
        self.ledger = AlertLedger(spark, paths.ledger, REVISION_ALERTS_SCHEMA)
        self.outbox = Outbox(spark, paths.outbox, channels)

    def stages(self, source: DataFrame) -> Iterator[list[DataStreamWriter]]:
        yield [self._per_batch(source, "revision_alerts", self._raise_alerts)]

    def _raise_alerts(self, updates: DataFrame, _: int) -> None:
        candidates = self.rule.matches(get_valid_updates(updates), col("submitted_ms"))
        self.ledger.record(
            top_n_per_group(candidates, ALERT_KEY, ["revision"], 1, "_place"),
            self.outbox,
        )

    def raised(self) -> DataFrame:
        """Return the ledger entries that were triggered by a revision."""
        return self.ledger.read().filter(col("revision").isNotNull()).drop("alert_type")
