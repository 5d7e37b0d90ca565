"""The candle store: one row per symbol, timeframe and open time."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    greatest,
    least,
    lit,
)

from wickline.functions.numbers import floor_to_multiple
from wickline.functions.timeframes import Timeframes
from wickline.functions.times import VALID_EPOCH_MS_RANGE, utc_date
from wickline.operators.frames import stack
from wickline.operators.ranking import deduplicate_by_precedence
from wickline.schemas import (
    CANDLE_KEY,
    CANDLE_UPDATES_SCHEMA,
    CANDLES_SCHEMA,
    INT,
    LONG,
    SERIES_KEY,
    TEXT,
    schema,
)
from wickline.settings import DAY_MS
from wickline.sources.updates import get_valid_updates, update_rejection_reason
from wickline.storage.editions import Editions, update_incremental_summary
from wickline.storage.tables import IdempotentAppendTable
from wickline.storage.versioned import VersionedTable

log = logging.getLogger(__name__)

# Candle columns plus provenance: a collector revision, or a poll and the timestamp of the refresh that stored it.
STORED_CANDLES_SCHEMA = schema(
    CANDLES_SCHEMA,
    revision=LONG,
    fetched_ms=LONG,
    poll_id=LONG,
    refreshed_ms=LONG,
    version=INT,
)
REJECTED_UPDATES_SCHEMA = schema(CANDLE_UPDATES_SCHEMA, reason=TEXT)

# A partition spans this many days per minute of bar length, which gives 2,880 bars per series.
PARTITION_DAYS_PER_BAR_MINUTE = 2

# Bar length used to partition candles with an unknown timeframe.
DEFAULT_BAR_MINUTES = 60


@dataclass(frozen=True)
class MergeReport:
    """Counts of submitted rows (including duplicate keys) and rejected rows."""

    submitted: int
    rejected: int


def _bar_minutes(timeframe: Column) -> Column:
    return coalesce(Timeframes().length_minutes(timeframe), lit(DEFAULT_BAR_MINUTES))


def _partition_start_date(open_time: Column, bar_minutes: Column) -> Column:
    """Return the start date of a candle's partition. Times are clamped to the years 1970 through 9999."""
    clamped = least(greatest(open_time, lit(0)), lit(VALID_EPOCH_MS_RANGE[1]))
    return utc_date(
        floor_to_multiple(
            clamped, bar_minutes * (PARTITION_DAYS_PER_BAR_MINUTE * DAY_MS)
        )
    )


def _get_latest_two_candles(earlier: DataFrame | None, written: DataFrame) -> DataFrame:
    candles = written.select(*STORED_CANDLES_SCHEMA.names, lit(True).alias("_is_new"))
    candles = candles if earlier is None else stack(candles, earlier)
    recency_rank = dense_rank().over(
        Window.partitionBy(*SERIES_KEY).orderBy(desc("open_time"))
    )
    latest = candles.withColumn("_recency", recency_rank).filter(col("_recency") <= 2)
    return deduplicate_by_precedence(latest, CANDLE_KEY, ["_is_new", "version"]).drop(
        "_is_new", "_recency", "version"
    )


def in_range(
    symbol: str | None = None,
    timeframe: str | None = None,
    start_ms: int | None = None,
    end_ms: int | None = None,
) -> Column:
    """Build a predicate on symbol, timeframe and inclusive open time bounds. All filters are optional."""
    predicate = lit(True)
    if symbol is not None:
        predicate &= col("symbol") == symbol
    if timeframe is not None:
        predicate &= col("timeframe") == timeframe
    if start_ms is not None:
        predicate &= col("open_time") >= start_ms
    if end_ms is not None:
        predicate &= col("open_time") <= end_ms
    return predicate


class CandleStore(VersionedTable):
    """Candles partitioned by bar length and period. Upserts read only affected partitions and write the changes."""

    def __init__(
        self, spark: SparkSession, path: str, initial: DataFrame | None = None
    ):
        minutes = _bar_minutes(col("timeframe"))
        partition_exprs = {
            "bar_minutes": minutes,
            "period": _partition_start_date(col("open_time"), minutes),
        }
        super().__init__(
            spark, path, STORED_CANDLES_SCHEMA, CANDLE_KEY, partition_exprs, initial
        )

    def candles(self, *provenance_cols: str) -> DataFrame:
        """Return the stored candles with the requested provenance columns."""
        return self.read().select(*CANDLES_SCHEMA.names, *provenance_cols)

    def read_range(
        self,
        symbol: str | None = None,
        timeframe: str | None = None,
        start_ms: int | None = None,
        end_ms: int | None = None,
    ) -> DataFrame:
        """Read the candles matching `in_range`, using partition pruning."""
        pruned = self._periods(start_ms, end_ms)
        if timeframe is not None:
            pruned = pruned.filter(col("bar_minutes") == _bar_minutes(lit(timeframe)))
        return self._current(
            pruned.filter(in_range(symbol, timeframe, start_ms, end_ms))
        ).select(*CANDLES_SCHEMA.names)

    def read_series(
        self,
        symbol: str,
        timeframe: str,
        start_ms: int | None = None,
        end_ms: int | None = None,
    ) -> DataFrame:
        """Read one series within the bounds, ordered by open time."""
        return self.read_range(symbol, timeframe, start_ms, end_ms).orderBy("open_time")

    def candles_since(self, start_ms: int) -> DataFrame:
        """Read all candles that open at or after `start_ms`, pruning older partitions."""
        return self.read_range(start_ms=start_ms)

    def last_two_candles(self) -> DataFrame:
        """Return the latest two candles of each series, with their provenance columns.

        The result is maintained incrementally: only files added since the last call, by any writer, are scanned.
        """
        if not self.exists() or self._unpublished_copy():
            return _get_latest_two_candles(None, self._all_versions())
        return update_incremental_summary(
            Editions(self.spark, f"{self.path}/_last_two"),
            self._all_versions(),
            _get_latest_two_candles,
        )

    def merge_updates(self, updates: DataFrame, quarantine_path: str) -> MergeReport:
        """Upsert collector updates, quarantining those with an incomplete key.

        The highest revision per key wins, whether stored or incoming, so merges are idempotent and order-independent.
        """
        report = MergeReport(
            *updates.agg(count("*"), count(update_rejection_reason())).first()
        )
        if report.rejected:
            rejected = updates.withColumn("reason", update_rejection_reason()).dropna(
                subset="reason"
            )
            IdempotentAppendTable(
                self.spark, quarantine_path, REJECTED_UPDATES_SCHEMA, ["revision"]
            ).append(rejected)
        self.upsert(get_valid_updates(updates), precedence=["revision"])
        log.info("Merged updates into %s: %s", self.path, report)
        return report

    def _periods(self, start_ms: int | None, end_ms: int | None) -> DataFrame:
        candles = self._all_versions()
        if start_ms is not None:
            candles = candles.filter(
                col("period")
                >= _partition_start_date(lit(start_ms), col("bar_minutes"))
            )
        if end_ms is not None:
            candles = candles.filter(
                col("period") <= _partition_start_date(lit(end_ms), col("bar_minutes"))
            )
        return candles
