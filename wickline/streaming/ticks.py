"""Streaming jobs that build closed candles and oversold alerts directly from trade ticks."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    max_by,
    struct,
    timestamp_millis,
    unix_millis,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from wickline.functions.momentum import is_oversold
from wickline.functions.numbers import positive
from wickline.operators.resample import trade_aggregates
from wickline.schemas import BAR_VALUES_SCHEMA, DOUBLE, LONG, TEXT, TICKS_SCHEMA, schema
from wickline.settings import GRID_ORIGIN_MS, MINUTE_MS, OVERSOLD_THRESHOLD
from wickline.streaming.live_rsi import compute_final_bar_rsi
from wickline.streaming.runtime import StreamJob

# A tick is accepted only if the delay from trade time to arrival is strictly less than this.
ALLOWED_LATENESS_MS = 10 * MINUTE_MS

PAIR_BAR_KEY_SCHEMA = schema(pair=TEXT, open_time=LONG)
CLOSED_BARS_SCHEMA = schema(PAIR_BAR_KEY_SCHEMA, BAR_VALUES_SCHEMA, trades=LONG)
CLOSES_SCHEMA = schema(PAIR_BAR_KEY_SCHEMA, close=DOUBLE)
TICK_ALERTS_SCHEMA = schema(CLOSES_SCHEMA, rsi=DOUBLE)
REJECTED_TICKS_SCHEMA = schema(TICKS_SCHEMA, reason=TEXT)


def tick_rejection_reason(lateness_ms: int) -> Column:
    """Return a tick's rejection reason, or null if valid. Evaluated per row, so batch boundaries do not affect it."""
    delay_ms = col("received_ms") - col("trade_ms")
    return (
        when(~positive("price"), "bad_price")
        .when(delay_ms < 0, "early")
        .when(delay_ms >= lateness_ms, "late")
    )


def _counted(ticks: DataFrame, lateness_ms: int) -> DataFrame:
    """Filter to valid ticks and set a watermark. When read in arrival order, no valid tick falls behind it."""
    valid_ticks = ticks.filter(tick_rejection_reason(lateness_ms).isNull()).withColumn(
        "traded_at", timestamp_millis("trade_ms")
    )
    return valid_ticks.withWatermark("traded_at", f"{lateness_ms} milliseconds")


def _aggregate_ticks_to_bars(
    ticks: DataFrame, duration_ms: int, aggregates: list[Column]
) -> DataFrame:
    window = F.window(
        "traded_at",
        f"{duration_ms} milliseconds",
        startTime=f"{GRID_ORIGIN_MS % duration_ms} milliseconds",
    )
    return (
        ticks.groupBy("pair", window)
        .agg(*aggregates)
        .withColumn("open_time", unix_millis("window.start"))
    )


class ClosedBarJob(StreamJob):
    """Aggregates trades into candles and appends each candle once, when no valid trade can still change it."""

    arrival = "received_ms"

    def __init__(
        self,
        spark: SparkSession,
        home: str,
        duration_ms: int = MINUTE_MS,
        lateness_ms: int = ALLOWED_LATENESS_MS,
    ):
        super().__init__(spark, home)
        self.duration_ms = duration_ms
        self.lateness_ms = lateness_ms

    def stages(self, source: DataFrame) -> Iterator[list[DataStreamWriter]]:
        trades = _counted(source, self.lateness_ms).dropDuplicates(["seq", "traded_at"])
        bars = _aggregate_ticks_to_bars(
            trades, self.duration_ms, trade_aggregates()
        ).select(*CLOSED_BARS_SCHEMA.names)
        rejected = source.withColumn(
            "reason", tick_rejection_reason(self.lateness_ms)
        ).filter(col("reason").isNotNull())
        yield [
            self._into_table(bars, "bars"),
            self._into_table(rejected, "refused_ticks"),
        ]

    def bars(self) -> DataFrame:
        """Return the bars finalized so far."""
        return self._read_table("bars", CLOSED_BARS_SCHEMA)

    def refused_ticks(self) -> DataFrame:
        """Return late and invalid ticks with their rejection reasons."""
        return self._read_table("refused_ticks", REJECTED_TICKS_SCHEMA)


class TickAlertJob(StreamJob):
    """Computes the short-lookback RSI of every closed candle and appends oversold candles to a ledger.

    Trades are first aggregated to closing prices, so heavily traded pairs do not skew the input to the RSI state.
    """

    arrival = "received_ms"

    def __init__(
        self,
        spark: SparkSession,
        home: str,
        duration_ms: int = 15 * MINUTE_MS,
        lateness_ms: int = ALLOWED_LATENESS_MS,
        threshold: float = OVERSOLD_THRESHOLD,
    ):
        super().__init__(spark, home)
        self.duration_ms = duration_ms
        self.lateness_ms = lateness_ms
        self.threshold = threshold

    def stages(self, source: DataFrame) -> Iterator[list[DataStreamWriter]]:
        # Duplicate ticks cannot change the close, so skip deduplication and the state it would need.
        close = max_by("price", struct("trade_ms", "seq")).alias("close")
        closes = _aggregate_ticks_to_bars(
            _counted(source, self.lateness_ms), self.duration_ms, [close]
        )
        yield [self._into_table(closes.select(*CLOSES_SCHEMA.names), "closes")]

        bars_with_rsi = compute_final_bar_rsi(
            self.spark.readStream.schema(CLOSES_SCHEMA).parquet(f"{self.home}/closes")
        )
        yield [
            self._into_table(
                bars_with_rsi.filter(is_oversold("rsi", self.threshold)), "ledger"
            )
        ]

    def alerts(self) -> DataFrame:
        """Return the alerts raised so far."""
        return self._read_table("ledger", TICK_ALERTS_SCHEMA)
