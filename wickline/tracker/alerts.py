"""Rules for selecting the candles that trigger an oversold alert."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit

from wickline.functions.messages import alert_message
from wickline.functions.momentum import is_oversold
from wickline.functions.timeframes import Timeframes
from wickline.operators.ranking import top_n_per_group
from wickline.schemas import ALERT_KEY, SERIES_KEY
from wickline.settings import OVERSOLD_THRESHOLD


def oversold_alert_type(threshold: float = OVERSOLD_THRESHOLD) -> str:
    """Return the ledger alert type for `threshold` (`RSI_UNDER_30` by default)."""
    return f"RSI_UNDER_{threshold:g}"


def get_latest_candles(
    candles: DataFrame, count: int, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Return the latest `count` candles per series, ranked in `recency` (1 is the latest)."""
    return top_n_per_group(candles, keys, [desc("open_time")], count, "recency")


def get_penultimate_candles(
    candles: DataFrame, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Return the second-latest candle per series. The latest is assumed to be still open."""
    return (
        get_latest_candles(candles, 2, keys).filter(col("recency") == 2).drop("recency")
    )


def exclude_raised_alerts(candidates: DataFrame, ledger: DataFrame) -> DataFrame:
    """Drop candidates already recorded in the ledger with the same alert type."""
    return candidates.join(ledger, list(ALERT_KEY), "left_anti")


@dataclass(frozen=True)
class OversoldRule:
    """Alert rule that matches closed candles with an RSI strictly below `threshold`."""

    timeframes: Timeframes = field(default_factory=Timeframes)
    threshold: float = OVERSOLD_THRESHOLD

    def matches(self, candles: DataFrame, now_ms: Column | int) -> DataFrame:
        """Return all candles that match the rule as of `now_ms`, with `alert_type` and `message` added."""
        oversold_candles = candles.filter(
            self.timeframes.is_closed(now_ms) & is_oversold("rsi", self.threshold)
        )
        alert_columns = {
            "alert_type": lit(oversold_alert_type(self.threshold)),
            "message": alert_message(),
        }
        return oversold_candles.withColumns(alert_columns)

    def due(self, candles: DataFrame, now_ms: int) -> DataFrame:
        """Return alerts for a scheduled run. Checks only second-latest candles, with no fallback to older ones."""
        return self.matches(get_penultimate_candles(candles), now_ms)
