"""Configured timeframes as literal expressions, so duration lookups need no join."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import col, explode, try_element_at

from wickline.functions.numbers import ColumnOrName, to_column, collection_literal
from wickline.functions.times import bar_open_time
from wickline.settings import MINUTE_MS, TIMEFRAME_MINUTES


@dataclass(frozen=True)
class Timeframes:
    """Mapping of timeframe labels to minutes. Labels must match exactly, and lookups of unknown labels return null."""

    minutes: Mapping[str, int] = field(default_factory=TIMEFRAME_MINUTES.copy)

    @property
    def longest_ms(self) -> int:
        """The duration of the longest timeframe in milliseconds."""
        return max(self.minutes.values(), default=0) * MINUTE_MS

    def without(self, excluded_label: str) -> "Timeframes":
        """Return a copy without the given timeframe."""
        return Timeframes(
            {
                label: minutes
                for label, minutes in self.minutes.items()
                if label != excluded_label
            }
        )

    def each(self) -> Column:
        """Explode each row into one row per timeframe label."""
        return explode(collection_literal(list(self.minutes), "array<string>"))

    def length_minutes(self, timeframe: ColumnOrName = "timeframe") -> Column:
        """Return the duration of a timeframe in minutes."""
        return try_element_at(
            collection_literal(dict(self.minutes), "map<string,long>"),
            to_column(timeframe),
        )

    def duration_ms(self, timeframe: ColumnOrName = "timeframe") -> Column:
        """Return the duration of a timeframe in milliseconds."""
        return self.length_minutes(timeframe) * MINUTE_MS

    def is_known(self) -> Column:
        """Check whether a row's `timeframe` is one of the configured labels."""
        return col("timeframe").isin(list(self.minutes))

    def close_time(self) -> Column:
        """Return a candle's close time in epoch milliseconds."""
        return col("open_time") + self.duration_ms()

    def is_closed(self, now_ms: Column | int) -> Column:
        """Check whether a candle's close time is at or before `now_ms`."""
        return self.close_time() <= now_ms

    def is_on_grid(self) -> Column:
        """Check whether a candle's open time is aligned to a bar boundary of its timeframe."""
        return bar_open_time("open_time", self.duration_ms()) == col("open_time")
