"""Technical indicators computed over all series at once.

Each function returns a calculation. Apply one with `candles.transform(rsi())`, or several over one shared
partitioning with `with_rolling(candles, rsi(), adx(), bollinger_bands())`. Windows are row-based, not time-based,
so gaps are never filled. No rows are dropped: an indicator is null during its warm-up period.
"""

from wickline.indicators.momentum import (
    rsi,
    rsi_trailing,
    rsi_zero_seeded,
    wilder_averages,
)
from wickline.indicators.ranges import bollinger_bands, local_minimum
from wickline.indicators.returns import (
    gains_and_losses,
    log_returns,
    previous_value,
    return_deviation,
)
from wickline.indicators.trend import adx, directional_index
from wickline.operators.rolling import with_rolling

__all__ = [
    "adx",
    "bollinger_bands",
    "directional_index",
    "gains_and_losses",
    "local_minimum",
    "log_returns",
    "previous_value",
    "return_deviation",
    "rsi",
    "rsi_trailing",
    "rsi_zero_seeded",
    "wilder_averages",
    "with_rolling",
]
