"""Default tracker settings. Functions use them as parameter defaults, so each can be overridden per call."""

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Length of each timeframe in minutes.
TIMEFRAME_MINUTES = {
    "1m": 1,
    "3m": 3,
    "5m": 5,
    "15m": 15,
    "1h": 60,
    "4h": 240,
    "1d": 1440,
    "1w": 10080,
}

# Bars open at multiples of their duration counted from Monday 1970-01-05, so weeks open on Mondays.
GRID_ORIGIN_MS = 4 * DAY_MS

# Time zone used to display alerts and local times.
LOCAL_TIMEZONE = "America/Mexico_City"

# Indicator lookback periods, in bars.
WILDER_PERIOD = 14
BAND_WINDOW = 20

# RSI thresholds: a candle is oversold strictly below the first and overbought strictly above the second.
OVERSOLD_THRESHOLD = 30
OVERBOUGHT_THRESHOLD = 70

# Number of bars per live poll and per backfill page.
BARS_PER_POLL = 30
BARS_PER_PAGE = 700

# Number of price changes used for the RSI of a poll's second-newest bar: the first bar has no return, the second
# has no price change and the last is still open.
PRICE_CHANGES_PER_POLL = BARS_PER_POLL - 3
