"""Anomaly scoring for candles, used to suppress alerts caused by bad prints.

Each candle is measured relative to the candles just before it, which makes series comparable and avoids
look-ahead bias. A baseline for each measure is then fitted per timeframe from quantiles, which are robust
to bad prints in the training data.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    get,
    greatest,
    lit,
    log1p,
    max_by,
    percentile_approx,
    shiftright,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from wickline.analytics.quality import value_rules
from wickline.functions.numbers import nan_to_null, log_return, positive
from wickline.operators.joins import broadcast_if_small
from wickline.operators.rolling import (
    RollingOutputs,
    ChunkWindow,
    RollingCalculation,
    with_rolling,
)
from wickline.schemas import CANDLE_KEY, OHLCV_COLUMNS, SERIES_KEY
from wickline.settings import PRICE_CHANGES_PER_POLL
from wickline.tracker.alerts import get_latest_candles

CONTEXT_BARS = 9
MEASURES = ("jump", "range", "volume")

# Floor on the typical range, so that a one-tick move in a flat or coarsely priced series is not flagged.
RANGE_FLOOR = 0.005

# A measure's spread is the distance from its median to this quantile, with a minimum of SPREAD_FLOOR.
SPREAD_QUANTILE = 0.99
SPREAD_FLOOR = 0.5

# A score is the number of spreads above the median. Candles that fail validation get the highest score.
ANOMALY_THRESHOLD = 3.0
INVALID_BAR_SCORE = 100.0


def compute_bar_measures(candles: DataFrame) -> DataFrame:
    """Return each candle's first `broken_rule` and log-scaled `jump`, `range` and `volume` against rolling medians."""

    def compute_measures(df: DataFrame, window: ChunkWindow) -> RollingOutputs:
        lookback_columns = {
            "_closes": when(positive("close"), col("close")),
            "_ranges": col("_range"),
            "_volumes": when(positive("volume"), col("volume")),
        }
        frame = window.last(CONTEXT_BARS, skip=1)
        df = df.withColumn("_range", F.abs(log_return("high", "low")))
        df = df.withColumns(
            {
                name: collect_list(value).over(frame)
                for name, value in lookback_columns.items()
            }
        )
        df = df.withColumns({name: _median(name) for name in lookback_columns})
        typical_range = col("_ranges") + RANGE_FLOOR
        return df, {
            "jump": log1p(F.abs(log_return("close", "_closes")) / typical_range),
            "range": log1p(col("_range") / typical_range),
            "volume": log1p(try_divide(F.abs(nan_to_null("volume")), "_volumes")),
        }

    broken_rule = coalesce(
        *(when(is_violated, name) for name, is_violated in value_rules().items())
    )
    bars_df = candles.select(
        *CANDLE_KEY, *OHLCV_COLUMNS, broken_rule.alias("broken_rule")
    )
    return with_rolling(
        bars_df, RollingCalculation(CONTEXT_BARS, compute_measures)
    ).select(*CANDLE_KEY, "close", "broken_rule", *MEASURES)


def _median(array_col: str) -> Column:
    """Return an array's upper median, or null for fewer than three values, where one bad print could be the median."""
    return when(
        size(array_col) >= 3, get(sort_array(array_col), shiftright(size(array_col), 1))
    )


def fit_baseline(measures_df: DataFrame) -> DataFrame:
    """Compute the median and upper quantile of each measure per timeframe, using valid candles only."""
    quantiles = (
        percentile_approx(name, [0.5, SPREAD_QUANTILE], 2_000).alias(f"normal_{name}")
        for name in MEASURES
    )
    return (
        measures_df.filter(col("broken_rule").isNull())
        .groupBy("timeframe")
        .agg(*quantiles)
    )


def score_bars(measures_df: DataFrame, baseline_df: DataFrame) -> DataFrame:
    """Return each candle's non-negative `score`, `is_anomaly` flag and, for anomalies, the `cause` (a rule or measure).

    `bad_close` is true when the close itself is missing, non-positive or an anomalous jump.
    """

    def score_measure(name: str) -> Column:
        median = col(f"normal_{name}")[0]
        upper_quantile = col(f"normal_{name}")[1]
        scaled_deviation = (col(name) - median) / greatest(
            upper_quantile - median, lit(SPREAD_FLOOR)
        )
        return struct(
            greatest(scaled_deviation, lit(0.0)).alias("score"),
            lit(name).alias("cause"),
        )

    invalid_score = struct(
        lit(INVALID_BAR_SCORE).alias("score"), col("broken_rule").alias("cause")
    )
    max_score = when(col("broken_rule").isNotNull(), invalid_score).otherwise(
        greatest(*map(score_measure, MEASURES))
    )
    is_anomaly = col("worst.score") >= ANOMALY_THRESHOLD
    bad_close = ~positive("close") | (
        score_measure("jump")["score"] >= ANOMALY_THRESHOLD
    )
    return (
        measures_df.join(broadcast_if_small(baseline_df), "timeframe", "left")
        .withColumn("worst", max_score)
        .withColumns(
            {"is_anomaly": is_anomaly, "cause": when(is_anomaly, col("worst.cause"))}
        )
        .select(
            *CANDLE_KEY,
            "worst.score",
            "is_anomaly",
            "cause",
            bad_close.alias("bad_close"),
        )
    )


def screen_alerts(
    alerts: DataFrame,
    scores_df: DataFrame,
    num_price_changes: int = PRICE_CHANGES_PER_POLL,
) -> DataFrame:
    """Flag alerts on second-newest candles as `held` when the RSI lookback window contains a bad close.

    A bad print distorts RSI for as long as it stays in the window, so the alerted candle itself may look normal.
    Anomalies in other fields don't affect RSI and never hold an alert.
    """
    bad_closes_df = get_latest_candles(scores_df, num_price_changes + 2).filter(
        (col("recency") > 1) & col("bad_close")
    )
    latest_anomalies_df = bad_closes_df.groupBy(*SERIES_KEY).agg(
        F.max("open_time").alias("anomaly_time"),
        max_by("cause", "open_time").alias("cause"),
    )
    return alerts.join(latest_anomalies_df, list(SERIES_KEY), "left").withColumn(
        "held", col("cause").isNotNull()
    )
