"""A walk-forward buy/sell signal: retrained at regular intervals, with each model scoring only the next period.

Each timeframe has a ridge regression of the forward return's sign on the indicators, which also uses down-weighted
examples from the other timeframes. The fit needs only sums of cross products, so these are aggregated per period
in one pass, and their cumulative sums give the sufficient statistics for every training date.
"""

from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    pandas_udf,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)

from wickline.functions.numbers import log_return, positive, ratio_or_zero
from wickline.functions.timeframes import Timeframes
from wickline.functions.times import bar_open_time
from wickline.indicators import (
    adx,
    bollinger_bands,
    local_minimum,
    log_returns,
    rsi_zero_seeded,
    with_rolling,
)
from wickline.indicators.trend import RANGE_COLUMNS
from wickline.models.features import clip
from wickline.operators.frames import stack
from wickline.operators.joins import broadcast_if_small
from wickline.operators.pieces import SequenceSpec
from wickline.operators.running import latest, with_preceding_aggregates
from wickline.schemas import CANDLE_KEY, SERIES_KEY
from wickline.session import checkpointed, register_pickle_by_value
from wickline.settings import DAY_MS

register_pickle_by_value(__name__)

FEATURES = (
    "bias",
    "rsi",
    "coarser_rsi",
    "direction",
    "trend",
    "band_place",
    "at_low",
    "last_move",
)
RETRAIN_INTERVAL_MS = DAY_MS

# Sample weight of an example from another timeframe.
BORROWED_WEIGHT = 0.1

# L2 penalty, comparable to this many pseudo-observations with a target of zero.
RIDGE_PENALTY = 50.0

# A score (the expected direction, from -1 to 1) must exceed this magnitude to become a buy or sell signal.
SIGNAL_THRESHOLD = 0.05

MODEL_KEY = ["timeframe", "trained_ms"]


def build_signal_examples(
    candles: DataFrame, timeframes: Timeframes, horizon: int = 5
) -> DataFrame:
    """Return each warmed-up candle's features as of `close_time`, and its `forward_return` over `horizon` durations."""
    prices = candles.where(timeframes.is_known() & positive("close")).select(
        *CANDLE_KEY, *RANGE_COLUMNS
    )
    indicators_df = with_rolling(
        prices,
        log_returns(),
        bollinger_bands(),
        local_minimum(),
        rsi_zero_seeded(),
        adx(),
    )
    upper = col("bb_upper")
    lower = col("bb_lower")
    features = {
        "bias": lit(1.0),
        "rsi": col("rsi") / 50 - 1,
        "direction": (col("plus_di") - col("minus_di")) / 100,
        "trend": col("adx") / 100,
        "band_place": ratio_or_zero(2 * col("close") - upper - lower, upper - lower),
        "at_low": col("is_minimum").cast("double"),
        "last_move": ratio_or_zero(col("returns") * col("close"), upper - lower),
    }
    features_df = indicators_df.withColumns(features).select(
        *CANDLE_KEY,
        "close",
        timeframes.close_time().alias("close_time"),
        *(clip(n, 2.0).alias(n) for n in features),
    )
    aligned = _with_coarser_rsi(checkpointed(features_df), timeframes).dropna(
        subset=list(FEATURES)
    )
    horizon_ms = horizon * timeframes.duration_ms()
    future_closes = prices.select(
        *SERIES_KEY,
        (col("open_time") - horizon_ms).alias("open_time"),
        col("close").alias("later_close"),
    )
    label_cols = {
        "forward_return": log_return("later_close", "close"),
        "known_ms": col("close_time") + horizon_ms,
    }
    return (
        aligned.join(future_closes, list(CANDLE_KEY), "left")
        .withColumns(label_cols)
        .drop("close", "later_close")
    )


def _with_coarser_rsi(features_df: DataFrame, timeframes: Timeframes) -> DataFrame:
    """Add `coarser_rsi`: the `rsi` at the last close of the symbol's next longer timeframe, or 0 (neutral) if none."""
    labels = sorted(timeframes.minutes, key=timeframes.minutes.get)
    in_timeframe = {label: col("timeframe") == label for label in labels}
    latest_rsi_aggs = {
        f"_rsi{i}": latest(when(in_timeframe[label], col("rsi")))
        for i, label in enumerate(labels)
    }
    timeline = features_df.withColumn("_shortness", -timeframes.length_minutes())
    aligned = with_preceding_aggregates(
        timeline,
        SequenceSpec(("symbol",), "close_time", ties=("_shortness",)),
        **latest_rsi_aggs,
    )
    rsi_cases = (
        when(in_timeframe[label], col(f"_rsi{i + 1}"))
        for i, label in enumerate(labels[:-1])
    )
    return aligned.select(
        *features_df.columns, coalesce(*rsi_cases, lit(0.0)).alias("coarser_rsi")
    )


def _training_date(time: Column | str, retrain_ms: int) -> Column:
    return bar_open_time(time, retrain_ms).alias("trained_ms")


def train_walk_forward(
    examples: DataFrame, timeframes: Timeframes, retrain_ms: int = RETRAIN_INTERVAL_MS
) -> DataFrame:
    """Fit `weights` for each timeframe and training date with candles to score, using all labels known by that date."""
    terms = [*FEATURES, "signum(forward_return)"]
    products = [
        expr(f"sum({x} * {y})") for x, y in combinations_with_replacement(terms, 2)
    ]
    first_training_date = _training_date(col("known_ms") + (retrain_ms - 1), retrain_ms)
    labeled_groups = examples.dropna(subset="forward_return").groupBy(
        col("timeframe").alias("source"), first_training_date
    )
    sample_weight = when(col("timeframe") == col("source"), 1.0).otherwise(
        BORROWED_WEIGHT
    )
    period_sums = (
        labeled_groups.agg(array(*products).alias("sums"))
        .withColumn("timeframe", timeframes.each())
        .select(
            *MODEL_KEY,
            sample_weight.alias("weight"),
            posexplode("sums").alias("product", "sum"),
        )
    )
    model_keys = examples.select(
        "timeframe", _training_date("open_time", retrain_ms)
    ).distinct()
    date_spine = model_keys.withColumn(
        "product", explode(sequence(lit(0), lit(len(products) - 1)))
    )
    date_window = Window.partitionBy("timeframe", "product").orderBy("trained_ms")
    running_total = F.sum(col("weight") * col("sum")).over(date_window)
    cumulative_sums = (
        stack(period_sums, date_spine)
        .withColumn("total", running_total)
        .where(col("weight").isNull())
    )
    totals = cumulative_sums.groupBy(*MODEL_KEY).agg(
        sort_array(collect_list(struct("product", "total"))).alias("sums")
    )
    # The first sum is bias * bias, which is the weighted example count.
    with_counts = totals.withColumn("examples", col("sums.total")[0])
    weights = pandas_udf(_solve_ridge_weights, "array<double>")("sums.total").alias(
        "weights"
    )
    return with_counts.where(col("examples") > 0).select(
        *MODEL_KEY, "examples", weights
    )


def _solve_ridge_weights(sums: pd.Series) -> pd.Series:
    def solve(upper_triangle: np.ndarray) -> np.ndarray:
        moments = np.zeros((len(FEATURES) + 1, len(FEATURES) + 1))
        moments[np.triu_indices_from(moments)] = upper_triangle
        moments += np.triu(moments, 1).T
        return np.linalg.solve(
            moments[:-1, :-1] + RIDGE_PENALTY * np.eye(len(FEATURES)), moments[:-1, -1]
        )

    return sums.map(solve)


def score_walk_forward(
    examples: DataFrame, models: DataFrame, retrain_ms: int = RETRAIN_INTERVAL_MS
) -> DataFrame:
    """Return each candle's `score` and `signal` from the latest model as of its open time, with its `forward_return`.

    No model exists until the first label is known, so earlier candles get a null score and a "hold" signal.
    """
    score = sum(col(name) * col("weights")[i] for i, name in enumerate(FEATURES))
    with_model_key = examples.select("*", _training_date("open_time", retrain_ms))
    scored = with_model_key.join(
        broadcast_if_small(models), MODEL_KEY, "left"
    ).withColumn("score", score)
    signal = (
        when(col("score") > SIGNAL_THRESHOLD, "buy")
        .when(col("score") < -SIGNAL_THRESHOLD, "sell")
        .otherwise("hold")
    )
    return scored.select(
        *CANDLE_KEY, "trained_ms", "score", signal.alias("signal"), "forward_return"
    )


def summarize_periods(scored: DataFrame) -> DataFrame:
    """Return the count, hit rate and mean return of each model's buy and sell signals that have a known outcome."""
    signal_return = col("forward_return") * when(col("signal") == "buy", 1).when(
        col("signal") == "sell", -1
    )
    return scored.groupBy(*MODEL_KEY).agg(
        count(signal_return).alias("signals"),
        avg((signal_return > 0).cast("double")).alias("hit_rate"),
        avg(signal_return).alias("mean_return"),
    )
