"""Forecast a candle's range, ln(high / low), from moving averages of the preceding ranges.

The regression is fitted on square roots. Ranges are right-skewed, and the squared mean of their square roots
is close to their median, which is the forecast that minimizes absolute error.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, lit, sqrt, when

from wickline.functions.numbers import nan_to_null, log_return, positive
from wickline.operators.rolling import (
    RollingOutputs,
    ChunkWindow,
    RollingCalculation,
    with_rolling,
)
from wickline.schemas import CANDLE_KEY

# Lookback windows: each feature is the mean square root of this many preceding ranges.
SPANS = (1, 5, 20)
FEATURES = [f"mean_root_{span}" for span in SPANS]

# Relative to the features' mean sum of squares. Keeps the solution unique when examples are few or collinear.
RIDGE_PENALTY = 1e-4


def build_range_examples(candles: DataFrame) -> DataFrame:
    """Return the `actual_range`, `previous_range` and features of each candle with a full lookback window."""

    def compute_features(df: DataFrame, chunk: ChunkWindow) -> RollingOutputs:
        moving_averages = {
            name: avg("_root").over(chunk.last(span, skip=1))
            for name, span in zip(FEATURES, SPANS)
        }
        previous_range = when(
            chunk.rows_before() >= max(SPANS), chunk.earlier("actual_range")
        )
        return df.withColumn("_root", sqrt("actual_range")), {
            "previous_range": previous_range,
            **moving_averages,
        }

    valid_candles = candles.filter(
        positive("low") & (nan_to_null("high") >= col("low"))
    )
    ranges = valid_candles.select(
        *CANDLE_KEY, log_return("high", "low").alias("actual_range")
    )
    return with_rolling(
        ranges, RollingCalculation(max(SPANS), compute_features)
    ).filter(col("previous_range").isNotNull())


def train_range_model(train_df: DataFrame) -> DataFrame:
    """Fit a ridge regression and return the feature weights as a single-row DataFrame.

    The target is the residual of the square-root range from the longest moving average. The model therefore
    falls back to that average when the training series have no movement to learn from.
    """
    weights = np.array([float(span == max(SPANS)) for span in SPANS])
    terms = [*map(col, FEATURES), sqrt("actual_range") - col(FEATURES[-1])]
    sums = (
        train_df.agg(*(F.sum(col(name) * term) for name in FEATURES for term in terms))
        .fillna(0)
        .first()
    )
    moments = np.reshape(sums, (len(FEATURES), len(terms)))
    if penalty := RIDGE_PENALTY * moments.diagonal().mean():
        weights += np.linalg.solve(
            moments[:, :-1] + penalty * np.eye(len(FEATURES)), moments[:, -1]
        )
    return train_df.sparkSession.createDataFrame(
        pa.Table.from_pylist([dict(zip(FEATURES, weights))])
    )


def forecast_ranges(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Add the model's `predicted_range` and drop the feature columns."""
    weights = model.first()
    predicted_sqrt = greatest(
        sum(col(name) * weights[name] for name in FEATURES), lit(0.0)
    )
    return examples.withColumn("predicted_range", F.pow(predicted_sqrt, 2)).drop(
        *FEATURES
    )


def mean_absolute_errors(forecasts: DataFrame) -> DataFrame:
    """Return one row with the mean absolute error of the `model` and of the naive `previous`-range baseline."""
    prediction_cols = {"model": "predicted_range", "previous": "previous_range"}
    errors = (
        avg(F.abs(col(column) - col("actual_range"))).alias(name)
        for name, column in prediction_cols.items()
    )
    return forecasts.agg(*errors)
