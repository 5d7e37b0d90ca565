"""Market regimes: k-means clusters of momentum, position in the recent range and trend efficiency ratio."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, floor, lit, try_divide

from wickline.functions.numbers import nan_to_null, positive
from wickline.operators.rolling import (
    RollingOutputs,
    ChunkWindow,
    RollingCalculation,
    with_rolling,
)
from wickline.schemas import CANDLE_KEY
from wickline.settings import BAND_WINDOW

FEATURES = ("momentum", "range_place", "straightness")

# Bins per unit of each feature. Centroids are fitted to the count-weighted bin means, regardless of row count.
GRID_STEPS = 24


def compute_regime_features(candles: DataFrame, window: int = BAND_WINDOW) -> DataFrame:
    """Compute the three features for each candle that has an RSI and a full, non-constant window of closes."""

    def compute_features(df: DataFrame, chunk: ChunkWindow) -> RollingOutputs:
        close = col("close")
        df = df.withColumn("_step", F.abs(close - chunk.earlier("close"))).withColumns(
            {
                "_low": F.min(close).over(chunk.last(window)),
                "_high": F.max(close).over(chunk.last(window)),
                "_net": F.abs(close - chunk.earlier("close", window - 1)),
                "_path": F.sum("_step").over(chunk.last(window - 1)),
            }
        )
        range_position = try_divide(close - col("_low"), col("_high") - col("_low"))
        return df, {
            "range_place": range_position,
            "straightness": try_divide("_net", "_path"),
        }

    prices = candles.filter(positive("close")).select(
        *CANDLE_KEY, "close", (nan_to_null("rsi") / 100).alias("momentum")
    )
    return (
        with_rolling(prices, RollingCalculation(window - 1, compute_features))
        .drop("close")
        .dropna(subset=list(FEATURES))
    )


def assign_regimes(
    features_df: DataFrame, num_regimes: int = 6, seed: int = 7
) -> DataFrame:
    """Add each row's `regime`, the index of its nearest centroid.

    Rows are pre-aggregated into bins in a single pass, so the k-means iterations never scan the full dataset.
    """
    if features_df.isEmpty():
        return features_df.withColumn("regime", lit(0))
    bins = features_df.groupBy(
        *(floor(col(name) * GRID_STEPS) for name in FEATURES)
    ).agg(
        array_to_vector(array(*(avg(name) for name in FEATURES))).alias("features"),
        count("*").alias("weight"),
    )
    model = KMeans(
        k=num_regimes,
        weightCol="weight",
        predictionCol="regime",
        seed=seed,
        tol=1e-3,
        maxIter=100,
    ).fit(bins)
    return model.transform(
        features_df.withColumn("features", array_to_vector(array(*FEATURES)))
    ).drop("features")


def regime_centres(assignments: DataFrame) -> DataFrame:
    """Return the feature means and candle count of each regime."""
    return assignments.groupBy("regime").agg(
        *(avg(name).alias(name) for name in FEATURES), count("*").alias("candles")
    )
