"""Logistic regression for the probability that an oversold candle is followed by a higher close."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, log, posexplode, when

from wickline.functions.momentum import is_oversold
from wickline.functions.numbers import log_return, positive
from wickline.functions.timeframes import Timeframes
from wickline.models.features import clip
from wickline.operators.rolling import (
    RollingOutputs,
    ChunkWindow,
    RollingCalculation,
    with_rolling,
)
from wickline.schemas import CANDLE_KEY, SERIES_KEY
from wickline.settings import OVERSOLD_THRESHOLD

# Features in addition to the RSI: the log return in percent over each of these lags, clipped to the limit.
MOVE_LAGS = (1, 5, 14)
MOVE_LIMIT = 10.0

# L2 regularization strength: the weight of the sum of squared coefficients added to the mean log loss.
REG_PARAM = 0.0005


def build_rebound_examples(
    candles: DataFrame,
    timeframes: Timeframes,
    horizon: int = 5,
    threshold: float = OVERSOLD_THRESHOLD,
) -> DataFrame:
    """Return each oversold candle's `features`, its `rebound` label `horizon` candles later, and `known_ms`.

    `known_ms` is the time the label became available. Both it and `rebound` are null until then.
    """

    def compute_features(df: DataFrame, chunk: ChunkWindow) -> RollingOutputs:
        df = df.withColumns(
            {
                f"_close{lag}": chunk.earlier("close", lag)
                for lag in (*MOVE_LAGS, horizon)
            }
        )
        returns = (
            clip(100 * log_return("close", f"_close{lag}"), MOVE_LIMIT)
            for lag in MOVE_LAGS
        )
        oversold = is_oversold("rsi", threshold)
        is_example = oversold & col(f"_close{max(MOVE_LAGS)}").isNotNull()
        return df, {
            "features": when(is_example, array(col("rsi") / 10, *returns)),
            "settles": chunk.earlier(when(oversold, col("open_time")), horizon),
            "rebound": col("close") > col(f"_close{horizon}"),
        }

    prices = candles.filter(timeframes.is_known() & positive("close")).select(
        *CANDLE_KEY, "close", "rsi"
    )
    features_df = with_rolling(
        prices, RollingCalculation(max(*MOVE_LAGS, horizon), compute_features)
    )
    # A candle yields up to two rows: its own features, and the label for the example `horizon` candles earlier.
    example_times = array(
        when(col("features").isNotNull(), col("open_time")), "settles"
    )
    exploded = features_df.select(
        "*", posexplode(example_times).alias("part", "example_time")
    )
    is_label_row = col("part") == 1
    examples = (
        exploded.dropna(subset="example_time")
        .groupBy(*SERIES_KEY, "example_time")
        .agg(
            F.max(when(~is_label_row, col("features"))).alias("features"),
            F.max(when(is_label_row, col("rebound"))).alias("rebound"),
            F.max(when(is_label_row, timeframes.close_time())).alias("known_ms"),
        )
    )
    return examples.filter(col("features").isNotNull()).withColumnRenamed(
        "example_time", "open_time"
    )


def train_rebound_model(
    train_df: DataFrame,
) -> tuple[LogisticRegressionModel, float] | None:
    """Return the fitted model and the rebound base rate, or None unless both classes are present."""
    labeled_df = train_df.select(
        array_to_vector(col("features")).alias("features"),
        col("rebound").cast("double"),
    )
    base_rate = labeled_df.agg(avg("rebound")).first()[0]
    if base_rate in (None, 0.0, 1.0):
        return None
    # Doubled because Spark applies `regParam` to half the sum of squared coefficients.
    estimator = LogisticRegression(
        labelCol="rebound",
        regParam=2 * REG_PARAM,
        standardization=False,
        tol=1e-13,
        maxIter=200,
    )
    return estimator.fit(labeled_df), base_rate


def score_rebounds(examples: DataFrame, path: str) -> DataFrame:
    """Predict each example's rebound `probability` using the model saved at `path`."""
    scored = LogisticRegressionModel.load(path).transform(
        examples.withColumn("features", array_to_vector(col("features")))
    )
    return scored.select(
        *CANDLE_KEY,
        "rebound",
        vector_to_array(col("probability"))[1].alias("probability"),
    )


def mean_log_losses(scored: DataFrame, base_rate: float) -> DataFrame:
    """Return one row with the mean log loss of the `model` and of a constant `base_rate`, over labeled examples."""

    def log_loss(probability: Column) -> Column:
        return avg(
            -log(
                when(col("rebound"), probability).when(~col("rebound"), 1 - probability)
            )
        )

    return scored.agg(
        log_loss(col("probability")).alias("model"),
        log_loss(lit(base_rate)).alias("base_rate"),
    )
