"""Feature engineering helpers shared by several models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import when

from wickline.functions.numbers import ColumnOrName, to_column
from wickline.operators.rolling import RollingOutputs, ChunkWindow, RollingCalculation


def lag_features(name: str, lags: Sequence[int]) -> RollingCalculation:
    """Build a rolling calculation that adds `<name>_<k>`, the column lagged by k rows, for each k in `lags`."""

    def compute(df: DataFrame, chunk: ChunkWindow) -> RollingOutputs:
        return df, {f"{name}_{lag}": chunk.earlier(name, lag) for lag in lags}

    return RollingCalculation(max(lags), compute)


def clip(value: ColumnOrName, limit: float) -> Column:
    """Clip the value to [-limit, limit] so that a single outlier cannot dominate a fit. Nulls are preserved."""
    value = to_column(value)
    return when(value > limit, limit).when(value < -limit, -limit).otherwise(value)
