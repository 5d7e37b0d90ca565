"""Per-series ridge autoregression of log returns.

Fitting needs only sums of products, so a series of any length is aggregated to one row before solving.
"""

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by

from wickline.functions.numbers import log_return, positive
from wickline.models.features import lag_features
from wickline.schemas import CANDLE_KEY, SERIES_KEY


def fit_autoregression(
    candles: DataFrame,
    order: int = 3,
    min_observations: int = 30,
    ridge_penalty: float = 1e-6,
) -> DataFrame:
    """Return each series' coefficients `phi1`, `phi2`... (most recent lag first) and its `next_return` forecast."""
    lags = range(1, order + 1)
    terms = range(order + 1)
    valid_df = candles.filter(positive("close")).select(*CANDLE_KEY, "close")
    lagged_df = (
        valid_df.transform(lag_features("close", range(1, order + 2)))
        .dropna()
        .withColumnRenamed("close", "close_0")
    )
    returns_df = lagged_df.withColumns(
        {f"r{lag}": log_return(f"close_{lag}", f"close_{lag + 1}") for lag in terms}
    )
    products = {
        _sum_column_name(i, j): col(f"r{i}") * col(f"r{j}")
        for i, j in combinations_with_replacement(terms, 2)
    }
    sums_df = returns_df.groupBy(*SERIES_KEY).agg(
        count("*").alias("observations"),
        *(F.sum(product).alias(name) for name, product in products.items()),
        *(max_by(f"r{lag - 1}", "open_time").alias(f"last{lag}") for lag in lags),
    )
    fitted_df = _solve_normal_equations(
        sums_df.filter(col("observations") >= min_observations), lags, ridge_penalty
    )
    forecast = sum(col(f"phi{lag}") * col(f"last{lag}") for lag in lags)
    return fitted_df.select(
        *SERIES_KEY,
        "observations",
        *(f"phi{lag}" for lag in lags),
        forecast.alias("next_return"),
    )


def _sum_column_name(i: int, j: int) -> str:
    return f"sum_{min(i, j)}_{max(i, j)}"


def _sum_column(i: int, j: int) -> Column:
    return col(_sum_column_name(i, j))


def _solve_normal_equations(
    sums_df: DataFrame, lags: range, ridge_penalty: float
) -> DataFrame:
    """Solve by Gaussian elimination, with lag 0 as the right-hand side. The ridge penalty keeps pivots positive."""
    sums_df = sums_df.withColumns(
        {
            _sum_column_name(lag, lag): _sum_column(lag, lag) + ridge_penalty
            for lag in lags
        }
    )
    for pivot in lags[:-1]:
        remaining_pairs = combinations_with_replacement([0, *lags[pivot:]], 2)
        sums_df = sums_df.withColumns(
            {
                _sum_column_name(i, j): _sum_column(i, j)
                - _sum_column(pivot, i)
                * _sum_column(pivot, j)
                / _sum_column(pivot, pivot)
                for i, j in remaining_pairs
            }
        )
    for lag in reversed(lags):
        solved_terms = sum(
            _sum_column(lag, solved_lag) * col(f"phi{solved_lag}")
            for solved_lag in lags[lag:]
        )
        sums_df = sums_df.withColumn(
            f"phi{lag}", (_sum_column(0, lag) - solved_terms) / _sum_column(lag, lag)
        )
    return sums_df
