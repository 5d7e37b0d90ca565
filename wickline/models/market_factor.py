"""The market factor: the first principal component of standardized returns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, stddev_pop

from wickline.operators.eigen import leading_eigenpair
from wickline.operators.frames import empty
from wickline.operators.joins import skew_join
from wickline.schemas import DOUBLE, LONG, TEXT, schema
from wickline.session import checkpointed

LOADINGS_SCHEMA = schema(
    symbol=TEXT, observations=LONG, loading=DOUBLE, explained_share=DOUBLE
)


def compute_factor_loadings(
    returns: DataFrame, min_observations: int = 24
) -> DataFrame:
    """Compute each symbol's `loading` on the first principal component, and the component's explained variance ratio.

    Missing returns are imputed with the symbol's mean. The loading vector has unit norm and a non-negative sum.
    """
    returns = checkpointed(returns)
    symbol_stats = returns.groupBy("symbol").agg(
        count("*").alias("observations"),
        avg("returns").alias("mean"),
        stddev_pop("returns").alias("deviation"),
    )
    valid_stats = checkpointed(
        symbol_stats.filter(
            (col("observations") >= min_observations) & (col("deviation") > 0)
        )
    )
    # The sum of squares of a symbol's standardized returns equals its observation count.
    total_squares = valid_stats.agg(F.sum("observations")).first()[0]
    if total_squares is None:
        return empty(returns.sparkSession, LOADINGS_SCHEMA)

    z_score = ((col("returns") - col("mean")) / col("deviation")).alias("value")
    entries = skew_join(returns, valid_stats, ["symbol"], ["open_time"]).select(
        "symbol", "open_time", z_score
    )
    eigenvalue, eigenvector = leading_eigenpair(
        checkpointed(entries), rows="open_time", columns="symbol"
    )
    sign = -1.0 if eigenvector.agg(F.sum("weight")).first()[0] < 0 else 1.0
    loading_cols = {
        "loading": col("weight") * sign,
        "explained_share": lit(eigenvalue / total_squares),
    }
    return (
        valid_stats.join(eigenvector, "symbol")
        .withColumns(loading_cols)
        .select(*LOADINGS_SCHEMA.names)
    )
