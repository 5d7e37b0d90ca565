"""Exact and approximate quantiles per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    count,
    explode,
    floor,
    percentile,
    percentile_approx,
    struct,
    when,
)

from wickline.functions.numbers import nan_to_null
from wickline.operators.ranking import with_row_number

BUFFER_ROWS_SETTING = "spark.wickline.quantileBufferRows"
DEFAULT_BUFFER_ROWS = 100_000

QUARTILES = (0.25, 0.5, 0.75)


def quantile_labels(quantiles: Sequence[float]) -> list[str]:
    """Return column names in whole percent, such as `q25`. Raises ValueError if two quantiles share a name."""
    if not all(0 <= quantile <= 1 for quantile in quantiles):
        raise ValueError(f"Quantiles must lie between 0 and 1: {list(quantiles)}")
    labels = [f"q{int(quantile * 100)}" for quantile in quantiles]
    if len(set(labels)) < len(labels):
        raise ValueError(
            f"Quantiles {list(quantiles)} do not have distinct labels: {labels}"
        )
    return labels


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Sequence[float] = QUARTILES,
) -> DataFrame:
    """Return each group's count of non-missing values (`observations`) and their linearly interpolated quantiles.

    Spark's `percentile` holds a group's values in memory, so it is only used after checking that every group
    is small. Otherwise the values are ranked with a distributed sort and the required ranks are selected.
    """
    values_df = df.select(*keys, nan_to_null(value_col).alias("_value"))
    buffer_rows = int(
        df.sparkSession.conf.get(BUFFER_ROWS_SETTING, str(DEFAULT_BUFFER_ROWS))
    )
    counts_df = values_df.groupBy(*keys).agg(count("_value").alias("observations"))
    if counts_df.filter(col("observations") > buffer_rows).isEmpty():
        return _aggregate_quantiles(
            values_df,
            keys,
            percentile("_value", [float(q) for q in quantiles]),
            quantiles,
        )
    return _quantiles_by_rank(values_df, counts_df, keys, quantiles)


def approximate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Sequence[float],
    rank_error: float,
) -> DataFrame:
    """Approximate `exact_quantiles` in one pass with mergeable sketches. Ranks are off by at most `rank_error` * n."""
    # Merging sketches adds error, so use four times the accuracy that `rank_error` requires.
    sketch = percentile_approx(
        "_value", [float(q) for q in quantiles], round(4 / rank_error)
    )
    return _aggregate_quantiles(
        df.select(*keys, nan_to_null(value_col).alias("_value")),
        keys,
        sketch,
        quantiles,
    )


def _aggregate_quantiles(
    values_df: DataFrame,
    keys: Sequence[str],
    agg_expr: Column,
    quantiles: Sequence[float],
) -> DataFrame:
    summary_df = values_df.groupBy(*keys).agg(
        count("_value").alias("observations"), agg_expr.alias("_found")
    )
    quantile_cols = [
        col("_found")[i].alias(label)
        for i, label in enumerate(quantile_labels(quantiles))
    ]
    return summary_df.select(*keys, "observations", *quantile_cols)


def _quantiles_by_rank(
    values_df: DataFrame,
    counts_df: DataFrame,
    keys: Sequence[str],
    quantiles: Sequence[float],
) -> DataFrame:
    positions = [(col("observations") - 1) * float(quantile) for quantile in quantiles]
    adjacent_ranks = [
        round_fn(position) + 1 for position in positions for round_fn in (floor, ceil)
    ]
    target_ranks_df = counts_df.withColumn(
        "_rank", explode(array_distinct(array(*adjacent_ranks)))
    )
    ranked_df = with_row_number(
        values_df.filter(col("_value").isNotNull()), keys, ["_value"], "_rank"
    )
    # Struct equality is null-safe per field, so groups with a null key also match in the join.
    join_key = struct(*keys, "_rank").alias("_place")
    joined_df = target_ranks_df.select("*", join_key).join(
        ranked_df.select(join_key, "_value"), "_place", "left"
    )

    def interpolate(position: Column) -> Column:
        lower = F.max(when(col("_rank") == floor(position) + 1, col("_value")))
        upper = F.max(when(col("_rank") == ceil(position) + 1, col("_value")))
        return lower + (upper - lower) * (position - floor(position))

    quantile_cols = [
        interpolate(position).alias(label)
        for position, label in zip(positions, quantile_labels(quantiles))
    ]
    return joined_df.groupBy(*keys, "observations").agg(*quantile_cols)
