"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from wickline.session import get_parallelism

HOT_KEY_ROWS_SETTING = "spark.wickline.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 200_000

# Only this many of the most frequent keys are salted. Any other key then holds at most 0.1% of the rows.
MAX_HOT_KEYS = 1_000

MAX_BROADCAST_ROWS = 500_000


def find_hot_keys(rows: DataFrame, key_hash: Column) -> dict[int, int]:
    """Return the row count by `key_hash` for keys with too many rows for a single task."""
    hot_key_counts = (
        rows.groupBy(key_hash)
        .count()
        .filter(col("count") > _get_hot_key_threshold(rows.sparkSession))
    )
    return dict(hot_key_counts.orderBy(desc("count")).take(MAX_HOT_KEYS))


def skew_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    counted: DataFrame | None = None,
) -> DataFrame:
    """Run an inner, left or semi join, salting hot keys by a hash of `salt_cols` to spread them across tasks.

    Keys are counted first, so only the hot-key rows of `lookup_df` are replicated for each salt. If `rows` is
    expensive to compute, pass a cheaper DataFrame with the same keys as `counted` to detect hot keys from it.
    """
    key_hash = xxhash64(*join_keys)
    hot_keys = find_hot_keys(rows if counted is None else counted, key_hash)
    if not hot_keys:
        return rows.join(lookup_df, list(join_keys), how)
    num_hot_salts = min(
        max(hot_keys.values()) // _get_hot_key_threshold(rows.sparkSession) + 1,
        get_parallelism(rows.sparkSession),
    )
    num_salts = when(key_hash.isin(list(hot_keys)), num_hot_salts).otherwise(1)
    salted = rows.withColumn("_salt", pmod(xxhash64(*salt_cols), num_salts))
    replicated = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0).cast("long"), num_salts - 1))
    )
    return salted.join(replicated, [*join_keys, "_salt"], how).drop("_salt")


def broadcast_if_small(df: DataFrame, entries: DataFrame | None = None) -> DataFrame:
    """Add a broadcast hint to a stored or checkpointed DataFrame if its row count is small; otherwise return it as is.

    For a DataFrame of collected lists, pass the pre-aggregation rows as `entries` to count those instead.
    """
    return (
        broadcast(df)
        if (df if entries is None else entries).count() <= MAX_BROADCAST_ROWS
        else df
    )


def _get_hot_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
