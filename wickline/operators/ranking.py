"""Top-N selection, deduplication and row numbering per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    get,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from wickline.functions.numbers import ColumnOrName, collection_literal
from wickline.session import checkpointed, get_parallelism

GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `rank_col`.

    Spark pushes a small limit below the shuffle, so even a huge group shuffles only `n` rows per task. For a
    larger limit, each group is first salted and reduced to the top `n` rows per salt value.
    """
    spark = df.sparkSession
    if n > int(spark.conf.get(GROUP_LIMIT_SETTING)):
        salt = pmod(xxhash64(*df.columns), get_parallelism(spark))
        df = df.withColumn(
            rank_col,
            F.row_number().over(Window.partitionBy(*keys, salt).orderBy(*order_by)),
        )
        df = df.filter(col(rank_col) <= n)
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def deduplicate_by_precedence(
    df: DataFrame, keys: Sequence[str], precedence_cols: Sequence[str]
) -> DataFrame:
    """Keep one row per key: the first when sorted by `precedence_cols` in descending order, nulls last."""
    return top_n_per_group(
        df, keys, [desc(name) for name in precedence_cols], 1, "_place"
    ).drop("_place")


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
) -> DataFrame:
    """Number each group's rows from 1, for groups too large for one task. Empty `keys` give a global row number.

    The rows are sorted globally, then offset by their group's row count in earlier partitions. Range
    partition boundaries are sampled, so the sorted rows are checkpointed to keep the partitioning stable.
    """
    id_cols = {
        "_partition": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    sorted_df = checkpointed(df.orderBy(*keys, *order_by).withColumns(id_cols))
    with_offsets_df = (
        _add_group_offsets(sorted_df, keys)
        if keys
        else _add_partition_offsets(sorted_df)
    )
    return with_offsets_df.withColumn(output_col, col("_serial") + col("_shift")).drop(
        *id_cols, "_group", "_shift"
    )


def _add_partition_offsets(sorted_df: DataFrame) -> DataFrame:
    """Add one offset per partition for a single group. They fit in an array literal, which preserves row order."""
    offsets, cumulative_rows = {}, 0
    for partition, row_count, max_id in sorted(
        sorted_df.groupBy("_partition").agg(count("*"), F.max("_serial")).collect()
    ):
        cumulative_rows += row_count
        offsets[partition] = cumulative_rows - max_id
    offset_array = collection_literal(
        [offsets.get(partition, 0) for partition in range(max(offsets, default=0) + 1)],
        "array<long>",
    )
    return sorted_df.withColumn("_shift", get(offset_array, col("_partition")))


def _add_group_offsets(sorted_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    # Struct equality is null-safe per field, so groups with a null key are numbered too.
    keyed_df = sorted_df.withColumn("_group", struct(*keys))
    counts_df = keyed_df.groupBy("_group", "_partition").agg(
        count("*").alias("_rows"), F.max("_serial").alias("_last")
    )
    cumulative_rows = F.sum("_rows").over(
        Window.partitionBy("_group").orderBy("_partition")
    )
    offsets_df = counts_df.select(
        "_group", "_partition", (cumulative_rows - col("_last")).alias("_shift")
    )
    return keyed_df.join(offsets_df, ["_group", "_partition"])
