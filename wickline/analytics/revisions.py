"""Version history (SCD Type 2) of submitted candles, including the values that upserts overwrite."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    greatest,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from wickline.indicators import previous_value
from wickline.operators.pieces import SequenceSpec
from wickline.operators.running import total, with_preceding_aggregates
from wickline.schemas import CANDLE_KEY, OHLCV_COLUMNS
from wickline.session import checkpointed
from wickline.sources.updates import get_valid_updates

REVISION_AXIS = SequenceSpec(CANDLE_KEY, "revision", slot_width=65_536)


def version_history(updates: DataFrame) -> DataFrame:
    """Collapse each candle's consecutive revisions with identical OHLCV values into versions, numbered from 1.

    A version is valid from `from_revision` until `to_revision` (exclusive), which is null for the current version.
    """
    revisions = (
        get_valid_updates(updates)
        .select(*CANDLE_KEY, "revision", struct(*OHLCV_COLUMNS).alias("bar"))
        .distinct()
    )
    with_previous = revisions.transform(previous_value("bar"), REVISION_AXIS)
    with_change_flag = with_previous.withColumn(
        "starts", (~col("bar").eqNullSafe(col("previous_bar"))).cast("int")
    )
    with_change_flag = checkpointed(with_change_flag.drop("previous_bar"))
    with_version_count = with_preceding_aggregates(
        with_change_flag, REVISION_AXIS, earlier_versions=total("starts")
    )

    # A revision that starts a version is also grouped with the previous version, to supply its `to_revision`.
    own_version = col("earlier_versions") + col("starts")
    target_versions = sequence(greatest("earlier_versions", lit(1)), own_version)
    exploded = with_version_count.withColumn("version", explode(target_versions))
    is_own_version = col("version") == own_version
    versions = exploded.groupBy(*CANDLE_KEY, "version").agg(
        *(min_by(col("bar")[name], "revision").alias(name) for name in OHLCV_COLUMNS),
        F.min("revision").alias("from_revision"),
        F.max(when(~is_own_version, col("revision"))).alias("to_revision"),
        count_if(is_own_version).alias("updates"),
    )
    return versions.withColumn("version", col("version").cast("int"))
