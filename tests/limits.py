"""Lower size thresholds so that small inputs exercise the code paths for large, skewed groups."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from wickline.operators.joins import HOT_KEY_ROWS_SETTING
from wickline.operators.pieces import CHUNK_ROWS_SETTING
from wickline.operators.quantiles import BUFFER_ROWS_SETTING

LOW_LIMIT_SETTINGS = {
    CHUNK_ROWS_SETTING: 7,
    BUFFER_ROWS_SETTING: 2,
    HOT_KEY_ROWS_SETTING: 20,
}


@contextmanager
def lowered_size_limits(spark: SparkSession) -> Iterator[None]:
    for conf_key, row_limit in LOW_LIMIT_SETTINGS.items():
        spark.conf.set(conf_key, str(row_limit))
    yield
    for conf_key in LOW_LIMIT_SETTINGS:
        spark.conf.unset(conf_key)
