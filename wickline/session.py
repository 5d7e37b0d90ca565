"""Spark session setup and shared storage for intermediate results."""

import os
import sys
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

COMMON_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Without this, a long-running stream would retain the checkpoints of every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A plan with several indicators generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Capturing the Python call site of every expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# On a local file system Hadoop spawns a process for every file it creates, so checksum files are disabled.
LOCAL_SPARK_CONF = {
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=512m -Xms2g",
    "spark.buffer.pageSize": "2m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

_CONF_LOCK = threading.RLock()


def build_session(
    cores: int | str | None = None, extra_conf: dict[str, str] | None = None
) -> SparkSession:
    """Build a local session with `cores` cores, or use the master set by `spark-submit` if `cores` is omitted.

    Results do not depend on this configuration, so any other session works too.
    """
    conf = dict(COMMON_SPARK_CONF)
    if cores:
        num_partitions = os.cpu_count() if cores == "*" else cores
        conf |= LOCAL_SPARK_CONF | {
            "spark.master": f"local[{cores}]",
            SHUFFLE_PARTITIONS_CONF: str(num_partitions),
        }
    return (
        SparkSession.builder.appName("wickline")
        .config(map=conf | (extra_conf or {}))
        .getOrCreate()
    )


@contextmanager
def session_setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Temporarily override a Spark setting, holding a lock so concurrent threads always restore the original value."""
    with _CONF_LOCK:
        previous_value = spark.conf.get(name, None)
        spark.conf.set(name, str(value))
        try:
            yield
        finally:
            if previous_value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, previous_value)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory that all executors can access and that survives executor loss.

    On a cluster it must be configured with `spark.checkpoint.dir`. Only a local session may leave that unset.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not _is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="wickline-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/wickline/{prefix}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory to protect against executor loss and source changes."""
    get_shared_dir(rows.sparkSession)
    # toDF assigns new attribute IDs. Otherwise Spark can fail to join the checkpoint with its own source.
    return rows.toDF(*rows.columns).checkpoint()


def repartition_and_checkpoint(
    rows: DataFrame, num_partitions: int, key: str
) -> DataFrame:
    """Repartition and checkpoint `rows`, preserving partitioning so `repartition(num_partitions, key)` won't shuffle."""
    get_shared_dir(rows.sparkSession)
    # Checkpointing an adaptive (AQE) plan loses its output partitioning.
    with session_setting(rows.sparkSession, "spark.sql.adaptive.enabled", "false"):
        return rows.repartition(num_partitions, key).checkpoint()


def written(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet and read them back. Use instead of `checkpointed` for iterative self-joins.

    A checkpoint inherits its plan's size estimate, which repeated self-joins multiply until planning stalls. A
    Parquet table reports its actual size.
    """
    return _materialize_to_parquet(new_scratch_dir(rows.sparkSession, "step"), rows)


@contextmanager
def short_lived_tables(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like `written` that writes to a new scratch directory, which is deleted on exit.

    Within the block, Spark also cleans up each action's shuffle files as soon as the action completes.
    """
    scratch_dir = new_scratch_dir(spark, "block")
    try:
        with session_setting(spark, SHUFFLE_CLEANUP_CONF, "true"):
            yield lambda rows: _materialize_to_parquet(
                f"{scratch_dir}/{uuid.uuid4().hex}", rows
            )
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(
            path, True
        )


def get_parallelism(spark: SparkSession) -> int:
    """Return the partition count for a stage whose cost comes from computation or opening files, not data size.

    AQE would coalesce such a stage into too few partitions. In local mode, two per core are enough.
    """
    cores = spark.sparkContext.defaultParallelism
    aqe_initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_partitions = max(
        int(aqe_initial_partitions or spark.conf.get(SHUFFLE_PARTITIONS_CONF)), cores
    )
    return min(num_partitions, 2 * cores) if _is_local(spark) else num_partitions


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def _materialize_to_parquet(path: str, rows: DataFrame) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
