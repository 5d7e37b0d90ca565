"""Streaming source for the landing directory and the base class for streaming jobs."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from wickline.session import SHUFFLE_PARTITIONS_CONF, session_setting, get_parallelism
from wickline.storage.tables import Table

log = logging.getLogger(__name__)

# Also merge session windows before the shuffle, so a hot key shuffles merged sessions instead of all its rows.
MERGE_SESSIONS_CONF = (
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
)


def read_landing_stream(
    spark: SparkSession, landing_dir: str, schema: StructType
) -> DataFrame:
    """Recursively stream the Parquet files under `landing_dir`, once each. A micro-batch reads all pending files."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(landing_dir)
    )


class StreamJob(ABC):
    """Base class for one or more streaming queries that store their tables and checkpoints under `home`."""

    # Name of the input column that defines arrival order.
    arrival: str

    def __init__(self, spark: SparkSession, home: str):
        self.spark = spark
        self.home = home

    @abstractmethod
    def stages(self, source: DataFrame) -> Iterator[list[DataStreamWriter]]:
        """Yield the writers for each stage. Queries in a stage are independent; later stages may read their output."""

    def run_available(
        self, source: DataFrame, state_partitions: int | None = None
    ) -> None:
        """Process all available input, then stop. The number of state partitions cannot change after the first run."""
        for writers in self.stages(source):
            queries = self._start(
                [writer.trigger(availableNow=True) for writer in writers],
                state_partitions,
            )
            try:
                for query in queries:
                    query.awaitTermination()
                    state_operators = (
                        op
                        for progress in query.recentProgress
                        for op in progress.stateOperators
                    )
                    if dropped_count := sum(
                        op.numRowsDroppedByWatermark for op in state_operators
                    ):
                        log.warning(
                            "%d rows or groups in %s landed behind the watermark",
                            dropped_count,
                            self.home,
                        )
            finally:
                for query in queries:
                    query.stop()

    def start(
        self, source: DataFrame, interval: str = "1 minute"
    ) -> list[StreamingQuery]:
        """Process the backlog, then keep the queries running in the background."""
        self.run_available(source)
        writers = [writer for stage in self.stages(source) for writer in stage]
        return self._start(
            [writer.trigger(processingTime=interval) for writer in writers]
        )

    def _start(
        self, writers: list[DataStreamWriter], state_partitions: int | None = None
    ) -> list[StreamingQuery]:
        """Start the queries. Each copies the session config at startup, so the overrides can be temporary."""
        with (
            session_setting(
                self.spark,
                SHUFFLE_PARTITIONS_CONF,
                state_partitions or get_parallelism(self.spark),
            ),
            session_setting(self.spark, MERGE_SESSIONS_CONF, "true"),
        ):
            return [writer.start() for writer in writers]

    def _progress_folder(self, name: str) -> str:
        return f"{self.home}/progress/{name}"

    def _into_table(self, df: DataFrame, name: str) -> DataStreamWriter:
        """Return a writer that appends to table `name`. Spark's file sink provides exactly-once semantics."""
        return df.writeStream.format("parquet").options(
            path=f"{self.home}/{name}", checkpointLocation=self._progress_folder(name)
        )

    def _per_batch(
        self, df: DataFrame, name: str, handler: Callable[[DataFrame, int], object]
    ) -> DataStreamWriter:
        """Return a `foreachBatch` writer. Micro-batches may be replayed, so `handler` must be idempotent."""
        return df.writeStream.option(
            "checkpointLocation", self._progress_folder(name)
        ).foreachBatch(handler)

    def _read_table(self, name: str, schema: StructType) -> DataFrame:
        return Table(self.spark, f"{self.home}/{name}", schema, key=()).read()
