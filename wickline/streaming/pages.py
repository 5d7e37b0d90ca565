"""Streaming ingestion of backfill pages."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from wickline.storage.bar_lake import BarLake
from wickline.streaming.runtime import StreamJob


class LakeIngestJob(StreamJob):
    """Merges pages into the lake's daily partitions as they arrive, so that a long backfill is resumable."""

    arrival = "fetched_ms"

    def __init__(self, spark: SparkSession, home: str):
        super().__init__(spark, home)
        self.lake = BarLake(spark, f"{home}/lake")

    def stages(self, source: DataFrame) -> Iterator[list[DataStreamWriter]]:
        yield [self._per_batch(source, "lake_ingest", self._merge)]

    def _merge(self, pages: DataFrame, _: int) -> None:
        self.lake.add_pages(pages, f"{self.home}/undated_bars")
