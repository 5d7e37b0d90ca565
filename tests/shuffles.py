"""Test helper for reading shuffle write metrics from Spark's executed plan."""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame


class ShuffleMetrics(NamedTuple):
    rows: int
    size: int


def collect_shuffle_metrics(df: DataFrame) -> list[ShuffleMetrics]:
    """Execute the DataFrame and return the rows and bytes written by each shuffle, last shuffle first."""

    def walk_plan(node) -> Iterator[ShuffleMetrics]:
        if node.nodeName() == "AdaptiveSparkPlan":
            node = node.executedPlan()
        while node.nodeName().endswith("QueryStage"):
            node = node.plan()
        if node.nodeName() == "Exchange":
            get_metric = node.metrics().apply
            yield ShuffleMetrics(
                get_metric("shuffleRecordsWritten").value(),
                get_metric("shuffleBytesWritten").value(),
            )
        for i in range(node.children().size()):
            yield from walk_plan(node.children().apply(i))

    df.collect()
    return list(walk_plan(df._jdf.queryExecution().executedPlan()))
