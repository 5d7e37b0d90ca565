"""Backlog processing in bounded batches, in arrival order.

Files give no row ordering guarantee. If a backlog were split by file, the first batch would advance the
watermark past rows in the pending files. It is split on the job's arrival column instead.
"""

import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from wickline.files import HadoopFileSystem
from wickline.session import get_parallelism
from wickline.storage.editions import Editions
from wickline.streaming.runtime import StreamJob, read_landing_stream

# A replay uses at least this many deliveries (input batches), and more if needed to meet the per-task row limit.
MIN_DELIVERIES = 3
DELIVERY_ROWS_PER_TASK = 500_000

# A replay uses one state partition per this many rows in a delivery, capped at the session's parallelism.
STATE_PARTITION_ROWS = 4_000

DELIVERY_DIR_PREFIX = "delivery="


class ArrivalOrderRunner(StreamJob):
    """Runs another job on all available input, in batches of about `batch_bytes`.

    A row that lands after later arrivals have been delivered is out of order, and the job may drop it.
    Such rows are still delivered, and are also saved to the `out_of_order` table.
    """

    def __init__(self, job: StreamJob, batch_bytes: int):
        super().__init__(job.spark, job.home)
        self.job = job
        self.batch_bytes = batch_bytes
        self._backlogs = Editions(job.spark, f"{job.home}/backlog")
        self._out_of_order = Editions(job.spark, f"{job.home}/out_of_order")

    def stages(self, source: DataFrame) -> Iterator[list[DataStreamWriter]]:
        with_file_metadata = source.withColumn(
            "_file", struct("_metadata.file_path", "_metadata.file_size")
        )
        yield [self._per_batch(with_file_metadata, "backlog", self._feed)]

    def _feed(self, backlog: DataFrame, batch_id: int) -> None:
        fs = self._backlogs.files
        df = backlog.drop("_file")
        arrival_col = self.job.arrival
        high_watermark = (
            int(fs.read_text(f"{self._backlogs.folder(batch_id - 1)}/_reached"))
            if batch_id
            else -(2**63)
        )

        def write_deliveries(output_dir: str) -> None:
            file_ranges = backlog.groupBy("_file").agg(
                F.min(arrival_col).alias("first"), F.max(arrival_col).alias("last")
            )
            total_bytes, min_arrival, max_arrival = file_ranges.agg(
                F.sum("_file.file_size"), F.min("first"), F.max("last")
            ).first()
            if min_arrival is not None and min_arrival < high_watermark:
                self._out_of_order.add(
                    df.filter(col(arrival_col) < high_watermark), batch_id
                )
            _split_into_deliveries(
                df,
                arrival_col,
                math.ceil((total_bytes or 1) / self.batch_bytes),
                output_dir,
            )
            fs.write_text(
                f"{output_dir}/_reached",
                str(
                    high_watermark
                    if max_arrival is None
                    else max(high_watermark, max_arrival)
                ),
            )

        _process_deliveries(
            self.job, self._backlogs.publish(write_deliveries, batch_id), df.schema
        )


def replay(job: StreamJob, recorded: DataFrame) -> None:
    """Replay a recorded table in arrival order, stopping the job between deliveries to simulate scheduled runs."""
    row_count = recorded.count()
    parallelism = get_parallelism(job.spark)
    pending_dir = f"{job.home}/replay"
    num_deliveries = max(
        MIN_DELIVERIES, math.ceil(row_count / (DELIVERY_ROWS_PER_TASK * parallelism))
    )
    _split_into_deliveries(recorded, job.arrival, num_deliveries, pending_dir)
    # Adaptive query execution cannot coalesce streaming state partitions, so they are sized here.
    _process_deliveries(
        job,
        pending_dir,
        recorded.schema,
        min(parallelism, row_count // num_deliveries // STATE_PARTITION_ROWS + 1),
    )


def _split_into_deliveries(
    df: DataFrame, arrival_col: str, num_deliveries: int, output_dir: str
) -> None:
    probabilities = [i / num_deliveries for i in range(1, num_deliveries)]
    boundaries = (
        sorted(
            set(df.approxQuantile(arrival_col, probabilities, 0.01 / num_deliveries))
        )
        if probabilities
        else []
    )
    df.withColumn(
        "delivery", _bucket_index(col(arrival_col), boundaries)
    ).write.partitionBy("delivery").parquet(output_dir)


def _process_deliveries(
    job: StreamJob,
    pending_dir: str,
    schema: StructType,
    state_partitions: int | None = None,
) -> None:
    """Move each delivery to the landing directory in order and run the job on it. Resumable after an interruption."""
    fs = HadoopFileSystem(job.spark, pending_dir)
    landing_dir = f"{job.home}/delivered"
    target_dir = f"{landing_dir}/{pending_dir.rpartition('/')[2]}"
    is_resuming = fs.exists(target_dir)
    fs.make_folder(target_dir)
    source = read_landing_stream(job.spark, landing_dir, schema)
    if is_resuming:
        job.run_available(source, state_partitions)
    delivery_dirs = (
        name for name in fs.names(pending_dir) if name.startswith(DELIVERY_DIR_PREFIX)
    )
    for delivery_id in sorted(
        int(name.removeprefix(DELIVERY_DIR_PREFIX)) for name in delivery_dirs
    ):
        fs.rename(
            f"{pending_dir}/{DELIVERY_DIR_PREFIX}{delivery_id}",
            f"{target_dir}/{delivery_id}",
        )
        job.run_available(source, state_partitions)
    # Run the job once even without input, so that its tables are created.
    if not fs.holds_data(target_dir):
        job.run_available(source, state_partitions)


def _bucket_index(value: Column, boundaries: list[float], offset: int = 0) -> Column:
    """Count the sorted `boundaries` that are less than `value`, using binary search."""
    if not boundaries:
        return lit(offset)
    middle = len(boundaries) // 2
    upper_index = _bucket_index(value, boundaries[middle + 1 :], offset + middle + 1)
    return when(value > boundaries[middle], upper_index).otherwise(
        _bucket_index(value, boundaries[:middle], offset)
    )
