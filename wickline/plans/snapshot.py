"""Shared helpers for snapshot jobs, including reference timestamps and output directories."""

from pyspark.sql import DataFrame, SparkSession

from wickline.files import HadoopFileSystem
from wickline.session import new_scratch_dir
from wickline.sources.tables import read_table, get_table_path
from wickline.storage.alert_book import AlertLedger

# Default current time for jobs, fixed so that results are reproducible: 2024-01-29 06:10 UTC.
SNAPSHOT_MS = 1_706_508_600_000

# Time at which training and incremental jobs split the snapshot: 2024-01-28 00:00 UTC.
CUTOFF_MS = 1_706_400_000_000


def resolve_job_home(spark: SparkSession, home: str | None, job: str) -> str:
    """Return `home` if set, otherwise a new scratch directory for this run."""
    return home or new_scratch_dir(spark, job)


def read_optional_table(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame | None:
    """Read a table, or return None if it is missing, as candles and alerts are before the tracker's first run."""
    return (
        read_table(spark, data_dir, table_name)
        if HadoopFileSystem(spark, data_dir).exists(
            get_table_path(data_dir, table_name)
        )
        else None
    )


def import_snapshot_alerts(ledger: AlertLedger, data_dir: str) -> AlertLedger:
    """Append the snapshot's alerts to a ledger so that they are not raised again."""
    if (alerts := read_optional_table(ledger.spark, data_dir, "alerts")) is not None:
        ledger.append(alerts)
    return ledger
