"""Snapshots of outputs that every run regenerates, such as reports, models and saved state."""

import re
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace

from wickline.files import HadoopFileSystem

RUN_DIR_PREFIX = "run="

# Spark formats file URIs inconsistently, with either one or three slashes after the scheme.
URI_SCHEME_REGEX = r"^\w+:/+"


class Editions:
    """A directory of immutable snapshots, one subdirectory per run: `run=1`, `run=2` and so on.

    Snapshots are staged under a hidden path, so readers never see one left incomplete by an interrupted run.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.files = HadoopFileSystem(spark, path)

    def folder(self, run_number: int) -> str:
        """Return the snapshot directory for a run, whether or not it exists yet."""
        return f"{self.path}/{RUN_DIR_PREFIX}{run_number}"

    def last_number(self) -> int:
        """Return the run number of the latest snapshot, or 0 if there is none."""
        run_dirs = (
            name
            for name in self.files.names(self.path)
            if name.startswith(RUN_DIR_PREFIX)
        )
        return max(
            (int(name.removeprefix(RUN_DIR_PREFIX)) for name in run_dirs), default=0
        )

    def latest(self) -> DataFrame | None:
        """Read the latest snapshot, or return None if there is none."""
        run_number = self.last_number()
        return self.spark.read.parquet(self.folder(run_number)) if run_number else None

    def publish(
        self, write_fn: Callable[[str], object], run_number: int | None = None
    ) -> str:
        """Write the next snapshot, or the given one unless it exists, with `write_fn`. Return its directory."""
        snapshot_dir = self.folder(
            self.last_number() + 1 if run_number is None else run_number
        )
        if not self.files.exists(snapshot_dir):
            staging_dir = f"{self.path}/_drafts/{uuid.uuid4().hex}"
            write_fn(staging_dir)
            self.files.rename(staging_dir, snapshot_dir)
        return snapshot_dir

    def add(self, df: DataFrame, run_number: int | None = None) -> DataFrame:
        """Publish `df` as a Parquet snapshot and read it back."""
        return self.spark.read.schema(df.schema).parquet(
            self.publish(df.write.parquet, run_number)
        )


def write_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Add `df` to the `Editions` at `path` and read it back."""
    return Editions(df.sparkSession, path).add(df)


def update_incremental_summary(
    snapshots: Editions,
    source: DataFrame,
    summarise: Callable[[DataFrame | None, DataFrame], DataFrame],
) -> DataFrame:
    """Update and return a small summary of the input files of `source`, processing each file only once.

    `summarise` receives the previous snapshot, if any, and the rows of the files added since.
    """
    fs = snapshots.files
    run_number = snapshots.last_number()
    input_files = {re.sub(URI_SCHEME_REGEX, "", path) for path in source.inputFiles()}
    if run_number:
        new_files = input_files.difference(
            fs.read_text(f"{snapshots.folder(run_number)}/_covered").splitlines()
        )
        if not new_files:
            return snapshots.latest()
        source = source.filter(_source_file().isin(list(new_files)))
    summary = summarise(snapshots.latest(), source)

    def write_summary(output_dir: str) -> None:
        summary.write.parquet(output_dir)
        fs.write_text(f"{output_dir}/_covered", "\n".join(input_files))

    return snapshots.spark.read.schema(summary.schema).parquet(
        snapshots.publish(write_summary)
    )


def _source_file() -> Column:
    return regexp_replace("_metadata.file_path", URI_SCHEME_REGEX, "")
