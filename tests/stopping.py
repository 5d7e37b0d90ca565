"""Fault injection helper that simulates a job crashing on a specific write."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter


@contextmanager
def stopped_at_write(folder_name: str) -> Iterator[None]:
    """Fail the first Parquet write to a directory named `folder_name`, and assert that the block reaches that write."""
    original_write = DataFrameWriter.parquet

    def write_or_fail(writer: DataFrameWriter, path: str) -> None:
        if path.endswith(f"/{folder_name}"):
            raise RuntimeError("stopped by the test")
        original_write(writer, path)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(DataFrameWriter, "parquet", write_or_fail)
        yield
