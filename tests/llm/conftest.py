"""Fixtures that expose the sample corpus as rows and as DuckDB views."""

from collections.abc import Callable

import duckdb
import pyarrow as pa
import pytest


@pytest.fixture(scope="session")
def sample_sql(data_dir) -> Callable[[str], pa.Table]:
    conn = duckdb.connect()
    for name in ("documents", "labels", "pages"):
        conn.execute(f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'")
    return lambda query: pa.table(conn.sql(query))


@pytest.fixture(scope="session")
def sample_rows(sample_sql) -> list[tuple[int, str]]:
    return list(
        zip(
            *sample_sql("SELECT doc_id, text FROM documents ORDER BY doc_id")
            .to_pydict()
            .values()
        )
    )
