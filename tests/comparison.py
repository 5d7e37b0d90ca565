"""Helpers for comparing Spark results with DuckDB results on the same tables."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from wickline.schemas import INPUT_TABLE_SCHEMAS


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the input tables in `data_dir`."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in INPUT_TABLE_SCHEMAS:
            if (path := Path(data_dir, f"{name}.parquet")).exists():
                conn.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
        return pa.table(conn.sql(query))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal schemas and rows, ignoring row order. Floats use a tolerance; null and NaN are distinct."""
    actual = _sort_for_comparison(actual)
    expected = _sort_for_comparison(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\nis not\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"{field.name} is null in other rows"
        if pa.types.is_floating(field.type):
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-13,
                err_msg=field.name,
            )
        else:
            assert actual_col.equals(expected_col), f"{field.name} differs"


def _sort_for_comparison(table: pa.Table) -> pa.Table:
    def normalize_type(dtype: pa.DataType) -> pa.DataType:
        if pa.types.is_timestamp(dtype):
            return pa.timestamp("us")
        return (
            pa.string()
            if pa.types.is_large_string(dtype) or pa.types.is_string_view(dtype)
            else dtype
        )

    table = table.cast(
        pa.schema((field.name, normalize_type(field.type)) for field in table.schema)
    )
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
