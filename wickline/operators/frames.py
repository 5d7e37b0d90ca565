"""DataFrame utilities for column normalization, schema enforcement, unions and bounded collects."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array, col, inline, struct
from pyspark.sql.types import DoubleType, StructField, StructType


def normalize_columns(
    df: DataFrame, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Flatten struct columns, apply `renames` and lowercase all column names.

    A multi-field struct expands to one column per field. A single-field struct keeps the parent column's name,
    because that is how vendors nest a value under its ticker, as in `Close.ACME`.
    """
    flattened = []
    for field in df.schema:
        column = col(f"`{field.name}`")
        if not isinstance(field.dataType, StructType):
            flattened.append((field.name, column))
        elif len(field.dataType) == 1:
            flattened.append((field.name, column[field.dataType.names[0]]))
        else:
            flattened.extend((name, column[name]) for name in field.dataType.names)
    names = [(renames or {}).get(name, name).lower() for name, _ in flattened]
    if len(set(names)) < len(names):
        raise ValueError(f"Column names collide once flattened: {names}")
    return df.select(
        *(column.alias(name) for name, (_, column) in zip(names, flattened))
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match `schema`. NaNs and missing columns become null; extra columns are dropped."""
    input_columns = set(df.columns)

    def build_cast_expr(field: StructField) -> str:
        source = f"`{field.name}`" if field.name in input_columns else "NULL"
        cast_expr = f"CAST({source} AS {field.dataType.simpleString()})"
        return (
            f"nanvl({cast_expr}, NULL)"
            if isinstance(field.dataType, DoubleType)
            else cast_expr
        )

    return df.selectExpr(
        *(f"{build_cast_expr(field)} AS `{field.name}`" for field in schema)
    )


def empty(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return conform_to_schema(spark.range(1).select().limit(0), schema)


def stack(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a generator, so predicate pushdown cannot copy their expressions into filters."""
    return df.select(
        "*",
        inline(
            array(struct(*(column.alias(name) for name, column in columns.items())))
        ),
    )


def collect_at_most(df: DataFrame, limit: int) -> list[Row] | None:
    """Collect all rows, or return None if there are more than `limit`. Fetches at most `limit + 1` rows."""
    rows = df.take(limit + 1)
    return rows if len(rows) <= limit else None
