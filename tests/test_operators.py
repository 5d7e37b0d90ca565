"""Test the generic operators, including how they distribute skewed groups across tasks."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, spark_partition_id

from tests.builders import make_df, make_candles, values
from wickline.operators import components, eigen, pieces
from wickline.operators.components import connected_components
from wickline.operators.eigen import leading_eigenpair
from wickline.operators.frames import normalize_columns
from wickline.operators.joins import skew_join
from wickline.operators.pieces import CANDLE_SEQUENCE
from wickline.operators.ranking import with_row_number, top_n_per_group
from wickline.operators.running import latest, product, total, with_preceding_aggregates
from wickline.plans import store, technical
from wickline.schemas import CANDLES_SCHEMA, DOUBLE, LONG, schema


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    ("step_ms", "broadcast_rows"), [(60_000, 10**6), (60_000, 0), (3, 10**6)]
)
def test_long_series_splits_into_even_chunks_regardless_of_density(
    spark, monkeypatch, step_ms, broadcast_rows
):
    monkeypatch.setattr(pieces, "MAX_BROADCAST_ROWS", broadcast_rows)
    candles = spark.range(300_000).selectExpr(
        "'AAA' AS symbol", "'1m' AS timeframe", f"id * {step_ms} AS open_time"
    )
    chunked_df = pieces.split_into_pieces(
        candles, CANDLE_SEQUENCE, [pieces.Lookback(19)]
    ).rows
    chunk_sizes = (
        chunked_df.groupBy(pieces.PIECE)
        .agg(count("*"), count_if(~col(pieces.IS_COPY)))
        .collect()
    )
    assert max(size[1] for size in chunk_sizes) < 1.2 * pieces.DEFAULT_CHUNK_ROWS
    assert sum(size[2] for size in chunk_sizes) == 300_000


@pytest.mark.parametrize(("symbols", "listed"), [(100, 2_000), (2, 2_000), (2, 1)])
def test_partition_count_scales_with_row_count(spark, monkeypatch, symbols, listed):
    monkeypatch.setattr(pieces, "TASK_ROWS", 1_000)
    monkeypatch.setattr(pieces, "MAX_LISTED_SEQUENCES", listed)
    columns = [
        f"string(id % {symbols}) AS symbol",
        "'1m' AS timeframe",
        "id * 60000 AS open_time",
    ]
    split = pieces.split_into_pieces(
        spark.range(50_001).selectExpr(*columns), CANDLE_SEQUENCE, []
    )
    assert split.any_cut == (symbols == 2)
    assert ", 51), REPARTITION_BY_NUM" in get_executed_plan(split.rows)


def test_indicator_prunes_columns_and_shuffles_once(spark, data_dir):
    plan = get_executed_plan(technical.rsi(spark, data_dir))
    assert plan.count("Exchange") == 1
    assert (
        "struct<symbol:string,timeframe:string,open_time:bigint,close:double>" in plan
    )
    assert "Python" not in plan


def test_latest_n_bars_applies_limit_before_shuffle(spark, data_dir):
    assert "row_number(), 30, Partial" in get_executed_plan(
        store.latest_n_bars(spark, data_dir)
    )


def test_top_n_with_large_limit_ranks_in_two_stages(spark):
    top_df = top_n_per_group(
        spark.range(50_000).selectExpr("id", "id % 2 AS key"),
        ["key"],
        ["id"],
        1_500,
        "place",
    )
    assert get_executed_plan(top_df).count("Window [") == 2
    assert top_df.filter("place = id DIV 2 + 1").count() == top_df.count() == 3_000


def test_running_aggregates_carry_across_all_null_buckets(spark):
    closes = [None, 2.0, *[None] * 20, 3.0, 4.0]
    candles = make_df(spark, CANDLES_SCHEMA, make_candles(closes, timeframe="1w"))
    aggregated_df = with_preceding_aggregates(
        candles,
        CANDLE_SEQUENCE,
        last=latest("close"),
        sum=total("close"),
        product=product("close"),
    )
    assert values(aggregated_df, "last") == [None, None, *[2] * 21, 3]
    assert values(aggregated_df, "sum") == [0, 0, *[2] * 21, 5]
    assert values(aggregated_df, "product") == [1, 1, *[2] * 21, 6]


def test_rows_are_numbered_across_partitions(spark):
    df = spark.range(600_000).selectExpr(
        "id", "IF(id < 500000, NULL, 'b') AS key", "xxhash64(id) AS padding"
    )
    numbered_df = with_row_number(df, [], [desc("id")], "number")
    assert numbered_df.select(spark_partition_id()).distinct().count() > 1
    assert numbered_df.filter("number = 600000 - id").count() == 600_000
    assert (
        with_row_number(df, ["key"], ["id"], "number")
        .filter("number = id % 500000 + 1")
        .count()
        == 600_000
    )


@pytest.mark.usefixtures("everything_is_hot")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_plain_join(spark, how):
    skewed_df = spark.range(300).selectExpr(
        "id", "CASE WHEN id < 200 THEN 0 WHEN id < 260 THEN id % 9 END AS key"
    )
    lookup_df = spark.range(5).selectExpr("id AS key", "id * 10 AS value")
    salted_df = skew_join(skewed_df, lookup_df, ["key"], ["id"], how)
    assert "_salt" in get_executed_plan(salted_df)
    assert (
        salted_df.orderBy("id").collect()
        == skewed_df.join(lookup_df, "key", how).orderBy("id").collect()
    )


@pytest.mark.parametrize("last_edges", [0, components.LAST_EDGES])
def test_each_long_chain_forms_one_connected_component(spark, monkeypatch, last_edges):
    monkeypatch.setattr(components, "LAST_EDGES", last_edges)
    edges = (
        spark.range(60)
        .filter("id != 19")
        .selectExpr("id AS node", "id + 1 AS neighbour")
    )
    component_stats = (
        connected_components(edges)
        .groupBy("component")
        .agg(F.min("node"), F.max("node"), count("*"))
    )
    assert sorted(row[1:] for row in component_stats.collect()) == [
        (0, 19, 20),
        (20, 60, 41),
    ]


@pytest.mark.parametrize(
    ("shape", "gram_side"), [((30, 8), 500), ((450, 600), 500), ((30, 8), 0)]
)
def test_leading_eigenpair_matches_svd_on_random_matrix(
    spark, monkeypatch, shape, gram_side
):
    monkeypatch.setattr(eigen, "GRAM_SIDE", gram_side)
    rng = np.random.default_rng(6)
    matrix = rng.normal(size=shape) * (rng.random(shape) < 0.4)
    entries = (
        {"row": row, "column": column, "value": matrix[row, column]}
        for row, column in np.argwhere(matrix)
    )
    entries_df = make_df(spark, schema(row=LONG, column=LONG, value=DOUBLE), entries)
    eigenvalue, eigenvector_df = leading_eigenpair(entries_df, "row", "column")
    _, singular_values, right_vectors = np.linalg.svd(matrix)
    eigenvector = np.array(values(eigenvector_df, "weight", order="column"))
    assert eigenvalue == pytest.approx(singular_values[0] ** 2)
    np.testing.assert_allclose(
        eigenvector * np.sign(eigenvector @ right_vectors[0]),
        right_vectors[0],
        atol=1e-7,
    )


def test_normalize_columns_flattens_ticker_structs_and_rejects_collisions(spark):
    nested_df = spark.sql(
        "SELECT 1 AS Date, named_struct('BRK.B', 2) AS Close, 3 AS `Adj. Close`"
    )
    assert normalize_columns(nested_df, {"Date": "timestamp"}).first().asDict() == {
        "timestamp": 1,
        "close": 2,
        "adj. close": 3,
    }
    with pytest.raises(ValueError, match="collide"):
        normalize_columns(nested_df, {"Date": "close"})
