"""Tests for resampling synthetic ticks into bars, including shuffle volume and partitioning."""

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.builders import MONDAY_MS, NAN, make_df
from tests.shuffles import collect_shuffle_metrics
from wickline.functions.timeframes import Timeframes
from wickline.operators import resample
from wickline.operators.resample import bars_from_ticks
from wickline.schemas import TICKS_SCHEMA
from wickline.session import session_setting
from wickline.settings import TIMEFRAME_MINUTES


def make_regular_ticks(spark, count: int, step_ms: int, first_seq: int = 0):
    return spark.range(count).selectExpr(
        f"{first_seq} + id AS seq",
        "'AAA/BBB' AS pair",
        f"{MONDAY_MS} + id * {step_ms} AS trade_ms",
        "CAST(1 + id * 37 % 101 AS double) AS price",
        "CAST(id % 7 AS double) AS size",
    )


@pytest.fixture
def stored_plans(monkeypatch) -> list:
    plans, original_written = [], resample.written
    monkeypatch.setattr(
        resample, "written", lambda df: plans.append(df) or original_written(df)
    )
    return plans


def test_rollup_to_longer_timeframes_shuffles_only_hourly_bars(spark):
    bars = bars_from_ticks(make_regular_ticks(spark, 48 * 60, 60_000), Timeframes())
    assert sum(shuffle.rows for shuffle in collect_shuffle_metrics(bars)) <= 3 * 48


def test_ticks_are_shuffled_once_and_partition_count_scales_with_input(
    spark, monkeypatch, stored_plans
):
    monkeypatch.setattr(resample, "TASK_TICKS", 100)
    bars_from_ticks(make_regular_ticks(spark, 1_200, 60_000), Timeframes())
    (bars,) = stored_plans
    assert [shuffle.rows for shuffle in collect_shuffle_metrics(bars)] == [1_200]
    assert bars.rdd.getNumPartitions() == 12


def test_skewed_hour_is_split_across_partitions(spark, everything_is_hot, stored_plans):
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        bars_from_ticks(make_regular_ticks(spark, 3_600, 1_000), Timeframes())
        (bars,) = stored_plans
        assert bars.select(spark_partition_id()).distinct().count() > 1


def test_handles_duplicate_ticks_nulls_and_invalid_prices(spark):
    rows = [
        (1, None, MONDAY_MS, 2.0, NAN),
        (2, None, MONDAY_MS, 3.0, None),
        (3, "A/B", None, 4.0, 1.0),
    ] * 2
    rows += [
        (2, None, MONDAY_MS + 1, 1.0, 5.0),
        *((9, "A/B", MONDAY_MS, price, 1.0) for price in (None, NAN, 0.0)),
    ]
    ticks = make_df(
        spark, TICKS_SCHEMA, (dict(zip(TICKS_SCHEMA.names, row)) for row in rows)
    )
    bars = bars_from_ticks(ticks, Timeframes()).collect()
    assert len(bars) == 2 * len(TIMEFRAME_MINUTES)
    for timeframe in TIMEFRAME_MINUTES:
        assert (None, timeframe, MONDAY_MS, 2.0, 3.0, 1.0, 1.0, 5.0, 3) in bars
        assert ("A/B", timeframe, None, None, 4.0, 4.0, None, 1.0, 1) in bars


def test_empty_ticks_or_timeframes_produce_no_bars(spark):
    assert (
        bars_from_ticks(make_df(spark, TICKS_SCHEMA, []), Timeframes()).collect() == []
    )
    assert (
        bars_from_ticks(make_regular_ticks(spark, 3, 1), Timeframes({})).collect() == []
    )
