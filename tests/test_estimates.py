"""Tests that sketches stay within their error bounds and blocked correlation matches an all-pairs comparison."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.comparison import run_sql
from wickline.analytics import correlation
from wickline.analytics.correlation import (
    top_correlated_peers,
    correlation_groups,
    hourly_returns,
)
from wickline.plans import feeds


def assert_within_rank_error(
    estimates,
    exact_values,
    key_col: str,
    count_col: str,
    quantiles: list[int],
    rank_error: float,
) -> None:
    groups = {
        name: group["value"].to_numpy()
        for name, group in exact_values.to_pandas().groupby(key_col)
    }
    assert {row[key_col]: row[count_col] for row in estimates} == {
        name: len(group) for name, group in groups.items()
    }
    for row in estimates:
        group = groups[row[key_col]]
        for percentile in quantiles:
            assert (group < row[f"q{percentile}"] - 1e-12).sum() <= (
                percentile / 100 + rank_error
            ) * len(group) + 1
            assert (group <= row[f"q{percentile}"] + 1e-12).sum() >= (
                percentile / 100 - rank_error
            ) * len(group) - 1


def test_price_quartiles_are_within_rank_error(spark, any_snapshot):
    prices = run_sql(
        any_snapshot,
        "SELECT pair, price AS value FROM ticks WHERE price > 0 AND NOT isnan(price)",
    )
    estimates = feeds.approx_price_quantiles(spark, any_snapshot).collect()
    assert_within_rank_error(estimates, prices, "pair", "prices", [25, 50, 75], 0.01)


def test_approx_feed_coverage_is_close_to_exact_count(spark, any_snapshot):
    exact_counts = run_sql(
        any_snapshot,
        """
        SELECT timeframe, coalesce(day, 'all') AS fetch_day, count(*) AS bars, count(DISTINCT (pair, time)) AS different
        FROM (SELECT *, strftime(epoch_ms(fetched_ms), '%Y-%m-%d') AS day, unnest(bars)[1] AS time FROM exchange_polls)
        WHERE NOT isnan(time) GROUP BY timeframe, ROLLUP (day)
        """,
    )
    joined_pdf = (
        feeds.approx_feed_coverage(spark, any_snapshot)
        .toPandas()
        .merge(exact_counts.to_pandas(), how="outer")
    )
    assert (joined_pdf["delivered_bars"] == joined_pdf["bars"]).all()
    assert (
        abs(joined_pdf["distinct_bars"] - joined_pdf["different"])
        <= np.maximum(0.05 * joined_pdf["different"], 2)
    ).all()


def test_peer_search_has_high_recall_with_few_candidates_at_scale(spark, caplog):
    rng = np.random.default_rng(14)
    num_symbols = 4_000
    num_hours = 96
    sector_returns = rng.normal(size=(500, num_hours))[
        rng.integers(0, 500, num_symbols)
    ]
    returns_matrix = sector_returns + rng.normal(
        size=(num_symbols, num_hours)
    ) * rng.uniform(0.3, 0.8, (num_symbols, 1))
    # A quarter of the symbols were listed late, so the overlapping time range varies by pair.
    returns_matrix[::4, : num_hours // 2] = np.nan
    symbols = np.array([f"S{i}" for i in range(num_symbols)])
    returns = (
        pd.DataFrame(returns_matrix, symbols)
        .rename_axis(index="symbol", columns="open_time")
        .stack()
        .rename("returns")
    )
    with caplog.at_level("INFO", "wickline"):
        peers_pdf = top_correlated_peers(
            spark.createDataFrame(pa.table(returns.reset_index()))
        ).toPandas()
    assert caplog.records[-1].args[1] < 30

    full_corr = np.corrcoef(returns_matrix)
    second_half_corr = np.corrcoef(returns_matrix[:, num_hours // 2 :])
    exact_corr = np.where(np.isnan(full_corr), second_half_corr, full_corr) - np.eye(
        num_symbols
    )
    top_indices = np.argsort(-exact_corr, axis=1)[:, :5]
    expected_pairs = {
        (symbols[i], symbols[j])
        for i in range(num_symbols)
        for j in top_indices[i]
        if exact_corr[i, j] >= 0.7
    }
    assert (
        len(expected_pairs & set(zip(peers_pdf["symbol"], peers_pdf["peer"])))
        >= 0.9 * len(expected_pairs)
        > 1_000
    )
    pair_indices = tuple(
        peers_pdf[column].str[1:].astype(int) for column in ("symbol", "peer")
    )
    np.testing.assert_allclose(
        peers_pdf["correlation"], exact_corr[pair_indices], atol=1e-9
    )


def test_symbols_with_disjoint_time_ranges_are_not_compared(spark, monkeypatch):
    tile_assignment_dfs = []
    original_over_tiles = correlation._over_tiles
    monkeypatch.setattr(
        correlation,
        "_over_tiles",
        lambda *args: tile_assignment_dfs.append(args[1]) or original_over_tiles(*args),
    )
    returns_exprs = [
        "concat('S', id DIV 30) AS symbol",
        "id DIV 120 * 100 + id % 30 AS open_time",
        "sin(id % 30) AS returns",
    ]
    groups = correlation_groups(
        spark.range(600).selectExpr(*returns_exprs), block_symbols=2
    ).collect()
    assert len(groups) == 20 and {(row.group_size, row.links) for row in groups} == {
        (4, 3)
    }
    assert tile_assignment_dfs[0].select("tile").distinct().count() == 5 * 3
