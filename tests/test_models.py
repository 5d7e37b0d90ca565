"""Test each model against a brute-force reference implementation or by its out-of-sample accuracy."""

import numpy as np
import pandas as pd
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from tests.builders import MONDAY_MS, make_df, make_candles
from wickline.functions.timeframes import Timeframes
from wickline.models import anomalies, range_forecast, walk_forward
from wickline.models.patterns import find_nearest_patterns
from wickline.models.regimes import FEATURES
from wickline.plans import learning
from wickline.plans.snapshot import CUTOFF_MS
from wickline.schemas import CANDLE_KEY, CANDLES_SCHEMA, SERIES_KEY
from wickline.session import checkpointed
from wickline.settings import DAY_MS, HOUR_MS, MINUTE_MS, TIMEFRAME_MINUTES
from wickline.sources.tables import read_table


def sort_by_candle_key(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf.sort_values([name for name in CANDLE_KEY if name in pdf]).reset_index(
        drop=True
    )


def stored(snapshot_dir: str, condition: str = "close > 0") -> pd.DataFrame:
    return sort_by_candle_key(
        pd.read_parquet(f"{snapshot_dir}/candles.parquet").query(condition)
    )


def make_autocorrelated_prices(rng, length: int, persistence: float = 0.0) -> dict:
    """Generate synthetic prices with AR(1) returns, using `persistence` as the lag coefficient."""
    returns = pd.Series(rng.normal(0, 0.01, length)).ewm(alpha=1 - persistence).mean()
    closes = 100 * np.exp(returns.cumsum().to_numpy())
    wick_factors = 1 + rng.uniform(0, 0.01, length)
    return {
        "closes": closes,
        "open": closes,
        "high": closes * wick_factors,
        "low": closes / wick_factors,
        "volume": wick_factors,
    }


def test_autoregression_matches_ridge_least_squares(spark, any_snapshot):
    expected = []
    for _, group in stored(any_snapshot).groupby(list(SERIES_KEY)):
        if len(group) >= 34:
            lags = sliding_window_view(
                np.log(group["close"] / group["close"].shift())[1:], 4
            )[:, ::-1]
            phi = np.linalg.solve(
                lags[:, 1:].T @ lags[:, 1:] + 1e-6 * np.eye(3),
                lags[:, 1:].T @ lags[:, 0],
            )
            expected.append([len(lags), *phi, phi @ lags[-1, :3]])
    actual = sort_by_candle_key(
        learning.return_autoregression(spark, any_snapshot).toPandas()
    )
    np.testing.assert_allclose(actual.iloc[:, 2:], expected, rtol=1e-8, atol=1e-12)


def test_market_factor_matches_dense_eigenvector(spark, any_snapshot):
    closes = stored(any_snapshot, "close > 0 and timeframe == '1h'").pivot(
        index="open_time", columns="symbol"
    )["close"]
    returns = np.log(closes / closes.rename(lambda time: time + HOUR_MS))
    returns = returns.loc[:, (returns.count() >= 24) & (returns.nunique() > 1)]
    matrix = ((returns - returns.mean()) / returns.std(ddof=0)).fillna(0).to_numpy()
    eigenvalues, eigenvectors = np.linalg.eigh(matrix.T @ matrix)
    actual = sort_by_candle_key(learning.market_factor(spark, any_snapshot).toPandas())
    assert (
        dict(zip(actual["symbol"], actual["observations"])) == returns.count().to_dict()
    )
    np.testing.assert_allclose(
        actual["loading"],
        eigenvectors[:, -1] * np.sign(eigenvectors[:, -1].sum()),
        atol=1e-8,
    )
    np.testing.assert_allclose(
        actual["explained_share"], eigenvalues[-1] / eigenvalues.sum()
    )


def test_rebound_probabilities_match_reference_logistic_regression(
    spark, any_snapshot, tmp_path
):
    candles = stored(
        any_snapshot, f"close > 0 and timeframe in {list(TIMEFRAME_MINUTES)}"
    )
    by_series = candles.groupby(list(SERIES_KEY))
    returns = [
        (100 * np.log(candles["close"] / by_series["close"].shift(lag))).clip(-10, 10)
        for lag in (1, 5, 14)
    ]
    features = np.column_stack([np.ones(len(candles)), candles["rsi"] / 10, *returns])
    future_close = by_series["close"].shift(-5)
    is_example = (candles["rsi"] < 30) & returns[-1].notna()
    label_known_ms = (
        by_series["open_time"].shift(-5)
        + candles["timeframe"].map(TIMEFRAME_MINUTES) * MINUTE_MS
    )
    train_mask = is_example & (label_known_ms <= CUTOFF_MS)
    test_mask = is_example & (candles["open_time"] >= CUTOFF_MS)
    x = features[train_mask]
    y = (future_close > candles["close"])[train_mask].to_numpy()
    weights = np.zeros(5)
    penalty = np.diag([0, 0.001, 0.001, 0.001, 0.001])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= np.linalg.solve(
            x.T * p * (1 - p) @ x / len(x) + penalty,
            x.T @ (p - y) / len(x) + penalty @ weights,
        )

    actual = sort_by_candle_key(
        learning.rebound_classifier(spark, any_snapshot, home=str(tmp_path)).toPandas()
    )
    assert actual["open_time"].tolist() == candles["open_time"][test_mask].tolist()
    assert (
        actual["rebound"].tolist()
        == np.where(future_close.isna(), None, future_close > candles["close"])[
            test_mask
        ].tolist()
    )
    np.testing.assert_allclose(
        actual["probability"],
        1 / (1 + np.exp(-features[test_mask] @ weights)),
        atol=1e-7,
    )
    labelled = actual.dropna(subset="rebound")
    log_losses = [
        -np.log(np.where(labelled["rebound"], p, 1 - p)).mean()
        for p in (labelled["probability"], y.mean())
    ]
    np.testing.assert_allclose(
        pd.read_parquet(tmp_path / "rebound_losses")[["model", "base_rate"]],
        [log_losses],
    )


def test_range_forecast_beats_previous_range_baseline(spark, any_snapshot, tmp_path):
    candles = stored(any_snapshot, "low > 0 and high >= low").eval(
        "range = log(high / low)"
    )
    ranges_by_series = candles.groupby(list(SERIES_KEY))["range"]
    test_mask = (ranges_by_series.cumcount() >= 20) & (
        candles["open_time"] >= CUTOFF_MS
    )
    forecasts = sort_by_candle_key(
        learning.range_forecast(spark, any_snapshot, home=str(tmp_path)).toPandas()
    )
    np.testing.assert_allclose(forecasts["actual_range"], candles["range"][test_mask])
    np.testing.assert_allclose(
        forecasts["previous_range"], ranges_by_series.shift()[test_mask]
    )
    mae = (
        forecasts[["predicted_range", "previous_range"]]
        .sub(forecasts["actual_range"], axis=0)
        .abs()
        .mean()
    )
    assert (forecasts["predicted_range"] >= 0).all()
    assert mae["predicted_range"] < 0.9 * mae["previous_range"]
    np.testing.assert_allclose(
        pd.read_parquet(tmp_path / "range_errors")[["model", "previous"]], [mae]
    )


def test_range_model_fits_with_very_few_examples(spark):
    rows = make_candles([1.0] * 26, low=[1.0] * 26, high=[1.01, 1.04] * 13)
    examples = range_forecast.build_range_examples(make_df(spark, CANDLES_SCHEMA, rows))
    for train_df in (examples, checkpointed(examples.limit(1))):
        forecasts = range_forecast.forecast_ranges(
            train_df, range_forecast.train_range_model(train_df)
        ).toPandas()
        np.testing.assert_allclose(
            forecasts["predicted_range"], forecasts["actual_range"], rtol=0.01
        )


def squared_distances(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    centroids = pd.DataFrame(points).groupby(labels).mean().to_numpy()
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def test_regime_clustering_cost_is_close_to_best_kmeans_restart(
    spark, any_snapshot, tmp_path
):
    expected = [
        (
            rsi / 100,
            (window[-1] - window.min()) / np.ptp(window),
            abs(window[-1] - window[0]) / abs(np.diff(window)).sum(),
        )
        for _, group in stored(any_snapshot).groupby(list(SERIES_KEY))
        if len(group) >= 20
        for window, rsi in zip(
            sliding_window_view(group["close"], 20), group["rsi"][19:]
        )
        if np.ptp(window) > 0 and not np.isnan(rsi)
    ]
    actual = sort_by_candle_key(
        learning.regime_clusters(spark, any_snapshot, home=str(tmp_path)).toPandas()
    )
    points = actual[list(FEATURES)].to_numpy()
    regimes = actual["regime"].to_numpy()
    np.testing.assert_allclose(points, expected)

    costs, rng = [], np.random.default_rng(8)
    for _ in range(10):
        labels = rng.integers(0, 6, len(points))
        for _ in range(30):
            labels = squared_distances(points, labels).argmin(axis=1)
        costs.append(squared_distances(points, labels).min(axis=1).sum())
    distances = squared_distances(points, regimes)
    assert (distances.argmin(axis=1) == regimes).mean() >= 0.98
    assert distances[np.arange(len(points)), regimes].sum() <= 1.15 * min(costs)
    assert sorted(pd.read_parquet(tmp_path / "regime_centres")["candles"]) == sorted(
        np.bincount(regimes)
    )


def assert_high_match_recall(matches: pd.DataFrame, candles: pd.DataFrame) -> None:
    matches = matches.set_index(list(SERIES_KEY))
    within_tolerance = []
    for timeframe, group in candles.groupby("timeframe"):
        closes, times, symbols = (
            sliding_window_view(group[name], 30)
            for name in ("close", "open_time", "symbol")
        )
        is_valid = (symbols[:, 0] == symbols[:, -1]) & (np.ptp(closes, axis=1) > 0)
        is_last = (group["symbol"] != group["symbol"].shift(-1))[29:].to_numpy()[
            is_valid
        ]
        closes = closes[is_valid]
        times = times[is_valid]
        symbols = symbols[is_valid, 0]
        z_scores = (closes - closes.mean(axis=1, keepdims=True)) / closes.std(
            axis=1, keepdims=True
        )
        for query_idx in np.flatnonzero(is_last):
            if (is_candidate := times[:, -1] < times[query_idx, 0]).any():
                match = matches.loc[symbols[query_idx], timeframe]
                distances = np.linalg.norm(z_scores - z_scores[query_idx], axis=1)
                is_match = (
                    is_candidate
                    & (symbols == match["match_symbol"])
                    & (times[:, -1] == match["match_end_time"])
                )
                assert match["end_time"] == times[query_idx, -1]
                assert distances[is_match].tolist() == pytest.approx(
                    [match["distance"]], abs=1e-8
                )
                within_tolerance.append(
                    match["distance"] <= 1.25 * distances[is_candidate].min() + 1e-6
                )
    assert len(within_tolerance) == len(matches)
    assert np.mean(within_tolerance) >= 0.9


def test_pattern_search_has_high_recall(spark, any_snapshot):
    assert_high_match_recall(
        learning.similar_patterns(spark, any_snapshot).toPandas(), stored(any_snapshot)
    )


def test_pattern_search_has_high_recall_when_probing_few_cells(spark):
    rng = np.random.default_rng(9)
    rows = [
        row
        for i in range(200)
        for row in make_candles(
            make_autocorrelated_prices(rng, 150)["closes"],
            f"S{i}",
            "1h",
            MONDAY_MS - i**2 // 20 * HOUR_MS,
        )
    ]
    matches_df = find_nearest_patterns(
        make_df(spark, CANDLES_SCHEMA, rows), cell_shapes=32, shard_rows=30
    )
    assert_high_match_recall(
        matches_df.toPandas(), sort_by_candle_key(pd.DataFrame(rows))
    )


def test_only_injected_bad_prints_are_flagged_as_anomalies(spark):
    rng = np.random.default_rng(10)
    rows = make_candles(**make_autocorrelated_prices(rng, 1_500)) + make_candles(
        [5.0] * 30, "FLAT", **dict.fromkeys(CANDLES_SCHEMA.names[3:8], [5.0] * 30)
    )
    # Inject synthetic bad prints. The first scales all prices by 10, so it still passes every validation rule.
    rows[100] |= {
        name: rows[100][name] * 10 for name in ("open", "high", "low", "close")
    }
    rows[200] |= {"high": rows[200]["high"] * 3}
    rows[300] |= {"volume": 1e4}
    rows[400] |= {"close": 0.0}
    rows[500] |= {"close": None}
    rows[600] |= {"volume": -1.0}
    measures_df = anomalies.compute_bar_measures(make_df(spark, CANDLES_SCHEMA, rows))
    scored = sort_by_candle_key(
        anomalies.score_bars(
            measures_df, anomalies.fit_baseline(measures_df)
        ).toPandas()
    )
    assert len(scored) == len(rows) and (scored["score"] >= 0).all()
    assert scored["cause"][scored["is_anomaly"]].to_dict() == {
        100: "jump",
        200: "range",
        300: "volume",
        400: "non_positive_price",
        500: "missing_value",
        600: "negative_volume",
    }
    assert scored.index[scored["bad_close"]].tolist() == [100, 400, 500]


def test_every_candle_gets_an_anomaly_score(spark, any_snapshot):
    scored = learning.bar_anomaly_scores(spark, any_snapshot).toPandas()
    assert len(scored) == len(pd.read_parquet(f"{any_snapshot}/candles.parquet"))
    assert np.isfinite(scored["score"]).all()
    assert scored["cause"].isin(anomalies.MEASURES).mean() < 0.02


def test_alerts_are_held_when_rsi_lookback_contains_bad_close(spark, any_snapshot):
    scored = sort_by_candle_key(
        learning.bar_anomaly_scores(spark, any_snapshot).toPandas()
    )
    has_bad_close = scored.groupby(list(SERIES_KEY))["bad_close"].agg(
        lambda flags: flags.iloc[-29:-1].any()
    )
    is_held = (
        learning.screened_alerts(spark, any_snapshot)
        .toPandas()
        .set_index(list(SERIES_KEY))["held"]
    )
    assert is_held.any()
    assert is_held.to_dict() == has_bad_close[is_held.index].to_dict()


def test_walk_forward_signals_detect_synthetic_trends_without_lookahead_bias(spark):
    def compute_signals(rows):
        examples = checkpointed(
            walk_forward.build_signal_examples(
                make_df(spark, CANDLES_SCHEMA, rows), Timeframes()
            )
        )
        models = checkpointed(walk_forward.train_walk_forward(examples, Timeframes()))
        return sort_by_candle_key(
            walk_forward.score_walk_forward(examples, models).toPandas()
        )

    rng = np.random.default_rng(11)
    cutoff_ms = MONDAY_MS + 24 * DAY_MS
    rows = [
        row
        for symbol in "ABCD"
        for timeframe, length in (("1h", 1_000), ("4h", 250))
        for row in make_candles(
            symbol=symbol,
            timeframe=timeframe,
            **make_autocorrelated_prices(rng, length, persistence=0.9),
        )
    ]
    rows[50] |= {"close": None}
    all_signals = compute_signals(rows)
    trade_signals = all_signals[
        (all_signals["signal"] != "hold") & all_signals["forward_return"].notna()
    ]
    assert (
        (trade_signals["signal"] == "buy") == (trade_signals["forward_return"] > 0)
    ).mean() > 0.7

    closed_by_cutoff = [
        row
        for row in rows
        if row["open_time"] + TIMEFRAME_MINUTES[row["timeframe"]] * MINUTE_MS
        <= cutoff_ms
    ]
    joined = compute_signals(closed_by_cutoff).merge(
        all_signals, on=list(CANDLE_KEY), how="left"
    )
    assert len(joined) > 1_000
    np.testing.assert_allclose(joined["score_x"], joined["score_y"], atol=1e-9)


def test_walk_forward_models_match_point_in_time_ridge_fit(spark, untidy_dir):
    examples = checkpointed(
        walk_forward.build_signal_examples(
            read_table(spark, untidy_dir, "candles"), Timeframes()
        )
    )
    labelled = examples.toPandas().dropna(subset="forward_return")
    models = walk_forward.train_walk_forward(examples, Timeframes()).collect()
    assert models
    for model in models:
        train_pdf = labelled[labelled["known_ms"] <= model.trained_ms]
        x = train_pdf[list(walk_forward.FEATURES)].to_numpy()
        y = np.sign(train_pdf["forward_return"])
        weighted_xt = x.T * np.where(
            train_pdf["timeframe"] == model.timeframe, 1, walk_forward.BORROWED_WEIGHT
        )
        expected = np.linalg.solve(
            weighted_xt @ x + walk_forward.RIDGE_PENALTY * np.eye(x.shape[1]),
            weighted_xt @ y,
        )
        np.testing.assert_allclose(model.weights, expected, atol=1e-10)


def test_walk_forward_job_persists_models_and_results(spark, data_dir, tmp_path):
    scored = learning.walk_forward_signal_model(
        spark, data_dir, home=str(tmp_path)
    ).toPandas()
    trade_signals = scored[
        (scored["signal"] != "hold") & scored["forward_return"].notna()
    ]
    assert (scored["trained_ms"] <= scored["open_time"]).all()
    assert (
        len(scored)
        == walk_forward.build_signal_examples(
            read_table(spark, data_dir, "candles"), Timeframes()
        ).count()
    )
    scored_with_models = scored.merge(
        pd.read_parquet(tmp_path / "signal_models"), how="left"
    )
    assert (
        scored_with_models["score"].isna() == scored_with_models["weights"].isna()
    ).all()
    assert (
        pd.read_parquet(tmp_path / "signal_results")["signals"].sum()
        == len(trade_signals)
        > 0
    )
