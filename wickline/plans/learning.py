"""Jobs that train models on the stored candles and run inference."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wickline.analytics.correlation import hourly_returns
from wickline.models import anomalies, rebound, regimes, walk_forward
from wickline.models import range_forecast as ranges
from wickline.models.autoregression import fit_autoregression
from wickline.models.market_factor import compute_factor_loadings
from wickline.models.patterns import find_nearest_patterns
from wickline.plans.snapshot import CUTOFF_MS, SNAPSHOT_MS, resolve_job_home
from wickline.schemas import CANDLE_KEY
from wickline.session import checkpointed
from wickline.sources.tables import read_table, read_timeframes
from wickline.storage.editions import Editions, write_snapshot
from wickline.tracker.alerts import OversoldRule

log = logging.getLogger(__name__)


def rebound_classifier(
    spark: SparkSession,
    data_dir: str,
    cutoff_ms: int = CUTOFF_MS,
    home: str | None = None,
) -> DataFrame:
    """Train a rebound classifier on oversold candles whose label is known by the cutoff, and score later ones."""
    home = resolve_job_home(spark, home, "rebound")
    candles = read_table(spark, data_dir, "candles")
    examples = checkpointed(
        rebound.build_rebound_examples(candles, read_timeframes(spark, data_dir))
    )
    test_examples = examples.filter(col("open_time") >= cutoff_ms)
    training_result = rebound.train_rebound_model(
        examples.filter(col("known_ms") <= cutoff_ms)
    )
    if training_result is None:
        log.warning("No rebound model: the training examples do not show both outcomes")
        return test_examples.select(
            *CANDLE_KEY, "rebound", lit(None).cast("double").alias("probability")
        )
    model, base_rate = training_result
    scored = rebound.score_rebounds(
        test_examples, Editions(spark, f"{home}/rebound_model").publish(model.save)
    )
    losses = write_snapshot(
        rebound.mean_log_losses(scored, base_rate), f"{home}/rebound_losses"
    )
    log.info("Log loss on later examples: %s", losses.first().asDict())
    return scored


def range_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff_ms: int = CUTOFF_MS,
    home: str | None = None,
) -> DataFrame:
    """Train a price range model on the candles before the cutoff, and forecast the ranges of the rest."""
    home = resolve_job_home(spark, home, "ranges")
    examples = checkpointed(
        ranges.build_range_examples(read_table(spark, data_dir, "candles"))
    )
    is_before_cutoff = col("open_time") < cutoff_ms
    model = write_snapshot(
        ranges.train_range_model(examples.filter(is_before_cutoff)),
        f"{home}/range_model",
    )
    forecasts = ranges.forecast_ranges(examples.filter(~is_before_cutoff), model)
    errors = write_snapshot(
        ranges.mean_absolute_errors(forecasts), f"{home}/range_errors"
    )
    log.info("Mean absolute error on later candles: %s", errors.first().asDict())
    return forecasts


def regime_clusters(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Cluster the candles into six market regimes, and write the cluster centroids and sizes."""
    assignments = regimes.assign_regimes(
        checkpointed(
            regimes.compute_regime_features(read_table(spark, data_dir, "candles"))
        )
    )
    write_snapshot(
        regimes.regime_centres(assignments),
        f"{resolve_job_home(spark, home, 'regimes')}/regime_centres",
    )
    return assignments


def return_autoregression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an autoregressive model to each series' returns and forecast the next return."""
    return fit_autoregression(read_table(spark, data_dir, "candles"))


def market_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's loading on the dominant common factor of hourly returns."""
    return compute_factor_loadings(
        hourly_returns(read_table(spark, data_dir, "candles"))
    )


def similar_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate nearest neighbour of each series' latest 30 bars among past windows of any symbol."""
    return find_nearest_patterns(read_table(spark, data_dir, "candles"))


def bar_anomaly_scores(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Fit and save a baseline of normal bars, then compute each candle's anomaly score against it."""
    features = checkpointed(
        anomalies.compute_bar_measures(read_table(spark, data_dir, "candles"))
    )
    baseline = write_snapshot(
        anomalies.fit_baseline(features),
        f"{resolve_job_home(spark, home, 'anomalies')}/normal_bars",
    )
    return anomalies.score_bars(features, baseline)


def screened_alerts(
    spark: SparkSession,
    data_dir: str,
    now_ms: int = SNAPSHOT_MS,
    home: str | None = None,
) -> DataFrame:
    """Return the due alerts, flagging for suppression those whose RSI depends on an anomalous bar."""
    due_alerts = OversoldRule(read_timeframes(spark, data_dir)).due(
        read_table(spark, data_dir, "candles"), now_ms
    )
    return anomalies.screen_alerts(
        due_alerts.select(*CANDLE_KEY, "rsi"), bar_anomaly_scores(spark, data_dir, home)
    )


def walk_forward_signal_model(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Return buy, sell and hold signals from models retrained daily, and write the models and their metrics."""
    home = resolve_job_home(spark, home, "signals")
    candles = read_table(spark, data_dir, "candles")
    timeframes = read_timeframes(spark, data_dir)
    examples = checkpointed(walk_forward.build_signal_examples(candles, timeframes))
    models = write_snapshot(
        walk_forward.train_walk_forward(examples, timeframes), f"{home}/signal_models"
    )
    scored = walk_forward.score_walk_forward(examples, models)
    write_snapshot(walk_forward.summarize_periods(scored), f"{home}/signal_results")
    return scored
