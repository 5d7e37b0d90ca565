"""Research jobs that analyse signals, alerts and the market."""

from pyspark.sql import DataFrame, SparkSession

from wickline.analytics import (
    correlation,
    market,
    past_alerts,
    portfolio,
    rsi_studies,
    signals,
)
from wickline.analytics.cross_rates import asset_values, get_latest_rates
from wickline.plans.snapshot import SNAPSHOT_MS
from wickline.sources.tables import read_table, read_timeframes

MAIN_QUOTE = "DOLX"


def market_screener(
    spark: SparkSession, data_dir: str, now_ms: int = SNAPSHOT_MS
) -> DataFrame:
    """Rank watched symbols by how oversold their latest closed candle is and by price relative to their history."""
    watchlist = read_table(spark, data_dir, "watchlist")
    candles = read_table(spark, data_dir, "candles")
    return signals.screener(
        watchlist, candles, read_timeframes(spark, data_dir), now_ms
    )


def dip_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find buy-the-dip signals: candles that are oversold, below the lower Bollinger band and at a rolling low."""
    return signals.find_dips(read_table(spark, data_dir, "candles"))


def oversold_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive oversold candles, with their length, depth and recovery."""
    return signals.oversold_episodes(read_table(spark, data_dir, "candles"))


def rsi_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each oversold buy signal with the next overbought sell signal."""
    return signals.round_trips(read_table(spark, data_dir, "candles"))


def portfolio_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equity and drawdown for buying oversold and selling overbought on all symbols, versus buy-and-hold."""
    return portfolio.backtest(
        read_table(spark, data_dir, "candles"), read_timeframes(spark, data_dir)
    )


def multi_timeframe_oversold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each 15-minute candle to the hourly, four-hour and daily RSI as of its close time."""
    return signals.align_rsi_asof(
        read_table(spark, data_dir, "candles"), read_timeframes(spark, data_dir)
    )


def rsi_memory_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each series' drift between live and full-history RSI, and how often they disagree on an alert."""
    return rsi_studies.rsi_lookback_drift(read_table(spark, data_dir, "candles"))


def rsi_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare RSI periods and thresholds by the forward returns of their signals."""
    return rsi_studies.parameter_sweep(read_table(spark, data_dir, "candles"))


def alert_ledger_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raised alerts that remain valid after later runs have overwritten their candles."""
    return past_alerts.audit_ledger(
        read_table(spark, data_dir, "alerts"), read_table(spark, data_dir, "candles")
    )


def alert_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the price movement over the 20 periods after each alert."""
    ledger = read_table(spark, data_dir, "alerts")
    candles = read_table(spark, data_dir, "candles")
    return past_alerts.outcomes(ledger, candles, read_timeframes(spark, data_dir))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of the market is oversold, advancing or declining at each bar time."""
    return market.breadth(
        read_table(spark, data_dir, "candles"), read_timeframes(spark, data_dir)
    )


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten gainers and losers."""
    return market.top_movers(read_table(spark, data_dir, "candles"))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' beta against the rest of the market."""
    return market.compute_betas(
        read_table(spark, data_dir, "candles"), read_timeframes(spark, data_dir)
    )


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the market-wide tail quantiles of log returns for each timeframe."""
    return market.estimate_return_quantiles(read_table(spark, data_dir, "candles"))


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to five peers per symbol whose hourly returns are most correlated with its own."""
    return correlation.top_correlated_peers(
        correlation.hourly_returns(read_table(spark, data_dir, "candles"))
    )


def correlation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group correlated symbols so that their alerts can be treated as one event."""
    return correlation.correlation_groups(
        correlation.hourly_returns(read_table(spark, data_dir, "candles"))
    )


def cross_rates(
    spark: SparkSession,
    data_dir: str,
    now_ms: int = SNAPSHOT_MS,
    currency: str = MAIN_QUOTE,
) -> DataFrame:
    """Value every traded asset in `currency`, converting through intermediate pairs where needed."""
    return asset_values(
        get_latest_rates(read_table(spark, data_dir, "ticks"), now_ms), currency
    )
