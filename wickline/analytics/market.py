"""Market-wide analytics: breadth, top movers, volatility and each series' beta against the market."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    covar_pop,
    desc,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from wickline.functions.momentum import is_oversold
from wickline.functions.numbers import positive
from wickline.functions.timeframes import Timeframes
from wickline.indicators import log_returns, return_deviation
from wickline.indicators.returns import period_returns, with_prior_close
from wickline.operators.joins import skew_join
from wickline.operators.quantiles import approximate_quantiles, exact_quantiles
from wickline.operators.ranking import top_n_per_group
from wickline.schemas import CANDLE_KEY, SERIES_KEY
from wickline.session import checkpointed
from wickline.settings import BAND_WINDOW, DAY_MS, OVERSOLD_THRESHOLD

BAR_TIME_KEY = ["timeframe", "open_time"]
MINUTES_PER_YEAR = 365 * 24 * 60

# Returns whose variance is below this are constant up to rounding error.
VARIANCE_EPSILON = 1e-20

# Returns for betas are computed in buckets of this many bars, so that a long series cannot overload one task.
BARS_PER_BUCKET = 1_000

# Market totals grow with the history, so they are broadcast for at most this many bar timestamps.
MAX_BROADCAST_TIMESTAMPS = 10_000


def breadth(
    candles: DataFrame, timeframes: Timeframes, threshold: float = OVERSOLD_THRESHOLD
) -> DataFrame:
    """Return the oversold, rising and falling symbol counts and the median RSI per timeframe and bar timestamp."""
    valid_candles = candles.filter(timeframes.is_known()).select(
        *CANDLE_KEY, "close", "rsi"
    )
    change = when(positive("close"), col("close") - col("prior_close"))
    counts = (
        with_prior_close(valid_candles, timeframes.duration_ms())
        .groupBy(*BAR_TIME_KEY)
        .agg(
            count("*").alias("symbols"),
            count_if(is_oversold("rsi", threshold)).alias("oversold"),
            count_if(change > 0).alias("rising"),
            count_if(change < 0).alias("falling"),
        )
    )
    return counts.join(
        exact_quantiles(valid_candles, BAR_TIME_KEY, "rsi", [0.5]), BAR_TIME_KEY
    ).select(
        *BAR_TIME_KEY,
        "symbols",
        col("observations").alias("rated"),
        "oversold",
        try_divide("oversold", "observations").alias("oversold_share"),
        col("q50").alias("median_rsi"),
        "rising",
        "falling",
    )


def top_movers(candles: DataFrame, places: int = 10) -> DataFrame:
    """Return each day's top `places` gainers and losers by daily close, breaking ties by symbol."""
    ratio = col("ratio")
    movers = period_returns(candles.filter(col("timeframe") == "1d"), DAY_MS).filter(
        ratio != 1
    )
    with_side = movers.withColumn("side", when(ratio > 1, "gainer").otherwise("loser"))
    largest_move_first = when(ratio > 1, -ratio).otherwise(ratio)
    ranked = top_n_per_group(
        with_side,
        ["open_time", "side"],
        [largest_move_first, "symbol"],
        places,
        "place",
    )
    return ranked.select("open_time", "side", "place", "symbol", "returns")


def compute_betas(
    candles: DataFrame, timeframes: Timeframes, min_observations: int = 20
) -> DataFrame:
    """Compute each series' beta and correlation against the mean return of all other symbols in its timeframe."""
    valid_candles = candles.filter(timeframes.is_known() & positive("close")).dropna(
        subset=list(CANDLE_KEY)
    )
    returns = checkpointed(
        period_returns(valid_candles, timeframes.duration_ms(), BARS_PER_BUCKET).drop(
            "ratio"
        )
    )
    with_market_return = _with_market_totals(returns).withColumn(
        "market", try_divide(col("total") - col("returns"), col("symbols") - 1)
    )
    moments = with_market_return.groupBy(*SERIES_KEY).agg(
        count("*").alias("observations"),
        covar_pop("returns", "market").alias("covariance"),
        var_pop("returns").alias("own_variance"),
        var_pop("market").alias("market_variance"),
    )
    covariance = col("covariance")
    series_var = col("own_variance")
    market_var = col("market_variance")
    market_varies = market_var >= VARIANCE_EPSILON
    series_varies = series_var >= VARIANCE_EPSILON
    return moments.filter(col("observations") >= min_observations).select(
        *SERIES_KEY,
        "observations",
        when(
            market_varies, when(series_varies, covariance / market_var).otherwise(0.0)
        ).alias("beta"),
        when(
            market_varies & series_varies, covariance / sqrt(series_var * market_var)
        ).alias("correlation"),
    )


def annualised_volatility(
    candles: DataFrame, timeframes: Timeframes, window: int = BAND_WINDOW
) -> DataFrame:
    """Return the rolling standard deviation of the last `window` log returns, annualised for 24/7 trading."""
    valid_candles = candles.filter(timeframes.is_known() & positive("close")).select(
        *CANDLE_KEY, "close"
    )
    with_deviation = valid_candles.transform(return_deviation(window=window)).filter(
        col("deviation").isNotNull()
    )
    volatility = col("deviation") * sqrt(MINUTES_PER_YEAR / timeframes.length_minutes())
    return with_deviation.select(*CANDLE_KEY, volatility.alias("volatility"))


def estimate_return_quantiles(
    candles: DataFrame,
    quantiles: Sequence[float] = (0.01, 0.05, 0.5, 0.95, 0.99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate quantiles of all symbols' log returns per timeframe, as a baseline for identifying extreme moves."""
    returns = (
        candles.select(*CANDLE_KEY, "close")
        .transform(log_returns())
        .filter(col("returns").isNotNull())
    )
    return approximate_quantiles(
        returns, ["timeframe"], "returns", quantiles, rank_error
    )


def _with_market_totals(returns: DataFrame) -> DataFrame:
    """Add each bar timestamp's `total` return and number of `symbols`, dropping timestamps with only one symbol.

    Totals for the hottest keys are broadcast, so only the returns at the remaining timestamps are shuffled.
    """
    totals = returns.groupBy(*BAR_TIME_KEY).agg(
        F.sum("returns").alias("total"), count("*").alias("symbols")
    )
    totals = checkpointed(totals.filter(col("symbols") > 1))
    hot_totals = broadcast(
        checkpointed(
            totals.orderBy(desc("symbols"), *BAR_TIME_KEY).limit(
                MAX_BROADCAST_TIMESTAMPS
            )
        )
    )
    remaining_returns = returns.join(hot_totals, BAR_TIME_KEY, "left_anti")
    return returns.join(hot_totals, BAR_TIME_KEY).unionByName(
        skew_join(remaining_returns, totals, BAR_TIME_KEY, ["symbol"])
    )
