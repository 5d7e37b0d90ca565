"""Value every traded asset in one currency, using cross rates where no direct pair exists."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    max_by,
    size,
    split,
    struct,
    when,
)

from wickline.functions.instruments import base_asset, quote_asset
from wickline.functions.numbers import positive
from wickline.operators.frames import stack
from wickline.operators.joins import skew_join
from wickline.session import checkpointed


def get_latest_rates(ticks: DataFrame, now_ms: int) -> DataFrame:
    """Return the latest positive price of each well-formed pair as of `now_ms`."""
    trades = ticks.filter(positive("price") & (col("trade_ms") <= now_ms))
    rates = trades.groupBy("pair").agg(
        max_by("price", struct("trade_ms", "seq")).alias("rate")
    )
    return rates.filter(size(split("pair", "/")) == 2)


def asset_values(rates: DataFrame, currency: str) -> DataFrame:
    """Return each asset's `value` in `currency` along the path with the fewest `hops`, breaking ties by `via_pair`.

    All three columns are null for unreachable assets. Paths are found by breadth-first search from `currency`.
    """
    base = base_asset("pair")
    quote = quote_asset("pair")
    directions = array(
        struct(base.alias("asset"), quote.alias("nearer"), lit(True).alias("is_base")),
        struct(quote.alias("asset"), base.alias("nearer"), lit(False).alias("is_base")),
    )
    edges = checkpointed(rates.select("pair", "rate", inline(directions)))
    assets = edges.select("asset").distinct()
    source_columns = {
        "hops": lit(0),
        "via_pair": lit(None).cast("string"),
        "value": lit(1.0),
    }
    frontiers = [
        checkpointed(
            assets.filter(col("asset") == currency).withColumns(source_columns)
        )
    ]
    for hops in count(1):
        frontier = checkpointed(_next_frontier(edges, frontiers[-2:], hops))
        if frontier.isEmpty():
            return assets.join(stack(*frontiers), "asset", "left")
        frontiers.append(frontier)


def _next_frontier(
    edges: DataFrame, recent_frontiers: list[DataFrame], hops: int
) -> DataFrame:
    """Return the assets first reached at `hops`. Edges are bidirectional, so only the last two frontiers can recur."""
    value = when(col("is_base"), col("value") * col("rate")).otherwise(
        col("value") / col("rate")
    )
    frontier = recent_frontiers[-1].select(col("asset").alias("nearer"), "value")
    candidates = skew_join(edges, frontier, ["nearer"], ["pair"]).select(
        "asset",
        lit(hops).alias("hops"),
        col("pair").alias("via_pair"),
        value.alias("value"),
    )
    shortest_paths = (
        stack(candidates, *recent_frontiers)
        .groupBy("asset")
        .agg(F.min(struct("hops", "via_pair", "value")).alias("best"))
    )
    return shortest_paths.select("asset", "best.*").filter(col("hops") == hops)
