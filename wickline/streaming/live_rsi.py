"""Streaming RSI with a bounded lookback. State holds only recent closes; Spark computes the RSI from them."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    flatten,
    get,
    greatest,
    lit,
    max_by,
    reverse,
    sort_array,
    struct,
    try_element_at,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType

from wickline.functions.momentum import array_diff
from wickline.functions.numbers import all_present
from wickline.indicators.momentum import with_list_rsi
from wickline.operators.frames import stack, with_columns_evaluated_once
from wickline.operators.pieces import SequenceSpec
from wickline.operators.ranking import deduplicate_by_precedence, top_n_per_group
from wickline.operators.rolling import RollingCalculation
from wickline.operators.running import running_max, with_preceding_aggregates
from wickline.schemas import (
    BAR_KEY_SCHEMA,
    CANDLE_KEY,
    DOUBLE,
    LONG,
    SERIES_KEY,
    TEXT,
    schema,
)
from wickline.session import checkpointed, register_pickle_by_value
from wickline.settings import BARS_PER_POLL, PRICE_CHANGES_PER_POLL, WILDER_PERIOD
from wickline.sources.updates import get_valid_updates

register_pickle_by_value(__name__)

BAR_STATE_SCHEMA = schema(BAR_KEY_SCHEMA, close=DOUBLE, revision=LONG)

# Bars from state sort before every update, including redelivered ones.
STATE_ROW_POSITION = -(2**62)
REVISION_AXIS = SequenceSpec(SERIES_KEY, "turn", slot_width=4_096, ties=("open_time",))

_CLOSES_ARRAY_SCHEMA = schema(closes=ArrayType(DOUBLE))
_FINAL_BARS_SCHEMA = schema(
    schema(pair=TEXT, open_time=LONG), _CLOSES_ARRAY_SCHEMA, close=DOUBLE
)


def get_close_updates(updates: DataFrame) -> DataFrame:
    """Return the valid updates that have a close price, projected to `BAR_STATE_SCHEMA`."""
    return (
        get_valid_updates(updates)
        .where(all_present("close"))
        .select(*BAR_STATE_SCHEMA.names)
    )


def compute_bar_state(
    previous_state: DataFrame,
    close_updates: DataFrame,
    bars_per_poll: int = BARS_PER_POLL,
) -> DataFrame:
    """Return the latest revision of the most recent `bars_per_poll` bars in each series."""
    current = deduplicate_by_precedence(
        stack(previous_state, close_updates), CANDLE_KEY, ["revision"]
    )
    return top_n_per_group(
        current, SERIES_KEY, [desc("open_time")], bars_per_poll, "_place"
    ).drop("_place")


def compute_revised_bar_rsi(
    previous_state: DataFrame,
    close_updates: DataFrame,
    bars_per_poll: int = BARS_PER_POLL,
    period: int = WILDER_PERIOD,
) -> DataFrame:
    """Compute each bar's RSI as of the arrival of a newer bar, matching a poll of `bars_per_poll` bars at that time.

    Revisions are grouped by the running maximum open time (`reign`). Each group adds a bar, so a poll depends only on
    the last few groups. The window is therefore bounded, and a heavily revised series can be split like any long one.
    """
    lookback = bars_per_poll - 1
    events = stack(
        previous_state.withColumn("turn", lit(STATE_ROW_POSITION)),
        close_updates.withColumn("turn", col("revision")),
    )
    with_max_open_time = with_preceding_aggregates(
        events, REVISION_AXIS, reign=running_max("open_time")
    )
    with_max_open_time = with_max_open_time.withColumn(
        "reign", greatest("reign", "open_time")
    )
    bar = struct(
        "open_time",
        F.max("revision").alias("revision"),
        max_by("close", "revision").alias("close"),
    )
    bars = with_max_open_time.groupBy(*SERIES_KEY, "reign", "open_time").agg(
        bar.alias("bar"), F.min("turn").alias("turn")
    )
    latest_bars = top_n_per_group(
        bars, [*SERIES_KEY, "reign"], [desc("open_time")], lookback, "_place"
    )
    revision_groups = latest_bars.groupBy(*SERIES_KEY, "reign").agg(
        collect_list("bar").alias("bars"), F.min("turn").alias("revision")
    )

    collect_preceding_bars = RollingCalculation(
        lookback,
        lambda df, window: (
            df,
            {"bars": collect_list("bars").over(window.last(lookback, 1))},
        ),
    )
    new_groups = collect_preceding_bars(
        checkpointed(revision_groups), SequenceSpec(SERIES_KEY, "reign")
    ).where(col("revision") > STATE_ROW_POSITION)
    with_versions = with_columns_evaluated_once(
        new_groups, versions=sort_array(flatten("bars"), asc=False)
    )
    closed_bars = reverse(F.slice(_latest_versions("versions"), 1, lookback))
    # A poll drops its oldest bar, which has no previous close to compute a return from.
    with_poll = with_columns_evaluated_once(
        with_versions, poll=F.slice(closed_bars, 2, lookback)
    )
    with_rsi = _with_rsi_from_closes(
        with_poll.withColumn("closes", col("poll.close")), period
    )
    last_closed_bar = try_element_at("poll", lit(-1))
    return with_rsi.select(
        *SERIES_KEY,
        *(last_closed_bar[name].alias(name) for name in ("open_time", "close")),
        "rsi",
        "revision",
    )


def compute_final_bar_rsi(
    bars: DataFrame,
    num_changes: int = PRICE_CHANGES_PER_POLL,
    period: int = WILDER_PERIOD,
) -> DataFrame:
    """Compute RSI over exactly the last `num_changes` price changes. Each pair's bars must arrive final and in order."""
    close_windows = bars.groupBy("pair").applyInPandasWithState(
        partial(_emit_close_windows, length=num_changes + 1),
        _FINAL_BARS_SCHEMA,
        _CLOSES_ARRAY_SCHEMA,
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return _with_rsi_from_closes(close_windows, period).select(
        "pair", "open_time", "close", "rsi"
    )


def _latest_versions(newest_first_col: str) -> Column:
    def is_latest_version(bar: Column, index: Column) -> Column:
        return ~get(newest_first_col, index - 1)["open_time"].eqNullSafe(
            bar["open_time"]
        )

    return F.filter(newest_first_col, is_latest_version)


def _with_rsi_from_closes(df: DataFrame, period: int) -> DataFrame:
    return with_list_rsi(
        df.withColumn("changes", array_diff("closes")), "changes", period
    ).dropna(subset="rsi")


def _emit_close_windows(
    pair: tuple, chunks: Iterator[pd.DataFrame], state: GroupState, length: int
) -> Iterator[pd.DataFrame]:
    bars = pd.concat(chunks).sort_values("open_time")
    closes = np.append(state.get[0] if state.exists else [], bars["close"])
    state.update((closes[1 - length :].tolist(),))
    if len(closes) >= length:
        windows = sliding_window_view(closes, length)
        yield bars.tail(len(windows)).assign(closes=list(windows))[
            _FINAL_BARS_SCHEMA.names
        ]
