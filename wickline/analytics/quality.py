"""Data quality checks: key integrity, gaps, invalid bars and cross-timeframe reconciliation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    ceil,
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    greatest,
    least,
    lit,
    sequence,
    size,
    struct,
    when,
)

from wickline.functions.numbers import nan_to_null, all_present
from wickline.functions.timeframes import Timeframes
from wickline.indicators import previous_value
from wickline.operators.resample import bar_aggregates
from wickline.schemas import CANDLE_KEY, OHLCV_COLUMNS, PRICE_COLUMNS, SERIES_KEY
from wickline.settings import BARS_PER_PAGE

# Maps each coarse timeframe to the finer timeframe it is reconciled against.
RECONCILED_TIMEFRAMES = {"5m": "1m", "15m": "5m", "1h": "15m"}


def key_integrity_report(
    df: DataFrame, key: Sequence[str], table_name: str
) -> DataFrame:
    """Return a one-row breakdown of a table's row count into null-key rows, distinct keys and surplus duplicates."""
    rows_per_key = col("count")
    is_key_complete = array_size(
        array_compact(array(*(col(name).cast("string") for name in key)))
    ) == len(key)

    def count_rows_where(condition: Column, count: Column = rows_per_key) -> Column:
        return coalesce(F.sum(when(condition, count)), lit(0))

    key_counts = (
        df.groupBy(*key).count().select(rows_per_key, is_key_complete.alias("whole"))
    )
    return key_counts.agg(
        lit(table_name).alias("table_name"),
        count_rows_where(lit(True)).alias("row_count"),
        count_rows_where(~col("whole")).alias("null_key_rows"),
        count_if("whole").alias("distinct_keys"),
        count_if(col("whole") & (rows_per_key > 1)).alias("repeated_keys"),
        count_rows_where(col("whole"), rows_per_key - 1).alias("surplus_rows"),
    )


def find_gaps(
    candles: DataFrame, timeframes: Timeframes, bars_per_page: int = BARS_PER_PAGE
) -> DataFrame:
    """Return the ranges of missing bars between each series' on-grid candles, and the `pages` to backfill each."""
    duration = timeframes.duration_ms()
    with_previous = (
        candles.filter(timeframes.is_on_grid())
        .select(*CANDLE_KEY)
        .transform(previous_value("open_time"))
    )
    gaps = with_previous.select(
        *SERIES_KEY,
        (col("previous_open_time") + duration).alias("gap_start"),
        (col("open_time") - duration).alias("gap_end"),
        (
            ((col("open_time") - col("previous_open_time")) / duration).cast("long") - 1
        ).alias("missing_bars"),
    )
    return gaps.filter(col("missing_bars") > 0).withColumn(
        "pages", ceil(col("missing_bars") / bars_per_page)
    )


def value_rules() -> dict[str, Column]:
    """Return the violation condition of each OHLCV validation rule. A missing value triggers only `missing_value`."""
    prices = [nan_to_null(name) for name in PRICE_COLUMNS]
    return {
        "missing_value": ~all_present(*OHLCV_COLUMNS),
        "non_positive_price": least(*prices) <= 0,
        "bad_range": (nan_to_null("high") < greatest(*prices))
        | (nan_to_null("low") > least(*prices)),
        "negative_volume": nan_to_null("volume") < 0,
    }


def violated_rules(timeframes: Timeframes) -> Column:
    """Return the comma-separated names of all validation rules that a stored candle violates."""
    rules = {
        "unknown_timeframe": ~timeframes.is_known(),
        "off_grid": ~timeframes.is_on_grid(),
        **value_rules(),
        "bad_rsi": ~nan_to_null("rsi").between(0, 100),
    }
    return concat_ws(
        ",", *(when(is_violated, name) for name, is_violated in rules.items())
    )


def split_by_quality(
    candles: DataFrame, timeframes: Timeframes
) -> tuple[DataFrame, DataFrame]:
    """Split candles into valid rows and invalid rows with their `reasons`. Every input row is in exactly one."""
    with_reasons = candles.withColumn("reasons", violated_rules(timeframes))
    is_valid = col("reasons") == ""
    return with_reasons.filter(is_valid).drop("reasons"), with_reasons.filter(~is_valid)


def reconcile(
    candles: DataFrame,
    timeframes: Timeframes,
    finer_timeframes: Mapping[str, str] = RECONCILED_TIMEFRAMES,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Compare each coarse candle with the roll-up of its finer candles, listing mismatched columns in `differing`.

    Coarse candles with any finer candle missing are skipped. Finer candles are joined by exact key, so a coarse candle
    need not be aligned to the grid.
    """
    complete_candles = candles.filter(all_present(*OHLCV_COLUMNS))
    finer_label = coalesce(
        *(
            when(col("timeframe") == coarse, fine)
            for coarse, fine in finer_timeframes.items()
        )
    )
    finer_open_times = sequence(
        "open_time", timeframes.close_time() - 1, timeframes.duration_ms(finer_label)
    )
    expected_keys = complete_candles.filter(
        col("timeframe").isin(list(finer_timeframes))
    ).select(
        "symbol",
        finer_label.alias("timeframe"),
        struct(
            "timeframe",
            "open_time",
            *OHLCV_COLUMNS,
            size(finer_open_times).alias("parts"),
        ).alias("coarse"),
        explode(finer_open_times).alias("open_time"),
    )
    matched = expected_keys.join(
        complete_candles.filter(col("timeframe").isin(list(finer_timeframes.values()))),
        list(CANDLE_KEY),
    )
    rolled_up = matched.groupBy(*SERIES_KEY, "coarse").agg(
        *bar_aggregates(), F.count("*").alias("parts")
    )

    def exceeds_tolerance(name: str) -> Column:
        fine, coarse = col(name), col("coarse")[name]
        return F.abs(fine - coarse) > tolerance * greatest(F.abs(fine), F.abs(coarse))

    return rolled_up.filter(col("parts") == col("coarse.parts")).select(
        "symbol",
        "coarse.timeframe",
        "coarse.open_time",
        col("timeframe").alias("finer_timeframe"),
        concat_ws(
            ",", *(when(exceeds_tolerance(name), name) for name in OHLCV_COLUMNS)
        ).alias("differing"),
    )
