"""Rolling price range indicators. A window that is incomplete or has a missing price yields no value."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, stddev_pop, when

from wickline.functions.numbers import nan_to_null
from wickline.operators.rolling import RollingOutputs, ChunkWindow, RollingCalculation
from wickline.settings import BAND_WINDOW


def bollinger_bands(
    column: str = "close", window: int = BAND_WINDOW, num_std: float = 2.0
) -> RollingCalculation:
    """Compute `bb_upper` and `bb_lower`: the rolling mean plus and minus `num_std` population standard deviations."""

    def compute(df: DataFrame, chunk: ChunkWindow) -> RollingOutputs:
        frame = chunk.last(window)
        df = df.withColumn("_price", nan_to_null(column)).withColumns(
            {
                "_full": count("_price").over(frame) == window,
                "_mean": avg("_price").over(frame),
                "_width": num_std * stddev_pop("_price").over(frame),
            }
        )
        width = col("_width")
        # Floating-point error in the mean of equal prices would put a constant price outside its bands.
        middle_band = when(
            col("_full"), when(width == 0, col("_price")).otherwise(col("_mean"))
        )
        return df, {"bb_upper": middle_band + width, "bb_lower": middle_band - width}

    if num_std <= 0:
        raise ValueError(f"Bands need a positive number of deviations, not {num_std}")
    return RollingCalculation(window - 1, compute)


def local_minimum(
    column: str = "close", window: int = BAND_WINDOW
) -> RollingCalculation:
    """Compute `rolling_low` and `is_minimum`, which is true if the price equals the low and false otherwise."""

    def compute(df: DataFrame, chunk: ChunkWindow) -> RollingOutputs:
        frame = chunk.last(window)
        rolling_low = when(
            count("_price").over(frame) == window, F.min("_price").over(frame)
        )
        df = df.withColumn("_price", nan_to_null(column)).withColumn(
            "_low", rolling_low
        )
        is_minimum = coalesce(col("_price") == col("_low"), lit(False))
        return df, {"rolling_low": col("_low"), "is_minimum": is_minimum}

    return RollingCalculation(window - 1, compute)
