"""Price quantiles over a full series or a rolling window."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pandas.api.indexers import BaseIndexer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, least, lit

from wickline.functions.numbers import all_present, round_half_even
from wickline.operators.pieces import (
    CANDLE_SEQUENCE,
    IS_COPY,
    PIECE,
    SequenceSpec,
    Lookback,
    split_into_pieces,
)
from wickline.operators.quantiles import QUARTILES, exact_quantiles, quantile_labels
from wickline.operators.rolling import ChunkWindow
from wickline.schemas import DOUBLE, SERIES_KEY, schema
from wickline.session import register_pickle_by_value

register_pickle_by_value(__name__)


def price_quantiles(
    candles: DataFrame,
    column: str = "close",
    quantiles: Sequence[float] = QUARTILES,
    decimals: int = 4,
) -> DataFrame:
    """Return the count of non-missing prices (`observations`) and their rounded exact quantiles per series."""
    summary_df = exact_quantiles(candles, SERIES_KEY, column, quantiles)
    return summary_df.withColumns(
        {
            label: round_half_even(label, decimals)
            for label in quantile_labels(quantiles)
        }
    )


def rolling_quantiles(
    candles: DataFrame,
    column: str = "close",
    window: int = 500,
    quantiles: Sequence[float] = QUARTILES,
    sequence_spec: SequenceSpec = CANDLE_SEQUENCE,
) -> DataFrame:
    """Add the exact quantiles and count of the last `window` prices, dropping rows with a missing price.

    A Spark window would re-sort every frame, whereas pandas updates one sorted window incrementally. Spark therefore
    chunks and sorts the data and computes the window sizes, and pandas computes the quantiles per Arrow batch.
    """
    quantiles_by_label = dict(zip(quantile_labels(quantiles), quantiles))
    chunk = ChunkWindow((*sequence_spec.keys, PIECE), sequence_spec.order)
    chunked_df = split_into_pieces(
        candles.where(all_present(column)), sequence_spec, [Lookback(window - 1)]
    ).rows
    window_size = least(chunk.rows_before() + 1, lit(window))
    sorted_df = chunked_df.withColumn("observations", window_size).sortWithinPartitions(
        *chunk.partition, *chunk.order
    )
    result_df = sorted_df.mapInArrow(
        partial(
            _append_quantiles,
            column=column,
            window=window,
            quantiles=quantiles_by_label,
        ),
        schema(sorted_df.schema, **dict.fromkeys(quantiles_by_label, DOUBLE)),
    )
    return result_df.where(~col(IS_COPY)).drop(PIECE, IS_COPY)


class _TrailingWindows(BaseIndexer):
    """Indexer for trailing windows with per-row `lengths`, clipped at the first row."""

    def get_window_bounds(
        self, num_values=0, min_periods=None, center=None, closed=None, step=None
    ):
        ends = np.arange(1, num_values + 1, dtype=np.int64)
        return np.maximum(ends - self.lengths, 0), ends


def _append_quantiles(
    batches: Iterator[pa.RecordBatch],
    column: str,
    window: int,
    quantiles: dict[str, float],
) -> Iterator[pa.RecordBatch]:
    prices = np.empty(0)
    lengths = np.empty(0, dtype=np.int64)
    for batch in batches:
        prices = np.concatenate([prices[-window:], batch[column].to_numpy()])
        lengths = np.concatenate([lengths[-window:], batch["observations"].to_numpy()])
        windows = pd.Series(prices).rolling(
            _TrailingWindows(lengths=lengths), min_periods=1
        )
        num_carried = len(prices) - batch.num_rows
        results = [
            pa.array(windows.quantile(quantile).to_numpy()[num_carried:])
            for quantile in quantiles.values()
        ]
        yield pa.record_batch(
            [*batch.columns, *results], names=[*batch.schema.names, *quantiles]
        )
