"""Array-backed batches of UTF-8 text, and helpers for running vectorised code over a text column."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wickline.llm.arrays import hash_slices, run_offsets

# Vectorised code allocates temporaries many times the size of its input, so text is processed in chunks of this size.
CHUNK_BYTES = 1 << 19

# The JVM and the Python worker hold several copies of each Arrow batch, which can reach 64 MiB of text by default.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 1 << 23


class WordSpans(NamedTuple):
    """Byte ranges and hashes of the words in a batch of texts. `offsets` delimits each text's words."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


class TextArray:
    """Byte strings stored in one contiguous buffer and delimited by offsets."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data = data
        self.offsets = offsets

    @classmethod
    def of(cls, column: pa.Array) -> Self:
        """Build from an Arrow string or binary array, treating nulls as empty strings."""
        column = column.cast(pa.large_binary())
        column = column.fill_null(b"") if column.null_count else column
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        data = self.data.tobytes()
        return (data[start:end] for start, end in pairwise(self.offsets.tolist()))

    def to_arrow(self) -> pa.Array:
        """Return a zero-copy Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def runs(self, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Self]:
        """Yield the texts in order, in chunks of about `chunk_bytes`, without splitting any text."""
        for start, end in pairwise(run_offsets(self.offsets[:-1] // chunk_bytes)):
            offsets = self.offsets[start : end + 1]
            yield TextArray(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def lower_ascii(self) -> Self:
        """Return the texts with ASCII letters lowercased."""
        return TextArray(
            self.data + (self.data - ord("A") < 26) * np.uint8(32), self.offsets
        )

    def in_word(self) -> np.ndarray:
        """Return a mask of the bytes that are not ASCII whitespace."""
        return (self.data != ord(" ")) & (self.data - ord("\t") > 4)

    def starts_character(self) -> np.ndarray:
        """Return a mask of the bytes that start a UTF-8 code point."""
        return self.data & 0xC0 != 0x80

    def word_bounds(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split on ASCII whitespace and return the word starts, word ends and per-text word offsets."""
        is_word_byte = self.in_word()
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)

    def words(self) -> WordSpans:
        """Return the word spans from `word_bounds` with their hashes."""
        starts, ends, offsets = self.word_bounds()
        return WordSpans(starts, ends, hash_slices(self.data, starts, ends), offsets)


def sanitized_text() -> Column:
    """Return the `text` column with nulls as empty strings and invalid UTF-8 bytes replaced."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def temp_column_name() -> str:
    """Return a unique temporary column name that won't collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def make_text_udf(
    func: Callable[[TextArray], Sequence], schema: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that maps text to a struct with the given DDL `schema`. `func` returns one array per field.

    Each task gets its own copy of `func`, so it can safely hold a cache.
    """
    _set_default_batch_size(SparkSession.active())
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in TextArray.of(batch).runs(chunk_bytes):
                yield _to_record_batch(func(texts), arrow_schema).to_struct_array()

    # Mark as nondeterministic so the optimiser doesn't copy the UDF into a filter and evaluate it twice.
    return arrow_udf(process_texts, spark_schema).asNondeterministic()


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, overwriting any columns with the same names."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Apply `mapInArrow` with a function that yields one plain array per field of `schema`."""
    _set_default_batch_size(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_to_record_batch(columns, arrow_schema) for columns in func(batches))

    return df.mapInArrow(process_batches, spark_schema)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, TextArray]]:
    """Split batches into chunks of about `chunk_bytes` of their `text` column, yielding (rows, texts) for each."""
    for batch in batches:
        row_offset = 0
        for texts in TextArray.of(batch["text"]).runs(chunk_bytes):
            yield batch.slice(row_offset, len(texts)), texts
            row_offset += len(texts)


def coalesce_arrays(
    parts: Iterable[Sequence[np.ndarray]], target_size: int
) -> Iterator[list[np.ndarray]]:
    """Concatenate consecutive parts column by column until the first column has about `target_size` values."""
    buffer, buffered_size = [], 0

    def flush() -> list[np.ndarray]:
        columns = [np.concatenate(column) for column in zip(*buffer)]
        buffer.clear()
        return columns

    for part in parts:
        buffer.append(part)
        buffered_size += len(part[0])
        if buffered_size >= target_size:
            buffered_size = 0
            yield flush()
    if buffer:
        yield flush()


def _set_default_batch_size(spark: SparkSession) -> None:
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
