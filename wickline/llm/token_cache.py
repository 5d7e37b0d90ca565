"""Cache that tokenises each distinct text slice once. Token ids are serialised as little-endian uint32 bytes."""

import os
from collections.abc import Callable
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from wickline.llm.texts import TextArray

ID_DTYPE = "<u4"
ID_BYTES = 4

# Larger chunks contain more duplicate slices, and duplicates share a single cache lookup.
TOKENIZER_CHUNK_BYTES = 1 << 21

MAX_CACHED_SLICES = 500_000
MAX_CACHED_SLICE_LENGTH = 64

TokenizeFn = Callable[[list[bytes]], list[bytes]]


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def ids_to_bytes(ids: np.ndarray, offsets: np.ndarray) -> TextArray:
    """Serialise a ragged array of token ids as one byte string per segment."""
    return TextArray(ids.astype(ID_DTYPE).view(np.uint8), offsets * ID_BYTES)


class TokenCache:
    """Caches token ids for the first slices a Python worker sees, which tend to include the most frequent ones.

    The cache and tokenizer are stored in a broadcast variable because a worker reuses its copy across tasks.
    """

    def __init__(
        self, spark: SparkSession, tokenizer_factory: Callable[[], TokenizeFn]
    ):
        self._make_tokenizer = tokenizer_factory
        self._memory = spark.sparkContext.broadcast([])

    def ids(self, slices: pa.Array, offsets: np.ndarray) -> TextArray:
        """Return the token ids of each text. `offsets` delimits each text's slices."""
        if not self._memory.value:
            self._memory.value.extend([self._make_tokenizer(), {}])
        tokenize, cache = self._memory.value
        encoded_slices = slices.dictionary_encode()
        unique_slices = (
            encoded_slices.dictionary.cast(pa.large_binary())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        ids = list(map(cache.get, unique_slices))
        miss_indices = [i for i, slice_ids in enumerate(ids) if slice_ids is None]
        for i, slice_ids in zip(
            miss_indices,
            tokenize([unique_slices[i] for i in miss_indices]),
            strict=True,
        ):
            ids[i] = slice_ids
        cacheable_entries = (
            (unique_slices[i], ids[i])
            for i in miss_indices
            if len(unique_slices[i]) <= MAX_CACHED_SLICE_LENGTH
        )
        cache.update(islice(cacheable_entries, MAX_CACHED_SLICES - len(cache)))
        ids_by_slice = TextArray.of(
            pa.array(ids, pa.large_binary()).take(encoded_slices.indices)
        )
        return TextArray(ids_by_slice.data, ids_by_slice.offsets[offsets])
