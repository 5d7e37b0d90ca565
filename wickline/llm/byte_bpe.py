"""Byte-level BPE encoding (with token offsets) and decoding, based on a token ranks file."""

import base64
import heapq
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wickline.llm.arrays import SortedHashTable, mix64, sizes_to_offsets
from wickline.llm.pretokenizer import Pretokenizer
from wickline.llm.texts import (
    TextArray,
    make_text_udf,
    sanitized_text,
    with_struct_fields,
)
from wickline.llm.token_cache import (
    ID_BYTES,
    ID_DTYPE,
    TOKENIZER_CHUNK_BYTES,
    TokenCache,
    ids_to_bytes,
)

NO_MERGE = (1 << 31) - 1

# Vectorised merging takes one pass per merge, which is quadratic in pre-token length. Longer pre-tokens use a heap.
MAX_VECTORIZED_MERGE_LENGTH = 48


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a file with one base64-encoded token and its rank per line. A token's rank is also its id."""
    lines = map(bytes.split, Path(path).read_bytes().strip().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(
    documents: DataFrame, ranks: dict[bytes, int], round_trip: bool = False
) -> DataFrame:
    """Add `n_tokens`, `token_ids` and `token_offsets`, the byte offset of each token in the text.

    Ids and offsets are binary columns of little-endian uint32 values. Special tokens are not recognised and are
    encoded as ordinary text. With `round_trip`, a `decoded` column is added in the same pass. Null or empty text
    yields no tokens. Each row is encoded independently and without truncation. Other columns pass through unless
    an output column overwrites them.
    """
    pretokenizer = Pretokenizer()
    decoder = Decoder(ranks)
    cache = TokenCache(documents.sparkSession, lambda: PairMerger(ranks).merge)

    def encode_batch(texts: TextArray) -> list:
        pretokens = pretokenizer.slices(texts)
        ids = cache.ids(
            pretokens.to_arrow(), np.searchsorted(pretokens.offsets, texts.offsets)
        )
        columns = [
            ids,
            decoder.token_offsets(ids),
            *([decoder.decode(ids)] if round_trip else []),
        ]
        return [
            np.diff(ids.offsets) // ID_BYTES,
            *(column.to_arrow() for column in columns),
        ]

    output_schema = "n_tokens long, token_ids binary, token_offsets binary" + (
        ", decoded binary" if round_trip else ""
    )
    return with_struct_fields(
        documents,
        make_text_udf(encode_batch, output_schema, TOKENIZER_CHUNK_BYTES)(
            sanitized_text()
        ),
    )


def decode(df: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column. Null input and unknown ids produce no bytes."""
    decoder = Decoder(ranks)
    decode_udf = make_text_udf(
        lambda ids: [decoder.decode(ids).to_arrow()], "decoded binary"
    )
    return with_struct_fields(df, decode_udf(col("token_ids")))


class PairMerger:
    """Merges adjacent tokens in a pre-token, lowest rank first and leftmost on ties, until no pair forms a token."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        merge_rules = [
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        pair_keys, merged_ids = np.array(merge_rules, np.int64).reshape(-1, 2).T
        self._merged = SortedHashTable(
            mix64(pair_keys.astype(np.uint64)), merged_ids, NO_MERGE
        )

    def merge(self, pretokens: list[bytes]) -> list[bytes]:
        """Return the token ids of each pre-token. Pre-tokens already in the vocabulary skip merging."""
        short_pretokens = [
            pretoken
            for pretoken in pretokens
            if len(pretoken) <= MAX_VECTORIZED_MERGE_LENGTH
            and pretoken not in self._ranks
        ]
        merged = self._merge_in_step(short_pretokens)
        return [
            merged.get(pretoken)
            or np.array(self._merge_alone(pretoken), ID_DTYPE).tobytes()
            for pretoken in pretokens
        ]

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._merged[mix64((left << 32 | right).view(np.uint64))]

    def _merge_in_step(self, pretokens: list[bytes]) -> dict[bytes, bytes]:
        """Apply one merge to every pre-token per vectorised pass. `ranks` holds the rank of each adjacent pair."""
        flat = TextArray.of(pa.array(pretokens, pa.large_binary()))
        merged = {}
        pending = np.array(pretokens, object)
        ids = self._byte_ids[flat.data]
        sizes = np.diff(flat.offsets)
        ranks = self._pair_ranks(ids, np.roll(ids, -1))
        while len(pending):
            offsets = sizes_to_offsets(sizes)
            ranks[offsets[1:] - 1] = NO_MERGE
            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ids)), offsets[:-1]
            )
            can_merge = best_pairs >> 32 != NO_MERGE
            keep_mask = np.repeat(can_merge, sizes)
            merged.update(
                zip(
                    pending[~can_merge],
                    ids_to_bytes(ids[~keep_mask], sizes_to_offsets(sizes[~can_merge])),
                )
            )
            positions = best_pairs[can_merge] & 0xFFFFFFFF
            ids[positions] = ranks[positions]
            keep_mask[positions + 1] = False
            pending = pending[can_merge]
            ids = ids[keep_mask]
            ranks = ranks[keep_mask]
            sizes = sizes[can_merge] - 1
            positions += sizes_to_offsets(sizes)[:-1] - offsets[:-1][can_merge]
            changed = np.concatenate([positions - 1, positions])
            ranks[changed] = self._pair_ranks(
                ids[changed], ids.take(changed + 1, mode="wrap")
            )
        return merged

    def _merge_alone(self, pretoken: bytes) -> list[int]:
        if pretoken in self._ranks:
            return [self._ranks[pretoken]]
        end_by_start = {start: start + 1 for start in range(len(pretoken))}
        start_by_end = {end: start for start, end in end_by_start.items()}
        heap = []

        def push_candidate(split: int) -> None:
            if (
                split in start_by_end
                and split in end_by_start
                and (token := pretoken[start_by_end[split] : end_by_start[split]])
                in self._ranks
            ):
                heapq.heappush(
                    heap,
                    (
                        self._ranks[token],
                        start_by_end[split],
                        split,
                        end_by_start[split],
                    ),
                )

        for split in range(1, len(pretoken)):
            push_candidate(split)
        while heap:
            _, start, split, end = heapq.heappop(heap)
            if start_by_end.get(split) == start and end_by_start.get(split) == end:
                del start_by_end[split], end_by_start[split]
                end_by_start[start], start_by_end[end] = end, start
                push_candidate(start)
                push_candidate(end)
        return [self._ranks[pretoken[start:end]] for start, end in end_by_start.items()]


class Decoder:
    """A lookup table from token id to bytes, with a trailing empty token for out-of-range ids."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens_by_id.get(rank, b"") for rank in range(max(tokens_by_id) + 2)],
            pa.large_binary(),
        )
        self._lengths = np.diff(TextArray.of(self._tokens).offsets)

    def decode(self, ids: TextArray) -> TextArray:
        """Decode each sequence of token ids to bytes."""
        tokens = TextArray.of(
            self._tokens.take(
                np.minimum(ids.data.view(ID_DTYPE), len(self._tokens) - 1)
            )
        )
        return TextArray(tokens.data, tokens.offsets[ids.offsets // ID_BYTES])

    def token_offsets(self, ids: TextArray) -> TextArray:
        """Return the byte offset of each token within its text."""
        starts = sizes_to_offsets(self._lengths.take(ids.data.view(ID_DTYPE)))
        bounds = ids.offsets // ID_BYTES
        return ids_to_bytes(
            starts[:-1] - np.repeat(starts[bounds[:-1]], np.diff(bounds)), bounds
        )
