"""Pack tokenised documents into training sequences, splitting only documents that are longer than a sequence."""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    when,
)
from tokenizers import Tokenizer

from wickline.llm.arrays import sizes_to_offsets, segment_ids, segment_positions
from wickline.llm.packing_plan import Placement, plan_packing
from wickline.llm.texts import (
    TextArray,
    map_batches,
    temp_column_name,
    iter_text_chunks,
    sanitized_text,
    with_struct_fields,
)
from wickline.llm.token_cache import (
    ID_BYTES,
    ID_DTYPE,
    TOKENIZER_CHUNK_BYTES,
    TokenCache,
    TokenizeFn,
    ids_to_bytes,
)
from wickline.operators.ranking import with_row_number
from wickline.session import written

SEQUENCE_TOKENS = 2_048
WORDS_PER_CALL = 96


def chunk_documents(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenise each document, append `eos_id`, and split it into chunks of `capacity` tokens plus any remainder.

    The output columns are `doc_id`, `piece` (the chunk index), `start`, `length` and `token_ids` (little-endian
    uint32). `tokenizer_path` must point to a `tokenizers` tokenizer that drops whitespace, because words are tokenised
    individually and cached. Null or empty text yields only `eos_id`. Every row is chunked, including duplicates and
    rows with a null id. Other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    cache = TokenCache(
        documents.sparkSession, lambda: _build_word_tokenizer(tokenizer_json)
    )

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for rows, texts in iter_text_chunks(batches, TOKENIZER_CHUNK_BYTES):
            words = pc.ascii_split_whitespace(texts.to_arrow().view(pa.large_string()))
            doc_indices, *columns = _chunk_token_ids(
                cache.ids(words.values, words.offsets.to_numpy()), capacity, eos_id
            )
            yield [rows["doc_id"].take(doc_indices), *columns]

    texts = documents.select(col("doc_id").cast("long"), sanitized_text().alias("text"))
    return map_batches(
        texts,
        chunk_partition,
        "doc_id long, piece int, start long, length long, token_ids binary",
    )


def pack_chunks(
    chunks: DataFrame, capacity: int = SEQUENCE_TOKENS, groups: int = 256
) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset`, leaving no gaps and using a near-minimal number of sequences.

    A single plan covers the whole table. It is built from the histogram of `length`, which has at most `capacity`
    rows, and each chunk looks up its placement by its rank in a distributed sort. Rounding within the `groups` wastes
    about one sequence per `2 * groups` large chunks. Ties in length are broken by `doc_id` and `piece`. Other columns
    pass through unless an output column overwrites them, and empty input gives empty output.
    """
    chunks = written(chunks)
    rank_col = temp_column_name()
    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = dict(chunks.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    ranked = with_row_number(chunks, [], ["length", "doc_id", "piece"], rank_col)
    return with_struct_fields(
        ranked, _place(plan_packing(counts, capacity, groups), col(rank_col) - 1)
    ).drop(rank_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `token_ids`, plus chunk `doc_ids` and `offsets` for attention masks."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "token_ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            aggregate(
                "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
            ).alias("token_ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _build_word_tokenizer(tokenizer_json: str) -> TokenizeFn:
    tokenizer = Tokenizer.from_str(tokenizer_json)

    def tokenize(words: list[bytes]) -> list[bytes]:
        ids = []
        for batch_start in range(0, len(words), WORDS_PER_CALL):
            batch = [
                word.decode()
                for word in words[batch_start : batch_start + WORDS_PER_CALL]
            ]
            encoding = tokenizer.encode(" ".join(batch), add_special_tokens=False)
            word_starts = sizes_to_offsets([len(word) + 1 for word in batch])
            token_starts = [start for start, _ in encoding.offsets]
            ids += ids_to_bytes(
                np.array(encoding.ids), np.searchsorted(token_starts, word_starts)
            )
        return ids

    return tokenize


def _chunk_token_ids(ids: TextArray, capacity: int, eos_id: int) -> list:
    """Return the document index, chunk index, start, length and token ids of each chunk."""
    offsets = ids.offsets // ID_BYTES
    doc_lengths = np.diff(offsets) + 1
    chunk_offsets = sizes_to_offsets(-(-doc_lengths // capacity))
    doc_indices = segment_ids(chunk_offsets)
    chunk_indices = segment_positions(chunk_offsets)
    lengths = np.minimum(doc_lengths[doc_indices] - chunk_indices * capacity, capacity)
    ids_with_eos = np.insert(ids.data.view(ID_DTYPE), offsets[1:], eos_id)
    return [
        doc_indices,
        chunk_indices,
        chunk_indices * capacity,
        lengths,
        ids_to_bytes(ids_with_eos, sizes_to_offsets(lengths)).to_arrow(),
    ]


def _place(plan: list[Placement], rank: Column) -> Column:
    """Return the `sequence_id` and `offset` of the chunk at the zero-based `rank`, with chunks ordered by length."""
    length, first_sequence, sequences, per_sequence, offset = (
        np.array(plan, np.int64).reshape(-1, 5).T
    )
    first_rank = sizes_to_offsets(sequences * per_sequence)

    def lookup_placement(ranks: pa.Array) -> pa.Array:
        plan_idx = np.searchsorted(first_rank, ranks.to_numpy(), side="right") - 1
        sequence, slot = np.divmod(
            ranks.to_numpy() - first_rank[plan_idx], per_sequence[plan_idx]
        )
        columns = [
            first_sequence[plan_idx] + sequence,
            offset[plan_idx] + slot * length[plan_idx],
        ]
        return pa.StructArray.from_arrays(columns, ["sequence_id", "offset"])

    return arrow_udf(lookup_placement, "sequence_id long, offset long")(rank)
