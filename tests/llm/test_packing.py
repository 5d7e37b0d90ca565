"""Tests for document chunking and sequence packing."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import make_documents, sorted_rows, edge_case_rows
from wickline.llm import jobs
from wickline.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from wickline.llm.packing_plan import plan_packing
from wickline.llm.token_cache import resolve_tokenizer_path


@pytest.fixture(scope="module")
def tokenizer_path() -> str:
    return resolve_tokenizer_path(jobs.PACKING_TOKENIZER_FILE)


def expected_pieces(rows, tokenizer_path: str, capacity: int):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, chunk_index, start, len(ids[start : start + capacity]), ids[
                start : start + capacity
            ].tobytes()


def count_contiguous_sequences(places, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(places):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


def count_planned_sequences(plan) -> int:
    return max(entry.first_sequence + entry.sequences for entry in plan)


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 100), st.integers(1, 30), max_size=30),
    st.integers(1, 20),
)
def test_plan_assigns_every_chunk_exactly_once(length_counts, num_groups):
    placements = [
        (
            entry.first_sequence + sequence_index,
            entry.offset + slot * entry.length,
            entry.length,
        )
        for entry in plan_packing(length_counts, 100, num_groups)
        for sequence_index in range(entry.sequences)
        for slot in range(entry.per_sequence)
    ]
    assert Counter(length for _, _, length in placements) == length_counts
    assert count_contiguous_sequences(placements, 100) <= sum(length_counts.values())


def test_plan_finds_optimal_packing_that_greedy_longest_first_misses():
    assert (
        count_planned_sequences(plan_packing({40: 600, 30: 1_200}, 100, groups=6))
        == 600
    )


def test_plan_for_a_trillion_chunks_is_compact_and_near_optimal():
    length_counts = {
        length: int(2e9 * math.exp(-length / 600)) for length in range(1, 2_049)
    }
    plan = plan_packing(length_counts, 2_048, groups=128)
    assert len(plan) < 50_000 and sum(
        entry.sequences * entry.per_sequence for entry in plan
    ) == sum(length_counts.values())
    assert (
        count_planned_sequences(plan)
        < 1.005 * sum(length * count for length, count in length_counts.items()) / 2_048
    )


def test_edge_case_rows_round_trip_through_packed_sequences(spark, tokenizer_path):
    rows = edge_case_rows()
    packed_df = pack_chunks(
        chunk_documents(
            make_documents(spark, rows, clashing=True), tokenizer_path, 512
        ),
        512,
    )
    chunks = packed_df.collect()
    assert sorted_rows(chunk[:5] for chunk in chunks) == sorted_rows(
        expected_pieces(rows, tokenizer_path, 512)
    )
    sequences = {
        row.sequence_id: row.token_ids
        for row in assemble_sequences(packed_df).collect()
    }
    assert count_contiguous_sequences(
        [(c.sequence_id, c.offset, c.length) for c in chunks], 512
    ) == len(sequences)
    assert all(
        sequences[c.sequence_id][4 * c.offset : 4 * (c.offset + c.length)]
        == c.token_ids
        for c in chunks
    )


def test_empty_table(spark, tokenizer_path):
    assert (
        pack_chunks(
            chunk_documents(make_documents(spark, []), tokenizer_path)
        ).collect()
        == []
    )


def test_rejects_oversized_and_null_length_chunks(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_chunks(
            spark.createDataFrame(
                [(1, 0, 9), (2, 0, None)], "doc_id long, piece int, length long"
            ),
            8,
        )


def test_job_packs_sample_near_optimally(spark, data_dir, sample_rows, tokenizer_path):
    chunks = jobs.sequence_packing(spark, data_dir).collect()
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in expected_pieces(sample_rows, tokenizer_path, 2_048)
    ]
    assert sorted_rows(chunk[:5] for chunk in chunks) == sorted_rows(expected)
    num_sequences = count_contiguous_sequences(
        [(c.sequence_id, c.offset, c.length) for c in chunks], 2_048
    )
    assert num_sequences <= 1.005 * math.ceil(
        sum(chunk.length for chunk in chunks) / 2_048
    )
