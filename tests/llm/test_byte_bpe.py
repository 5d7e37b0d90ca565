"""Tests for byte-level BPE, using the pretokenization regex and tiktoken as references."""

import hashlib

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import make_documents, sorted_rows, edge_case_rows
from wickline.llm import jobs
from wickline.llm.byte_bpe import PairMerger, decode, encode, read_ranks
from wickline.llm.pretokenizer import Pretokenizer
from wickline.llm.texts import TextArray
from wickline.llm.token_cache import resolve_tokenizer_path

PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(resolve_tokenizer_path(jobs.BYTE_RANKS_FILE))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "expected",
        pat_str=PRETOKENIZE_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


def test_pretokenizer_matches_regex():
    pretokenizer = Pretokenizer()

    @settings(max_examples=1_000, deadline=None)
    @given(st.lists(st.text("''  \n\u00a0srevlldS1½!é漢🙂", max_size=12), max_size=4))
    def check(texts):
        pretokens = pretokenizer.slices(TextArray.of(pa.array(texts, pa.string())))
        assert [pretoken.decode() for pretoken in pretokens] == [
            pretoken
            for text in texts
            for pretoken in regex.findall(PRETOKENIZE_PATTERN, text)
        ]

    check()


def test_merges_match_tiktoken_for_short_and_long_pretokens(ranks):
    merger = PairMerger(ranks)
    unsplit_encoding = tiktoken.Encoding(
        "unsplit", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
    )

    @settings(deadline=None)
    @given(
        st.lists(
            st.text("aaaehnrst =é", min_size=1) | st.text("aen=", min_size=50),
            max_size=8,
        )
    )
    def check(pretokens):
        merged = merger.merge([pretoken.encode() for pretoken in pretokens])
        assert [np.frombuffer(ids, "<u4").tolist() for ids in merged] == list(
            map(unsplit_encoding.encode_ordinary, pretokens)
        )

    check()


def test_edge_case_rows_round_trip_with_correct_offsets(spark, ranks, library):
    unicode_sample = "".join(
        f"{chr(code_point)}a"
        for code_point in range(0, 0x32000, 7)
        if not 0xD800 <= code_point < 0xE000
    )
    rows = [*edge_case_rows(), (20, unicode_sample), (21, " " * 5_000 + "end")]
    result = decode(
        encode(make_documents(spark, rows, clashing=True), ranks), ranks
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        ids = library.encode_ordinary(row.text or "")
        offsets = np.cumsum([0, *map(len, library.decode_tokens_bytes(ids))])
        assert (np.frombuffer(row.token_ids, "<u4").tolist(), row.n_tokens) == (
            ids,
            len(ids),
        )
        assert np.frombuffer(row.token_offsets, "<u4").tolist() == offsets[:-1].tolist()
        assert row.decoded == (row.text or "").encode()


def test_null_and_unknown_ids_decode_to_empty_bytes(spark, ranks):
    df = spark.createDataFrame(
        [(None,), (np.array([2**31, ranks[b"a"]], "<u4").tobytes(),)],
        "token_ids binary",
    )
    assert [row.decoded for row in decode(df, ranks).collect()] == [b"", b"a"]


def test_empty_table(spark, ranks):
    assert encode(make_documents(spark, []), ranks, round_trip=True).collect() == []


def test_job_reports_digests(spark, data_dir, sample_rows, library):
    def compute_count_and_digests(text: str) -> tuple:
        ids = np.array(library.encode_ordinary(text), "<u4")
        return (
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    expected = [
        (doc_id, *compute_count_and_digests(text)) for doc_id, text in sample_rows
    ]
    assert sorted_rows(jobs.bpe_round_trip(spark, data_dir)) == sorted_rows(expected)
