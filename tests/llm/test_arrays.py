"""Tests for the array helpers shared by all corpus operators."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import words_of
from wickline.llm import shards
from wickline.llm.arrays import SortedHashTable, pack_byte_ngrams, group_hashes
from wickline.llm.shards import BUNDLE_SCHEMA, encode_bundles, map_shards
from wickline.llm.texts import TextArray, map_batches

KEYS = st.integers(0, 2**64 - 1)


@settings(deadline=None)
@given(st.lists(st.none() | st.text("ab \n\x0b\x00\x1cé", max_size=40)))
def test_words_are_split_per_text_and_hashed_by_content(texts):
    batch = TextArray.of(pa.array(["skipped", *texts], pa.string()).slice(1))
    words = batch.words()
    tokens = [
        batch.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]
    assert [
        tokens[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ] == list(map(words_of, texts))
    assert (
        len(set(zip(tokens, words.hashes)))
        == len(set(tokens))
        == len(set(words.hashes))
    )
    assert [text for sub_batch in batch.runs(16) for text in sub_batch] == [
        (text or "").encode() for text in texts
    ]


@settings(deadline=None)
@given(st.lists(KEYS | st.integers(0, 7) | st.integers(2**64 - 8, 2**64 - 1)))
def test_group_hashes_separates_keys_differing_only_in_low_bits(keys):
    order, offsets = group_hashes(np.array(keys, np.uint64))
    assert sorted(order) == list(range(len(keys)))
    groups = [
        [keys[i] for i in order[start:end]] for start, end in zip(offsets, offsets[1:])
    ]
    assert groups == [[key] * keys.count(key) for key in sorted(set(keys))]


@settings(deadline=None)
@given(st.lists(st.binary(max_size=12)), st.integers(1, 8))
def test_byte_ngrams_do_not_cross_text_boundaries(texts, width):
    batch = TextArray.of(pa.array(texts, pa.binary()))
    expected = [
        int.from_bytes(text[i : i + width], "little")
        for text in texts
        for i in range(len(text))
    ]
    assert pack_byte_ngrams(batch.data, batch.offsets, width).tolist() == expected


@settings(deadline=None)
@given(st.dictionaries(KEYS, st.integers(0, 99)), st.lists(KEYS))
def test_sorted_hash_table_matches_dict_lookup(entries, extra_keys):
    table = SortedHashTable(
        np.array(list(entries), np.uint64),
        np.array(list(entries.values()), np.int64),
        -1,
    )
    lookup_keys = [*entries, *extra_keys]
    assert table[np.array(lookup_keys, np.uint64)].tolist() == [
        entries.get(key, -1) for key in lookup_keys
    ]


@pytest.mark.parametrize("direct_shards", [7, 2])
def test_bundles_route_every_entry_to_its_shard(spark, monkeypatch, direct_shards):
    monkeypatch.setattr(shards, "MAX_DIRECT_SHARDS", direct_shards)

    def encode_batches(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            yield encode_bundles(7, ids % 7, ids * -(2**55), ids)

    def check_shard(scaled_ids, ids):
        return [[ids, (scaled_ids == ids * -(2**55)) & (ids % 7 == ids[0] % 7)]]

    result_df = map_shards(
        map_batches(spark.range(0, 999, 1, 3), encode_batches, BUNDLE_SCHEMA),
        7,
        check_shard,
        "id long, intact boolean",
    )
    assert sorted(result_df.collect()) == [(row_id, True) for row_id in range(999)]
