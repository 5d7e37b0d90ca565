"""Tests for exact deduplication against a reference that groups by the full normalized text."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from tests.comparison import assert_same_rows
from tests.llm.corpus import make_documents, sorted_rows, edge_case_rows, random_text
from wickline.llm import exact_dedup, jobs
from wickline.llm.definitions import EXACT_DUPLICATES_SQL
from wickline.llm.exact_dedup import find_exact_duplicates


def reference_exact_duplicates(rows):
    normalized_texts = [
        re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for _, text in rows
    ]
    for (doc_id, _), text in zip(rows, normalized_texts):
        member_ids = [
            other_id
            for (other_id, _), other_text in zip(rows, normalized_texts)
            if other_text == text
        ]
        keep_id = min(
            (other_id for other_id in member_ids if other_id is not None), default=None
        )
        yield doc_id, keep_id, len(member_ids), doc_id == keep_id, hashlib.sha256(
            text.encode()
        ).hexdigest()


def test_edge_case_rows_match_reference(spark):
    rows = [
        *edge_case_rows(),
        (20, random_text(6, 30_000).replace(" ", " \n")),
        (21, random_text(6, 30_000) + "x"),
    ]
    rows += [(22, " "), (23, " One"), (7, "x" * 70_000)]
    result = find_exact_duplicates(
        make_documents(spark, rows, clashing=True), block_bytes=30_000
    )
    assert sorted_rows(result) == sorted_rows(reference_exact_duplicates(rows))


@pytest.mark.parametrize("colliding", [False, True])
def test_handles_skewed_blocks_and_hash_collisions(spark, monkeypatch, colliding):
    monkeypatch.setattr(exact_dedup, "COPIES_PER_SHARD", 3)
    if colliding:
        monkeypatch.setattr(
            F, "xxhash64", lambda *columns: pmod(F.hash(*columns), 2).cast("long")
        )
    texts = [
        "ab",
        "abab",
        "ababab",
        "abababab",
        "abba",
        "baab",
        "aba",
        "éé",
        "aéé",
        *["ababa"] * 40,
    ]
    rows = list(enumerate(texts * 2))
    assert sorted_rows(
        find_exact_duplicates(make_documents(spark, rows), block_bytes=2)
    ) == sorted_rows(reference_exact_duplicates(rows))


def test_empty_table(spark):
    assert find_exact_duplicates(make_documents(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, data_dir, sample_sql):
    assert_same_rows(
        jobs.exact_dedup(spark, data_dir).toArrow(), sample_sql(EXACT_DUPLICATES_SQL)
    )
