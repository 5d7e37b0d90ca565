"""Tests for the Jaccard similarity join on shingles against a brute-force pairwise comparison."""

from itertools import combinations

import numpy as np
import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    reference_components,
    make_documents,
    replace_random_words,
    sorted_rows,
    lowercase_words,
    edge_case_rows,
    random_text,
)
from wickline.llm import jobs, linking
from wickline.llm.count_tree import CountTree, meets_jaccard_threshold
from wickline.llm.definitions import SHINGLE_GROUPS_SQL
from wickline.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from wickline.operators import joins


@pytest.fixture
def tiny_tiles(monkeypatch):
    monkeypatch.setattr(linking, "MAX_TILE_ITEMS", 4)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)


def reference_shingles(text: str | None) -> frozenset:
    words = lowercase_words(text)
    return frozenset(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def brute_force_similar_pairs(shingle_sets: list[frozenset]) -> list[tuple[int, int]]:
    pairs = combinations(enumerate(shingle_sets), 2)
    return [
        (i, j) for (i, a), (j, b) in pairs if a and 100 * len(a & b) >= 75 * len(a | b)
    ]


def brute_force_duplicate_groups(rows):
    shingle_sets = [reference_shingles(text) for _, text in rows]
    labels = reference_components(len(rows), brute_force_similar_pairs(shingle_sets))
    for (doc_id, _), shingles, label in zip(rows, shingle_sets, labels):
        member_ids = [
            other_id
            for (other_id, _), other_label in zip(rows, labels)
            if other_label == label and other_id is not None
        ]
        yield doc_id, len(shingles), min(member_ids, default=None)


def make_near_duplicate_rows():
    """Build variants above and below the threshold, a chain of overlapping windows, and texts with a common prefix."""
    base_text = random_text(1, 120)
    source_words = random_text(2, 600).split()
    texts = [replace_random_words(base_text, seed, 1 + seed % 4) for seed in range(60)]
    texts += [
        " ".join(source_words[start : start + 100])
        for start in (*range(0, 200, 11), *range(220, 400, 14))
    ]
    texts += [
        random_text(3, 60) + " " + random_text(seed, seed - 98)
        for seed in range(100, 130)
    ]
    return list(enumerate(texts + texts[:5]))


def test_edge_case_rows_match_brute_force(spark):
    words = random_text(20, 104).split()
    rows = [
        *edge_case_rows(),
        (19, replace_random_words(random_text(6, 30_000), 1, 100)),
        (23, random_text(8, 80).upper()),
    ]
    rows += [
        (20, " ".join(words)),
        (21, " ".join(words[:79])),
        (22, " ".join(words[26:])),
    ]
    result = sorted_rows(
        find_near_duplicate_groups(make_documents(spark, rows, clashing=True))
    )
    assert result == sorted_rows(brute_force_duplicate_groups(rows))
    assert {(21, 75, 20), (22, 74, 22)} <= set(result)


def test_tiling_preserves_connected_components(spark, tiny_tiles):
    assert sorted_rows(
        find_near_duplicate_groups(make_documents(spark, make_near_duplicate_rows()))
    ) == sorted_rows(brute_force_duplicate_groups(make_near_duplicate_rows()))


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, tiny_tiles):
    shingle_sets = [reference_shingles(text) for _, text in make_near_duplicate_rows()]
    members_df, edges_df = find_similar_pairs(
        make_documents(spark, make_near_duplicate_rows())
    )
    assert sorted(members_df.collect()) == [
        (doc_id, shingle_sets.index(shingles))
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    assert sorted(
        tuple(sorted(edge)) for edge in edges_df.collect()
    ) == brute_force_similar_pairs(shingle_sets[:-5])


def test_keeps_one_row_per_group_with_all_columns(spark):
    text = random_text(1, 200)
    rows = [
        (5, text),
        (5, text),
        (7, replace_random_words(text, 1, 1)),
        (None, text),
        (7, "other"),
        (8, None),
        (9, ""),
    ]
    docs = make_documents(spark, rows, clashing=True)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted_rows(deduped_df.select("doc_id", "text")) == [
        (5, text),
        (7, "other"),
        (8, None),
        (9, ""),
    ]


def test_count_tree_search_matches_linear_scan():
    rng = np.random.default_rng(1)
    points = rng.poisson(2, (10, 40))[rng.integers(0, 10, 700)] + rng.poisson(
        0.4, (700, 40)
    )
    sizes = points.sum(axis=1)
    candidate_mask = rng.random(700) < 0.8
    tree = CountTree(points, sizes)
    for point, size in zip(points[:50], sizes):
        expected_mask = candidate_mask & meets_jaccard_threshold(
            np.minimum(points, point).sum(axis=1), size, sizes, 75
        )
        assert (
            sorted(tree.search(point, size, 75, candidate_mask))
            == np.flatnonzero(expected_mask).tolist()
        )


def test_empty_table(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, data_dir, sample_sql):
    assert_same_rows(
        jobs.jaccard_groups(spark, data_dir).toArrow(), sample_sql(SHINGLE_GROUPS_SQL)
    )
