"""Tests for fuzzy line deduplication against a brute-force pairwise comparison."""

import re
import string
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    reference_components,
    make_documents,
    replace_random_words,
    sorted_rows,
    edge_case_rows,
    random_text,
)
from wickline.llm import jobs, linking
from wickline.llm.edit_distance import edit_distance, plainly_within_edits, within_edits
from wickline.llm.line_dedup import (
    MAX_DIFFERING_BITS,
    MIN_SIMILARITY_PERCENT,
    dedup_lines,
    signatures,
)
from wickline.llm.texts import TextArray
from wickline.operators import joins


def normal(line: str) -> str:
    return " ".join(
        re.findall(
            f"[^{re.escape(string.punctuation + string.whitespace)}]+", line.lower()
        )
    )


def brute_force_dedup_lines(rows):
    ordered_rows = sorted(
        dict.fromkeys(rows), key=lambda row: (row[0] is None, row[0] or 0)
    )
    occurrences = [
        (row, line_no, normal(line))
        for row in ordered_rows
        for line_no, line in enumerate((row[1] or "").split("\n"))
    ]
    distinct_lines = list(
        dict.fromkeys(normalized for _, _, normalized in occurrences if normalized)
    )
    signature_blocks = signatures(
        TextArray.of(pa.array([normalized + " " for normalized in distinct_lines]))
    ).view(np.uint32)

    def is_near_duplicate(i: int, j: int) -> bool:
        hamming_distances = np.bitwise_count(signature_blocks[i] ^ signature_blocks[j])
        is_candidate = (
            hamming_distances.min() == 0
            and hamming_distances.sum() <= MAX_DIFFERING_BITS
        )
        max_length = max(len(distinct_lines[i]), len(distinct_lines[j]))
        return (
            is_candidate
            and 100 * edit_distance(distinct_lines[i], distinct_lines[j])
            <= (100 - MIN_SIMILARITY_PERCENT) * max_length
        )

    edges = [
        pair
        for pair in combinations(range(len(distinct_lines)), 2)
        if is_near_duplicate(*pair)
    ]
    component_by_line = dict(
        zip(distinct_lines, reference_components(len(distinct_lines), edges))
    )
    first_seen = {}
    removed = {
        (row, line_no)
        for row, line_no, normalized in occurrences
        if normalized
        and first_seen.setdefault(component_by_line[normalized], (row, line_no))
        != (row, line_no)
    }
    for row in rows:
        lines = (row[1] or "").split("\n")
        text = row[1] and "\n".join(
            line for line_no, line in enumerate(lines) if (row, line_no) not in removed
        )
        yield row[0], text, len(lines), [
            line_no for line_no in range(len(lines)) if (row, line_no) in removed
        ]


def run_line_dedup(spark, rows):
    return dedup_lines(make_documents(spark, rows, clashing=True)).select(
        "doc_id", "text", "n_lines", "removed_lines"
    )


@settings(deadline=None)
@given(st.text("abé", max_size=80), st.text("abé", max_size=80))
def test_edit_distance_matches_dynamic_programming_reference(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    assert edit_distance(left, right) == row[-1]
    assert within_edits(left, right, row[-1]) and not within_edits(
        left, right, row[-1] - 1
    )


@settings(deadline=None, max_examples=1_000)
@given(st.text("ab ", max_size=60), st.text("ab ", max_size=60))
def test_word_alignment_never_underestimates_edit_distance(left, right):
    assert not plainly_within_edits(left, right, edit_distance(left, right) - 1)


def test_word_alignment_handles_substitutions_insertions_and_deletions():
    assert plainly_within_edits(
        "one two three four five six", "zero one too three five six", 11
    )


def test_edge_case_rows_match_brute_force(spark):
    rows = [*edge_case_rows(), (20, "É, B!  c\n---\né b c\n---")]
    rows += [
        (19, random_text(1, 3_000)),
        (21, replace_random_words(random_text(1, 3_000), 1, 3)),
    ]
    result = sorted_rows(run_line_dedup(spark, rows))
    assert result == sorted_rows(brute_force_dedup_lines(rows))
    assert (20, "É, B!  c\n---\n---", 4, [2]) in result and (21, "", 1, [0]) in result


def test_many_near_duplicates_match_brute_force_with_small_tiles(spark, monkeypatch):
    monkeypatch.setattr(linking, "MAX_TILE_ITEMS", 4)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    footer = random_text(1, 70)
    reversed_footer = " ".join(reversed(footer.split()))
    rows = [
        (
            n,
            f"{random_text(100 + n, 20)}\n{replace_random_words(footer, n, 1 + n % 3)}\nHome | About",
        )
        for n in range(60)
    ]
    rows += [(60, footer), (61, reversed_footer), (62, reversed_footer + " x")]
    result = sorted_rows(run_line_dedup(spark, rows))
    assert result == sorted_rows(brute_force_dedup_lines(rows))
    assert (61, reversed_footer, 1, []) in result
    assert sum(1 in removed for *_, removed in result) > 30


def candidate_recall(left_lines, right_lines) -> float:
    left_blocks, right_blocks = (
        signatures(TextArray.of(pa.array(lines))).view(np.uint32)
        for lines in (left_lines, right_lines)
    )
    hamming_distances = np.bitwise_count(left_blocks ^ right_blocks)
    return (
        (hamming_distances.min(axis=1) == 0)
        & (hamming_distances.sum(axis=1) <= MAX_DIFFERING_BITS)
    ).mean()


@pytest.mark.parametrize(
    "words, edits, least",
    [(10, 1, 0.8), (20, 1, 0.95), (100, 5, 0.95), (1_000, 50, 0.95)],
)
def test_candidate_recall_is_high_across_line_lengths_without_false_positives(
    words, edits, least
):
    lines = [random_text(seed, words) for seed in range(300)]
    assert (
        candidate_recall(
            lines,
            [
                replace_random_words(line, seed, edits)
                for seed, line in enumerate(lines)
            ],
        )
        > least
    )
    assert candidate_recall(lines[1:], lines[:-1]) == 0


def test_candidate_recall_is_high_for_typos_in_lines_without_spaces():
    code_points = np.random.default_rng(0).integers(
        ord("一"), ord("一") + 2_000, (300, 40)
    )
    lines = ["".join(map(chr, line)) for line in code_points]
    assert (
        candidate_recall(lines, [line[:20] + "字" + line[21:] for line in lines]) > 0.95
    )


@settings(deadline=None)
@given(st.lists(st.text("ab é", min_size=1, max_size=20), min_size=1, max_size=8))
def test_signature_is_independent_of_other_lines_in_batch(lines):
    unbatched_signatures = [
        signatures(TextArray.of(pa.array([line])))[0] for line in lines
    ]
    assert np.array_equal(
        signatures(TextArray.of(pa.array(lines))), unbatched_signatures
    )


def test_empty_table(spark):
    assert run_line_dedup(spark, []).collect() == []


def reference_similar_pairs(lines: list[str]):
    """Yield pairs within the edit limit that are short or share half their words. `lines` must be longest first."""
    word_sets = [set(line.split()) for line in lines]
    for i, line in enumerate(lines):
        max_edits = len(line) * (100 - MIN_SIMILARITY_PERCENT) // 100
        for j, other in enumerate(lines[i + 1 :], i + 1):
            if len(other) < len(line) - max_edits:
                break
            is_candidate = len(word_sets[i]) < 5 or 2 * len(
                word_sets[i] & word_sets[j]
            ) >= len(word_sets[i])
            if is_candidate and edit_distance(line, other) <= max_edits:
                yield i, j


def test_job_removes_at_least_90_percent_of_near_duplicates_and_no_unique_lines(
    spark, data_dir, sample_rows
):
    result = jobs.line_dedup(spark, data_dir).collect()
    input_lines = {
        normal(line) for _, text in sample_rows for line in text.split("\n")
    } - {""}
    output_lines = [
        normalized
        for row in result
        for line in row.text.split("\n")
        if (normalized := normal(line))
    ]
    assert len(result) == len(sample_rows)
    assert len(output_lines) == len(set(output_lines)) < len(input_lines)

    sorted_lines = sorted(input_lines, key=len, reverse=True)
    pairs = list(reference_similar_pairs(sorted_lines))
    removed = input_lines.difference(output_lines)
    num_duplicates = len(sorted_lines) - len(
        set(reference_components(len(sorted_lines), pairs))
    )
    assert removed <= {sorted_lines[i] for pair in pairs for i in pair}
    assert 0.9 * num_duplicates <= len(removed) <= num_duplicates
