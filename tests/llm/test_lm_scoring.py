"""Tests for the GRU language model and document scoring."""

import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    make_documents,
    lowercase_words,
    edge_case_rows,
    random_text,
)
from wickline.llm import jobs
from wickline.llm.arrays import sizes_to_offsets
from wickline.llm.definitions import UNIGRAM_SCORES_SQL
from wickline.llm.gru import END_SYMBOL, Gru
from wickline.llm.lm_scoring import score_documents, train_language_model

SMALL_GRU = Gru(hidden=3, classes=2, members=3, window=4)


def random_vector() -> np.ndarray:
    return np.random.default_rng(1).normal(
        0, 0.7, len(SMALL_GRU.initial_vector(np.ones(SMALL_GRU.symbols)))
    )


def reference_log_likelihood(params: np.ndarray, sequence: list[int]) -> float:
    weights = SMALL_GRU.weights(params)
    hidden_size = SMALL_GRU.hidden
    state = np.zeros(SMALL_GRU.hidden)
    total = 0.0
    for prev_symbol, symbol in zip([END_SYMBOL, *sequence], sequence):
        state = state * (prev_symbol != END_SYMBOL)
        input_proj = (
            weights.from_input @ weights.embedding[prev_symbol]
            + weights.gate_bias[:, 0]
        )
        hidden_proj = weights.from_state @ state
        update_gate, reset_gate = np.split(
            1 / (1 + np.exp(-(input_proj + hidden_proj)[: 2 * hidden_size])), 2
        )
        state = update_gate * state + (1 - update_gate) * np.tanh(
            input_proj[2 * hidden_size :] + reset_gate * hidden_proj[2 * hidden_size :]
        )
        class_id, member_id = divmod(symbol, SMALL_GRU.members)
        for matrix, target in (
            (weights.to_class, class_id),
            (weights.to_member[class_id], member_id),
        ):
            exp_logits = np.exp(matrix @ np.append(state, 1))
            total += math.log(exp_logits[target] / exp_logits.sum())
    return total


@pytest.mark.parametrize("window", [1, 4, 100])
def test_log_likelihood_is_independent_of_batching_and_window_size(window):
    rng = np.random.default_rng(2)
    params = random_vector()
    sequences = [
        [*rng.integers(1, SMALL_GRU.symbols, size), END_SYMBOL]
        for size in (0, 30, 7, 7, 19, 1, 25, 12)
    ]
    symbols = np.concatenate(sequences).astype(np.uint16)
    offsets = sizes_to_offsets(list(map(len, sequences)))
    scores = replace(SMALL_GRU, window=window).log_likelihoods(params, symbols, offsets)
    assert scores == pytest.approx(
        [reference_log_likelihood(params, sequence) for sequence in sequences]
    )


def test_gradient_matches_finite_differences():
    params = random_vector()
    sequences = [[1, 4, END_SYMBOL, 2, 5], [3, 3, 1, 5, END_SYMBOL]]
    targets = np.array(sequences, np.uint16).T
    inputs = np.array(
        [[END_SYMBOL, *sequence[:-1]] for sequence in sequences], np.uint16
    ).T

    def loss(perturbed_params: np.ndarray) -> float:
        return (
            -sum(
                reference_log_likelihood(perturbed_params, sequence)
                for sequence in sequences
            )
            / targets.size
        )

    numerical_gradient = [
        (loss(params + delta) - loss(params - delta)) / 2e-6
        for delta in 1e-6 * np.eye(len(params))
    ]
    assert SMALL_GRU.gradient(params, inputs, targets, np.zeros((SMALL_GRU.hidden, 2)))[
        0
    ] == pytest.approx(numerical_gradient, abs=1e-7)


@pytest.mark.parametrize("max_frequent_words", [0, 300, 1 << 19])
def test_edge_case_counts_are_exact_for_any_broadcast_vocabulary_size(
    spark, max_frequent_words
):
    rows = edge_case_rows()
    model = train_language_model(
        make_documents(spark, rows[:9]),
        schedule=[],
        max_frequent_words=max_frequent_words,
    )
    docs = make_documents(spark, rows, clashing=True)
    scored = score_documents(docs.withColumn("original", docs.text), model).collect()
    counts = Counter(
        token for _, text in rows[:9] for token in [*lowercase_words(text), None]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    assert len(scored) == len(rows) and model.vocabulary.tokens == counts.total()
    for row in scored:
        token_counts = [
            counts[token] for token in [*lowercase_words(row.original), None]
        ]
        assert (row.n_tokens, row.n_known, row.key) == (
            len(token_counts),
            np.count_nonzero(token_counts),
            "other",
        )
        assert row.unigram_score == pytest.approx(
            sum(math.log10((count + 0.1) / smoothed_total) for count in token_counts),
            rel=1e-9,
        )
        # An untrained network predicts by frequency alone, so its three factors must multiply to the unigram probability.
        assert row.score == pytest.approx(row.unigram_score, rel=1e-3)


def test_model_learns_word_order(spark):
    cycle = random_text(1, 20).split()
    rows = [(n, " ".join((cycle * 12)[n % 20 :][:200])) for n in range(600)]
    model = train_language_model(make_documents(spark, rows))
    eval_df = make_documents(
        spark, [(0, " ".join(cycle * 3)), (1, " ".join(reversed(cycle * 3)))]
    )
    forward_row, reversed_row = (
        score_documents(eval_df, model).orderBy("doc_id").collect()
    )
    assert (
        forward_row.score > forward_row.unigram_score / 3
        and reversed_row.score < reversed_row.unigram_score
    )


def test_empty_tables(spark):
    model = train_language_model(make_documents(spark, []))
    assert score_documents(make_documents(spark, []), model).collect() == []
    row = score_documents(make_documents(spark, [(1, "all new")]), model).first()
    assert (row.n_tokens, row.n_known) == (3, 0) and math.isfinite(row.score)


def test_job_matches_reference_sql_and_beats_unigram_baseline_on_held_out_texts(
    spark, data_dir, sample_sql
):
    scored = jobs.language_model_scores(spark, data_dir).toArrow()
    assert_same_rows(scored.drop_columns("score"), sample_sql(UNIGRAM_SCORES_SQL))
    held_out_pdf = scored.to_pandas().query("held_out")
    assert (held_out_pdf.score > held_out_pdf.base_score).mean() > 0.9
