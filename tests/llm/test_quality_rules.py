"""Tests for word statistics, the Kneser-Ney language model and perplexity thresholds."""

import math
import random
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    make_documents,
    lowercase_words,
    edge_case_rows,
    random_text,
)
from tests.shuffles import collect_shuffle_metrics
from wickline.llm import jobs, kneser_ney
from wickline.llm.definitions import WORD_STATISTICS_SQL
from wickline.llm.kneser_ney import KneserNeyModel, train_kneser_ney
from wickline.llm.quality_rules import QualityRules, evaluate_quality
from wickline.llm.texts import TextArray
from wickline.session import session_setting


def zipf_text(seed: int, num_words: int, vocab_size: int, prefix: str = "w") -> str:
    ranks = range(1, vocab_size + 1)
    return " ".join(
        f"{prefix}{rank}"
        for rank in random.Random(seed).choices(
            ranks, [1 / r for r in ranks], k=num_words
        )
    )


def reference_perplexities(corpus: list[str], texts: list[str]) -> list[float]:
    def extract_trigrams(text):
        tokens = [None, None, *lowercase_words(text), None]
        return list(zip(tokens, tokens[1:], tokens[2:]))

    counts = {
        3: Counter(trigram for text in corpus for trigram in extract_trigrams(text))
    }
    for order in (2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])
    discounts = {}
    counts_by_context = defaultdict(list)
    for order, ngram_counts in counts.items():
        n = Counter(ngram_counts.values())
        discounts[order] = [
            0,
            *(
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ),
        ]
        for ngram, count in ngram_counts.items():
            counts_by_context[ngram[:-1]].append(count)

    def compute_probability(ngram):
        if not ngram:
            return 1 / (len(counts[1]) + 1)
        context_counts = counts_by_context[ngram[:-1]]
        count = counts[len(ngram)][ngram]
        discount = discounts[len(ngram)]
        if not context_counts:
            return compute_probability(ngram[1:])
        backoff_mass = sum(discount[min(c, 3)] for c in context_counts)
        return (
            count
            - discount[min(count, 3)]
            + backoff_mass * compute_probability(ngram[1:])
        ) / sum(context_counts)

    return [
        math.exp(
            -np.mean(
                [
                    math.log(compute_probability(trigram))
                    for trigram in extract_trigrams(text)
                ]
            )
        )
        for text in texts
    ]


def perplexities(spark, model: KneserNeyModel, texts: list[str]) -> list[float]:
    scored_df = model.perplexities(make_documents(spark, list(enumerate(texts))))
    return [row.perplexity for row in sorted(scored_df.collect())]


@pytest.mark.parametrize(
    "broadcast_entries", [kneser_ney.MAX_BROADCAST_ENTRIES, 300, 0]
)
def test_unpruned_model_matches_reference_implementation(
    spark, monkeypatch, broadcast_entries
):
    monkeypatch.setattr(kneser_ney, "MAX_BROADCAST_ENTRIES", broadcast_entries)
    if not broadcast_entries:
        monkeypatch.setattr(kneser_ney, "PASS_BYTES", 6_000)
        monkeypatch.setattr(kneser_ney, "PASS_LOOKUPS", 12_000)
    corpus = ["", *(zipf_text(seed, 80, 400) for seed in range(50))]
    model = train_kneser_ney(
        make_documents(spark, list(enumerate(corpus))), min_count=1
    )
    texts = [*corpus[:4], zipf_text(99, 60, 600), "W1 never seen"]
    assert len(model.common) <= broadcast_entries
    assert perplexities(spark, model, texts) == pytest.approx(
        reference_perplexities(corpus, texts), rel=1e-5
    )


def test_pruned_model_probabilities_sum_to_one(spark, monkeypatch):
    corpus = [zipf_text(seed, 80, 400) for seed in range(100)]
    model = train_kneser_ney(
        make_documents(spark, list(enumerate(corpus))), min_count=9
    )
    next_words = ["", "unknown", *set(" ".join(corpus).split())]
    assert len(next_words) < len(model.common) <= len(next_words) + 1_000
    log_probs = []
    original_log_probs = kneser_ney._log_chances
    monkeypatch.setattr(
        kneser_ney,
        "_log_chances",
        lambda terms: log_probs.append(original_log_probs(terms)) or log_probs[-1],
    )
    for context in ("", "w1", "w1 w1", "w1 w2", "w2 unknown"):
        token_counts, *_ = model.common.partial_scores(
            TextArray.of(pa.array([f"{context} {word}" for word in next_words]))
        )
        next_word_indices = (
            np.cumsum(token_counts) - token_counts + len(context.split())
        )
        assert np.exp(log_probs[-1][next_word_indices]).sum() == pytest.approx(
            1, abs=1e-5
        )


def test_scores_are_independent_of_counting_and_broadcast_settings(spark, monkeypatch):
    texts = ["", "w1", *(zipf_text(seed, 80, 400) for seed in range(50))]
    corpus = make_documents(spark, list(enumerate([*texts, "", ""])))
    expected = perplexities(spark, train_kneser_ney(corpus, min_count=3), texts)
    for name, value in {
        "SAMPLED_SHARE": 1.0,
        "CROWDED_TOKENS": 20,
        "MAX_BROADCAST_ENTRIES": 100,
    }.items():
        monkeypatch.setattr(kneser_ney, name, value)
    assert perplexities(
        spark, train_kneser_ney(corpus, min_count=3), texts
    ) == pytest.approx(expected, rel=1e-9)


def test_frequent_words_are_not_shuffled_as_hashes(spark, monkeypatch):
    pass_dfs, original_count = [], kneser_ney._counted
    monkeypatch.setattr(
        kneser_ney,
        "_counted",
        lambda *args: pass_dfs.append(original_count(*args)) or pass_dfs[-1],
    )
    num_texts, num_words = 1_000, 400
    train_kneser_ney(
        make_documents(
            spark, [(n, zipf_text(n, num_words, 1_000)) for n in range(num_texts)]
        )
    )
    assert (
        0
        < sum(
            shuffle.size for df in pass_dfs for shuffle in collect_shuffle_metrics(df)
        )
        < 7 * num_texts * num_words
    )


def test_edge_case_results_are_independent_of_dictionary_and_broadcast_settings(
    spark, monkeypatch
):
    rows = [*edge_case_rows(), *((n, zipf_text(n, 80, 400)) for n in range(50))]
    corpus = make_documents(spark, rows + rows)
    monkeypatch.setattr(kneser_ney, "SAMPLED_SHARE", 0.0)
    expected = evaluate_quality(corpus).toArrow()
    for name, value in {
        "SAMPLED_SHARE": 1.0,
        "MAX_NUMBERED_WORDS": 100,
        "MAX_BROADCAST_ENTRIES": 100,
    }.items():
        monkeypatch.setattr(kneser_ney, name, value)
    assert_same_rows(evaluate_quality(corpus).toArrow(), expected)


@pytest.mark.parametrize("frequent", [1, 40_000, kneser_ney.MAX_NUMBERED_WORDS + 1])
def test_word_dictionary_encoding_round_trips(frequent):
    hashes = TextArray.of(pa.array([f"w{n}" for n in range(70_000)])).words().hashes
    words = np.random.default_rng(0).permutation(np.tile(hashes, 2))
    dictionary = kneser_ney.WordDictionary(hashes[:frequent])
    encoded_columns = dictionary.encoded(words, np.array([0, 1, 500, len(words)]))
    assert np.array_equal(dictionary.decoded(*encoded_columns), words)
    assert np.array_equal(
        dictionary.decoded(*(column[1:2] for column in encoded_columns)), words[1:500]
    )


def test_scoring_does_not_shuffle_rare_entries(spark, monkeypatch):
    monkeypatch.setattr(kneser_ney, "MAX_BROADCAST_ENTRIES", 0)
    model = train_kneser_ney(
        make_documents(spark, [(n, zipf_text(n, 200, 2_000)) for n in range(100)]),
        min_count=1,
    )
    shuffles, original_write = [], kneser_ney.written
    monkeypatch.setattr(
        kneser_ney,
        "written",
        lambda df: shuffles.extend(collect_shuffle_metrics(df)) or original_write(df),
    )
    expected = perplexities(spark, model, ["w1 w2 w3"])
    assert 0 < sum(shuffle.size for shuffle in shuffles) < model.rare.count()
    with session_setting(spark, "spark.sql.unionOutputPartitioning", "false"):
        assert perplexities(spark, model, ["w1 w2 w3"]) == pytest.approx(
            expected, rel=1e-9
        )


def test_each_ngram_has_one_entry_and_one_lookup(spark, monkeypatch):
    monkeypatch.setattr(kneser_ney, "MAX_BROADCAST_ENTRIES", 0)
    model = train_kneser_ney(
        make_documents(spark, [(n, "uno dos tres") for n in range(5)])
    )
    (num_tokens,), *_, lookups = model.common.partial_scores(
        TextArray.of(pa.array(["uno dos tres"]))
    )
    assert len(lookups.flatten()) == model.rare.count() == 3 * num_tokens


def test_skips_lookups_for_ngrams_with_unknown_words(monkeypatch):
    weights = np.array([0.5], np.float32)
    boundary_only_table = pa.table(
        {"key": [int(kneser_ney.BOUNDARY_HASH)], "share": weights, "backoff": weights}
    )
    frequent_entries = kneser_ney.FrequentEntries(
        boundary_only_table,
        np.zeros(1, np.uint64),
        unknown_chance=0.25,
        start_backoff=1.0,
    )
    lookup_keys = []
    original_may_be_rare = frequent_entries._may_be_rare
    monkeypatch.setattr(
        frequent_entries,
        "_may_be_rare",
        lambda keys: lookup_keys.extend(keys) or original_may_be_rare(keys),
    )
    texts = TextArray.of(pa.array(["uno dos tres"]))
    _, (log_prob,), _ = frequent_entries.partial_scores(texts)
    assert lookup_keys == texts.words().hashes.tolist()
    assert log_prob == pytest.approx(math.log(0.5 * 0.25**3 * 0.5))


def test_training_scans_large_corpus_at_most_six_times(spark, monkeypatch):
    monkeypatch.setattr(kneser_ney, "PASS_BYTES", 1)
    scan_count = spark.sparkContext.accumulator(0)

    def scan_corpus(_):
        scan_count.add(1)
        yield pa.record_batch({"text": ["uno dos tres"] * 5})

    model = train_kneser_ney(
        spark.range(0, 1, 1, 1).mapInArrow(scan_corpus, "text string")
    )
    assert len(model.common) == 12
    assert 0 < scan_count.value <= 6


def test_invalid_utf8_is_handled_consistently_in_training_and_scoring(spark):
    # The invalid UTF-8 byte 0xFF is synthetic test data.
    corpus = spark.range(5).selectExpr(
        "concat('uno ', CAST(X'FF' AS STRING), ' tres') AS text"
    )
    replacement_perplexity, unknown_perplexity = perplexities(
        spark, train_kneser_ney(corpus), ["uno \ufffd tres", "uno dos tres"]
    )
    assert 2 * replacement_perplexity < unknown_perplexity


def test_retains_minority_language_ngrams_in_skewed_corpus(spark):
    majority_df = spark.range(0, 2_600, 1, 4).selectExpr("repeat('a ', 10000) AS text")
    minority_df = make_documents(
        spark, [(n, "uno dos tres cuatro") for n in range(5)]
    ).select("text")
    model = train_kneser_ney(majority_df.union(minority_df))
    known_perplexity, reversed_perplexity = perplexities(
        spark, model, ["uno dos tres cuatro", "cuatro tres dos uno"]
    )
    assert 5 * known_perplexity < reversed_perplexity


def test_words_with_same_hash_prefix_do_not_collide(spark):
    words = [f"w{n}" for n in range(5_000)]
    words_by_prefix = defaultdict(list)
    for word, hash_prefix in zip(
        words, TextArray.of(pa.array(words)).words().hashes >> 44
    ):
        words_by_prefix[hash_prefix].append(word)
    known_word, unknown_word = max(words_by_prefix.values(), key=len)[:2]
    model = train_kneser_ney(make_documents(spark, [(n, known_word) for n in range(5)]))
    known_perplexity, unknown_perplexity, other_perplexity = perplexities(
        spark, model, [known_word, unknown_word, "other"]
    )
    assert known_perplexity < unknown_perplexity == other_perplexity


def test_bigram_is_not_split_across_buckets(monkeypatch):
    monkeypatch.setattr(kneser_ney, "POOLED_TRIGRAMS", 2)
    table = pa.table(
        {
            "first": [7, 8, 7, 9, 7],
            "second": [2] * 5,
            "third": [3, 3, 3, 3, 4],
            "n": [1] * 5,
        }
    )
    buckets = kneser_ney._sum_trigrams_by_bucket(table.to_batches(max_chunksize=1))
    assert [sorted(counts) for *_, counts in buckets if len(counts)] == [[1, 1, 2], [1]]


def test_perplexity_thresholds_are_per_language(spark):
    rows = [(n, zipf_text(n, 300, 40, "a"), "plain") for n in range(100)]
    rows += [(n, zipf_text(n, 300, 3_000, "b"), "rich") for n in range(100, 200)]
    rows += [
        (200, random_text(1, 300), "rich"),
        (201, zipf_text(201, 300, 3_000, "b"), "plain"),
    ]
    rows += [(202, zipf_text(202, 100, 40, "a"), "rich")]
    corpus = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    results = evaluate_quality(corpus, QualityRules(max_repeat_percent=100)).collect()
    assert {
        row.doc_id: row.perplexity > row.max_perplexity
        for row in results
        if not row.kept
    } == {
        200: True,
        201: True,
        202: False,
    }


def test_handles_edge_case_rows(spark):
    corpus = make_documents(
        spark,
        [
            *edge_case_rows(),
            (20, "go on " * 40),
            (21, random_text(1, 49)),
            (22, random_text(2, 50)),
        ],
        clashing=True,
    )
    expected = pa.table(
        duckdb.connect()
        .register("documents", corpus.toArrow())
        .sql(WORD_STATISTICS_SQL)
    )
    actual = evaluate_quality(corpus).toArrow()
    assert_same_rows(actual.select(expected.column_names), expected)
    for row in actual.to_pylist():
        assert math.isfinite(row["perplexity"]) and row["kept"] in (
            False,
            not row["base_failed"],
        )


def test_handles_empty_input(spark):
    assert evaluate_quality(make_documents(spark, [])).collect() == []


def test_job_matches_reference_sql_and_keeps_high_quality_documents(
    spark, data_dir, sample_sql
):
    actual = jobs.quality_rules(spark, data_dir).toArrow()
    expected = sample_sql(WORD_STATISTICS_SQL)
    assert_same_rows(actual.select(expected.column_names), expected)
    labelled_pdf = (
        actual.to_pandas()
        .query("not base_failed")
        .merge(sample_sql("FROM labels").to_pandas())
    )
    keep_rate = labelled_pdf.groupby("quality")["kept"].mean()
    assert keep_rate[1] > 0.97 and keep_rate[0] < 0.6
