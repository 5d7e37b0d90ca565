"""Logistic regression on hashed word n-grams, trained by FTRL-Proximal (McMahan et al., KDD 2013)."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, xxhash64

from wickline.llm.arrays import (
    GOLDEN_RATIO_64,
    count_keys,
    hash_windows,
    mix64,
    segment_ids,
    segment_sums,
)
from wickline.llm.texts import (
    TextArray,
    WordSpans,
    map_batches,
    make_text_udf,
    iter_text_chunks,
    sanitized_text,
)
from wickline.session import written

EXAMPLES_PER_LEARNER = 4_000
BIAS_FEATURE = 0


@dataclass(frozen=True)
class FtrlConfig:
    """Feature and FTRL hyperparameters. Features are n-grams of up to `order` words, hashed to `bits` bits."""

    order: int = 2
    bits: int = 18
    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the FTRL weights from each feature's adjusted gradient sum `z` and sum of squared gradients `n`."""
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def features(self, texts: TextArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sparse feature vectors of the texts as CSR indices, values and offsets.

        N-grams are built from both words and word shapes, which generalise to unseen words. Each value is the
        square root of the n-gram's relative frequency, so vectors have unit L2 norm excluding the bias.
        """
        words = texts.words()
        row_prefixes = np.arange(len(texts) + 1, dtype=np.uint64) << self.bits
        word_row_prefixes = row_prefixes[segment_ids(words.offsets)]
        keys = [row_prefixes[:-1] | BIAS_FEATURE]
        for tokens in (words.hashes, _shapes(texts, words)):
            for ngram_size in range(1, self.order + 1):
                hashes, is_complete = hash_windows(tokens, words.offsets, ngram_size)
                keys.append(
                    (
                        word_row_prefixes
                        | np.maximum(hashes >> 64 - self.bits, BIAS_FEATURE + 1)
                    )[is_complete]
                )
        keys, counts = count_keys(np.concatenate(keys))
        offsets = np.searchsorted(keys, row_prefixes)
        values = np.sqrt(
            counts / np.repeat(segment_sums(counts, offsets), np.diff(offsets))
        )
        values[offsets[:-1]] = 1.0
        return (keys & (1 << self.bits) - 1).view(np.int64), values, offsets


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier with `2 ** bits` feature weights, regardless of the training set size."""

    ftrl: FtrlConfig
    weights: np.ndarray

    def score(self) -> Column:
        """Return the probability that a row's `text` has label 1. Null or empty text is scored by the bias alone."""
        return make_text_udf(self._scores, "score double")(sanitized_text())["score"]

    def _scores(self, texts: TextArray) -> list[np.ndarray]:
        indices, values, offsets = self.ftrl.features(texts)
        return [
            _sigmoid(segment_sums(self.weights[indices] * values, offsets, np.float64))
        ]


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    ftrl: FtrlConfig = FtrlConfig(),
    epochs: int = 3,
    max_examples: int = 50_000,
) -> QualityModel:
    """Train a classifier on the documents labelled 0 or 1 in the `quality` column of `labels`.

    At most `max_examples` labelled ids are used, sampled by hash. In each epoch, every task trains on its partition
    from the shared state, and the states are then averaged. Null labels and ids are ignored, multiple labels for an id
    are averaged, and documents are deduplicated. With no training examples, all scores are 0.5.
    """
    targets = (
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg(avg("quality").alias("target"))
    )
    sampled = written(targets.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples))
    num_partitions = sampled.count() // EXAMPLES_PER_LEARNER + 1
    labelled = documents.select("doc_id", sanitized_text().alias("text")).join(
        broadcast(sampled), "doc_id"
    )
    shuffled = (
        labelled.repartition(num_partitions, "doc_id")
        .distinct()
        .sortWithinPartitions(xxhash64("doc_id"), "text")
    )
    examples = written(shuffled.select("text", "target"))

    state = np.zeros((2, 1 << ftrl.bits))
    for _ in range(epochs):
        train_fn = partial(_train_partition, ftrl, state)
        deltas = map_batches(
            examples,
            train_fn,
            "feature long, pull double, squares double, examples long",
        )
        totals = deltas.groupBy("feature").sum("pull", "squares", "examples").toArrow()
        features, z_delta, n_delta, example_counts = (
            column.to_numpy() for column in totals.columns
        )
        # Every task updates the bias, so the maximum count is the total number of examples.
        state[:, features] += np.stack([z_delta, n_delta]) / example_counts.max(
            initial=1
        )
    return QualityModel(ftrl, ftrl.weights(*state).astype(np.float32))


def _train_partition(
    ftrl: FtrlConfig, start: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[list[np.ndarray]]:
    """Run online FTRL updates over one partition and yield the state deltas, weighted by the number of examples."""
    z, n = state = start.copy()
    num_examples = 0
    for rows, texts in iter_text_chunks(batches):
        indices, values, offsets = ftrl.features(texts)
        for target, (row_start, row_end) in zip(
            rows["target"].to_pylist(), pairwise(offsets)
        ):
            row_indices = indices[row_start:row_end]
            row_values = values[row_start:row_end]
            n_old = n[row_indices]
            weights = ftrl.weights(z[row_indices], n_old)
            gradient = (_sigmoid(weights @ row_values) - target) * row_values
            n[row_indices] = n_new = n_old + gradient**2
            z[row_indices] += (
                gradient - (np.sqrt(n_new) - np.sqrt(n_old)) / ftrl.alpha * weights
            )
        num_examples += len(texts)
    updated_features = np.flatnonzero((state != start).any(axis=0))
    yield [
        updated_features,
        *(state - start)[:, updated_features] * num_examples,
        np.full(len(updated_features), num_examples),
    ]


def _shapes(texts: TextArray, words: WordSpans) -> np.ndarray:
    """Hash each word's shape: bucketed length, first and last character class, and whether it repeats the prior word."""
    char_classes = np.arange(256, dtype=np.uint64)
    for first, last in ("az", "AZ", "09", "\x80\xff"):
        char_classes[ord(first) : ord(last) + 1] = ord(first)
    is_repeat = np.append(words.hashes == np.roll(words.hashes, 1), False)
    is_repeat[words.offsets] = False
    length_bucket = np.minimum((words.ends - words.starts) >> 2, 5).view(np.uint64)
    boundary_classes = (
        char_classes[texts.data[words.starts]] << 8
        | char_classes[texts.data[words.ends - 1]]
    )
    return mix64(
        (boundary_classes << 4 | length_bucket << 1 | is_repeat[:-1]) + GOLDEN_RATIO_64
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
