"""Score whole documents with a recurrent language model trained on the corpus.

A word's probability is the product of three factors: its class given the hidden state, its symbol given the class,
and the word given its symbol. The most frequent words have dedicated symbols. All others share an out-of-vocabulary
(OOV) bucket chosen by prefix and suffix, and split its probability by their counts in the whole training corpus.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from wickline.llm.arrays import (
    GOLDEN_RATIO_64,
    SortedHashTable,
    count_keys,
    mix64,
    sizes_to_offsets,
    segment_sums,
)
from wickline.llm.gru import END_SYMBOL, Adam, Gru
from wickline.llm.texts import (
    TextArray,
    map_batches,
    coalesce_arrays,
    temp_column_name,
    make_text_udf,
    iter_text_chunks,
    sanitized_text,
)
from wickline.session import written

# Additive smoothing: added to every word count, and used as the count of an unknown word.
SMOOTHING = 0.1

# A token's key is the word hash with its low bits replaced by a hash of the word's first two bytes and last byte.
OOV_HASH_BITS = 8
OOV_BUCKETS = 1 << OOV_HASH_BITS
EOS_KEY = 0

COUNT_BUFFER_TOKENS = 4_000_000
TRAIN_BUFFER_TOKENS = 1 << 20

# Larger scoring chunks keep more batch lanes busy while the longest document is processed.
SCORING_CHUNK_BYTES = 1 << 24

# Training makes one pass over the corpus in rounds of (number of shards, learning rate). Early rounds are short, so
# that hidden units are aligned across tasks before the tasks train independently for long.
TRAINING_SCHEDULE = ((1, 0.02), (3, 0.01), (12, 0.005))


@dataclass(frozen=True)
class Vocabulary:
    """Word statistics sent to tasks. `places` maps frequent words to their rank and all others to `len(places)`."""

    tokens: int
    distinct: int
    least_frequent: int
    places: SortedHashTable
    counts: np.ndarray
    masses: np.ndarray

    def symbols(self, keys: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Return the network's symbol id for each token."""
        num_word_symbols = len(self.masses) - OOV_BUCKETS
        oov_symbols = num_word_symbols + (keys & OOV_BUCKETS - 1).astype(np.int32)
        return np.where(
            places < min(num_word_symbols, len(self.places)), places, oov_symbols
        ).astype(np.uint16)


@dataclass(frozen=True)
class LanguageModel:
    """A fixed-size network, a bounded vocabulary of frequent words, and the full word count table, `counts`."""

    network: Gru
    vector: np.ndarray
    vocabulary: Vocabulary
    counts: DataFrame


def train_language_model(
    documents: DataFrame,
    network: Gru = Gru(),
    schedule: Sequence[tuple[int, float]] = TRAINING_SCHEDULE,
    max_frequent_words: int = 1 << 19,
) -> LanguageModel:
    """Count the words in all documents and train the network for one epoch.

    In each round, every task trains on its partition from the shared weights and the results are averaged, so the
    model depends slightly on the partitioning. `max_frequent_words` only limits the vocabulary sent to tasks; other
    words are looked up with a join. Null text is treated as empty and duplicate rows are all counted. With empty
    input, every token is unknown.
    """
    if not OOV_BUCKETS < network.symbols <= 1 << 16:
        raise ValueError(
            f"The network needs more than {OOV_BUCKETS} symbols, and at most {1 << 16}"
        )
    texts = documents.select(sanitized_text().alias("text"))
    partial_counts = map_batches(texts, _count_tokens, "key long, count long")
    counts = written(partial_counts.groupBy("key").agg(F.sum("count").alias("count")))
    vocabulary = _build_vocabulary(
        counts, network.symbols - OOV_BUCKETS, max_frequent_words
    )

    vector = network.initial_vector(vocabulary.masses)
    first_shard = 0
    shard_id = pmod(xxhash64("text"), sum(num_shards for num_shards, _ in schedule))
    for num_shards, rate in schedule:
        train_fn = partial(_train_partition, network, vocabulary, vector, rate)
        round_texts = texts.filter(
            shard_id.between(first_shard, first_shard + num_shards - 1)
        )
        task_weights = map_batches(
            round_texts, train_fn, "at int, sum double, tokens long"
        )
        means = (
            task_weights.groupBy("at")
            .agg((F.sum("sum") / F.sum("tokens")).alias("mean"))
            .toArrow()
            .sort_by("at")
        )
        vector = (
            means["mean"].to_numpy().astype(np.float32) if means.num_rows else vector
        )
        first_shard += num_shards
    return LanguageModel(network, vector, vocabulary, counts)


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `n_tokens`, `n_known`, the model's `score` and `unigram_score` to each row, and drop `text`.

    Tokens are the ASCII-lowercased words plus one end-of-sequence (EOS) token. Scores are log10 probabilities of the
    whole text; the unigram score uses only the smoothed counts. Null or empty text is scored as a single EOS token.
    Rows are scored independently, and other columns pass through unless an output column overwrites them.
    """
    row_id_col = temp_column_name()
    stats_col = temp_column_name()
    correction_col = temp_column_name()
    schema = "tokens long, known long, log_counts double, log_shares double, rare array<long>"
    score_udf = make_text_udf(
        partial(_score_texts, model.network, model.vector, model.vocabulary),
        schema,
        SCORING_CHUNK_BYTES,
    )
    with_stats = documents.withColumns(
        {
            stats_col: score_udf(sanitized_text()),
            row_id_col: monotonically_increasing_id(),
        }
    )
    scored = written(with_stats.drop("text"))

    # The UDF scored rare words as unknown, so correct for their actual counts. These words are infrequent in the
    # training corpus, so none is a hot join key.
    rare_words = scored.select(row_id_col, explode(col(stats_col)["rare"]).alias("key"))
    log_count_delta = F.sum(log10(col("count") / SMOOTHING + 1)).alias("log_counts")
    rare_counts = rare_words.join(
        model.counts.filter(col("count") < model.vocabulary.least_frequent), "key"
    )
    corrections = rare_counts.groupBy(row_id_col).agg(
        struct(count("*").alias("known"), log_count_delta).alias(correction_col)
    )

    def apply_correction(field: str) -> Column:
        return col(stats_col)[field] + coalesce(col(correction_col)[field], lit(0))

    num_tokens = col(stats_col)["tokens"]
    log_counts = apply_correction("log_counts")
    smoothed_total = model.vocabulary.tokens + SMOOTHING * (
        model.vocabulary.distinct + 1
    )
    output_cols = {
        "n_tokens": num_tokens,
        "n_known": apply_correction("known"),
        "unigram_score": log_counts - num_tokens * math.log10(smoothed_total),
        "score": log_counts + col(stats_col)["log_shares"],
    }
    return (
        scored.join(corrections, row_id_col, "left")
        .withColumns(output_cols)
        .drop(row_id_col, stats_col, correction_col)
    )


def _token_keys(texts: TextArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the token keys, with an EOS key after each text's words, and the per-text offsets."""
    lowercased = texts.lower_ascii()
    words = lowercased.words()
    affix_positions = (
        words.starts,
        np.minimum(words.starts + 1, words.ends - 1),
        words.ends - 1,
    )
    first, second, last = (
        lowercased.data[pos].astype(np.uint64) for pos in affix_positions
    )
    affix_hash = (
        mix64((first << 16 | second << 8 | last) + GOLDEN_RATIO_64)
        >> 64 - OOV_HASH_BITS
    )
    keys = words.hashes >> OOV_HASH_BITS << OOV_HASH_BITS | affix_hash
    return np.insert(keys, words.offsets[1:], EOS_KEY), words.offsets + np.arange(
        len(texts) + 1
    )


def _count_tokens(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for buffer in coalesce_arrays(
        (_token_keys(texts)[:1] for _, texts in iter_text_chunks(batches)),
        COUNT_BUFFER_TOKENS,
    ):
        yield count_keys(buffer.pop().view(np.int64))


def _build_vocabulary(
    counts: DataFrame, num_word_symbols: int, max_frequent_words: int
) -> Vocabulary:
    histogram = counts.groupBy(length(F.bin("count")), pmod("key", OOV_BUCKETS)).agg(
        count("*"), F.sum("count")
    )
    bit_lengths, oov_buckets, num_words, num_tokens = (
        np.array(histogram.collect(), np.int64).reshape(-1, 4).T
    )
    min_count = next(
        1 << power
        for power in range(64)
        if num_words[bit_lengths > power].sum() <= max_frequent_words
    )

    is_eos = col("key") == EOS_KEY
    frequent = counts.filter(~is_eos & (col("count") >= min_count)).toArrow()
    frequent = frequent.sort_by([("count", "descending"), ("key", "ascending")])
    eos_count = counts.filter(is_eos).agg(F.sum("count")).first()[0] or 0
    keys = np.insert(frequent["key"].to_numpy(), END_SYMBOL, EOS_KEY).view(np.uint64)
    frequencies = np.insert(frequent["count"].to_numpy(), END_SYMBOL, eos_count)

    word_masses = frequencies[:num_word_symbols] + SMOOTHING
    oov_masses = SMOOTHING + np.bincount(
        oov_buckets, num_tokens + SMOOTHING * num_words, OOV_BUCKETS
    )
    oov_masses -= np.bincount(
        (keys[:num_word_symbols] & OOV_BUCKETS - 1).view(np.int64),
        word_masses,
        OOV_BUCKETS,
    )
    masses = np.concatenate(
        [word_masses, np.zeros(num_word_symbols - len(word_masses)), oov_masses]
    )
    rank_by_key = SortedHashTable(keys, np.arange(len(keys), dtype=np.int32), len(keys))
    return Vocabulary(
        int(num_tokens.sum()),
        int(num_words.sum()),
        min_count,
        rank_by_key,
        np.append(frequencies, 0),
        masses,
    )


def _train_partition(
    network: Gru,
    vocabulary: Vocabulary,
    start: np.ndarray,
    rate: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[np.ndarray]]:
    """Train on one partition and yield the weights multiplied by its token count, for weighted averaging."""
    optimiser = Adam(start.copy(), rate)
    num_tokens = 0
    key_chunks = (_token_keys(texts)[0] for _, texts in iter_text_chunks(batches))
    for [symbols] in coalesce_arrays(
        ([vocabulary.symbols(keys, vocabulary.places[keys])] for keys in key_chunks),
        TRAIN_BUFFER_TOKENS,
    ):
        network.train(optimiser, symbols)
        num_tokens += len(symbols)
    if num_tokens:
        yield [
            np.arange(len(start)),
            optimiser.vector.astype(np.float64) * num_tokens,
            np.full(len(start), num_tokens),
        ]


def _score_texts(
    network: Gru, vector: np.ndarray, vocabulary: Vocabulary, texts: TextArray
) -> list:
    """Return each text's token count, partial sums based on the task's vocabulary, and the keys of its rare words."""
    encoded_chunks = (_encode_texts(vocabulary, chunk) for chunk in texts.runs())
    symbols, rare_keys, num_tokens, num_known, num_rare, log_counts, log_masses = map(
        np.concatenate, zip(*encoded_chunks)
    )
    log_shares = (
        network.log_likelihoods(vector, symbols, sizes_to_offsets(num_tokens))
        / math.log(10)
        - log_masses
    )
    return [
        num_tokens,
        num_known,
        log_counts,
        log_shares,
        pa.LargeListArray.from_arrays(sizes_to_offsets(num_rare), rare_keys),
    ]


def _encode_texts(vocabulary: Vocabulary, texts: TextArray) -> list[np.ndarray]:
    keys, offsets = _token_keys(texts)
    ranks = vocabulary.places[keys]
    counts = vocabulary.counts[ranks]
    symbols = vocabulary.symbols(keys, ranks)
    is_rare = ranks == len(vocabulary.places)
    return [
        symbols,
        keys[is_rare].view(np.int64),
        np.diff(offsets),
        segment_sums(counts > 0, offsets),
        segment_sums(is_rare, offsets),
        segment_sums(np.log10(counts + SMOOTHING), offsets, np.float64),
        segment_sums(np.log10(vocabulary.masses[symbols]), offsets, np.float64),
    ]
