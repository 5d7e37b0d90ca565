"""A trigram model with interpolated, modified Kneser-Ney smoothing (Chen and Goodman, 1998).

Lowercased words and their n-grams are keyed by 64-bit hashes. Every trigram of every text is counted, and the
discounts, totals and continuation counts use all of them. N-grams below a minimum count are then pruned and their
probability mass moves to their context's backoff weight, so a text is not scored by n-grams that only it contains.

The model is a table that grows with the corpus. Its most frequent entries are broadcast to the tasks. No n-gram is
more frequent than its prefix or suffix, so those entries can score a text on their own, and every other entry adds a
fixed `gain` to the log probability wherever it occurs. A token needs at most three gain lookups, which are summed in
the partitions that hold the entries. Whether an entry is broadcast or partitioned has no effect on any score.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bool_and,
    coalesce,
    col,
    count,
    desc,
    exp,
    inline,
    is_valid_utf8,
    least,
    lit,
    log,
    monotonically_increasing_id,
    octet_length,
    pmod,
    shiftrightunsigned,
    when,
    xxhash64,
)

from wickline.llm.arrays import (
    GOLDEN_RATIO_64,
    SortedHashTable,
    count_keys,
    group_hashes,
    mix64,
    sizes_to_offsets,
    approx_argsort,
    run_offsets,
    segment_sums,
)
from wickline.llm.texts import (
    TextArray,
    map_batches,
    coalesce_arrays,
    temp_column_name,
    make_text_udf,
    iter_text_chunks,
    sanitized_text,
    with_struct_fields,
)
from wickline.session import (
    repartition_and_checkpoint,
    short_lived_tables,
    get_parallelism,
    written,
)

# Hash of the boundary token, which pads each text twice at the start and once at the end.
BOUNDARY_HASH = np.uint64(1)

# Discounts for counts of 1, 2 and 3+, used when an order has too few n-grams to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Output of the counting passes. `weight` is the raw `count` for a trigram, and the continuation count (the number of
# distinct preceding words) for a word or bigram. An n-gram's `context` omits its last word, and its `suffix` its first.
# A word's `total` is the summed weight of the bigrams that start with it. Spectrum rows hold counts of counts, keyed by
# a weight from 1 to 4. Words and spectra may be split across several rows, which must be summed.
STATISTICS_SCHEMA = (
    "kind int, key long, context long, suffix long, count long, weight long, total long"
)
WORD, BIGRAM, TRIGRAM, BIGRAM_SPECTRUM, TRIGRAM_SPECTRUM = range(5)

# Trigrams and lookups take several times the space of their text, so a large corpus is processed in passes. Each pass
# counts a subset of the trigrams, or scores a subset of the texts, and then frees its intermediate data.
# Every counting pass re-tokenizes all texts, and a quarter of the trigrams takes about half the space of the text.
MAX_PASSES = 4
PASS_BYTES = 1 << 26
PASS_LOOKUPS = 5_000_000
TASK_BYTES = 1 << 23

# Every scoring pass scans all rare entries, so the pass size scales with the corpus: this fraction of all entry counts.
PASS_FRACTION = 1 / 24

# Number of trigrams a task aggregates at a time.
POOLED_TRIGRAMS = 500_000

# Shuffle cost depends more on rows than on bytes, so partial counts are packed into arrays, one row per bucket.
TRIGRAM_LISTS_SCHEMA = (
    "bucket int, first array<short>, first_hashes array<long>, second array<short>, second_hashes array<long>, "
    "third array<short>, third_hashes array<long>, n array<int>"
)
BUCKETS_PER_TASK = 8

# Hashes do not compress, so frequent words are shuffled as 16-bit codes. The boundary and the escape each reserve one.
MAX_NUMBERED_WORDS = (1 << 16) - 2

# Words are grouped into classes by their leading hash bits. A class is hot if its token count, estimated from a sample,
# exceeds the threshold. This only affects how trigrams are partitioned, never the counts.
CLASS_BITS = 18
CROWDED_TOKENS = 50_000
SAMPLED_SHARE = 0.01

# Broadcast size limits: the number of entries, and log2 of the number of 64-bit cells in the rare-entry Bloom filter.
MAX_BROADCAST_ENTRIES = 2_000_000
MAX_BLOOM_CELL_BITS = 22
BLOOM_BIT_SHIFTS = (0, 6, 12)
BLOOM_CELL_SHIFT = BLOOM_BIT_SHIFTS[-1] + 6

# A text's log probability from the frequent entries alone, and the rare keys to look up, once per occurrence.
PARTIAL_SCORES_SCHEMA = "tokens long, log_chance double, wanted array<long>"

# Rare entries and their lookups are co-partitioned by key bucket. A task's buckets hold this many entries on average.
ENTRIES_PER_TASK = 250_000
ENTRY_LISTS_SCHEMA = "bucket int, keys array<long>, gains array<double>"
LOOKUP_LISTS_SCHEMA = "bucket int, wanted array<long>, owners array<long>"


class FrequentEntries:
    """The most frequent entries of a model, plus a Bloom filter over the keys of the rare ones.

    An entry holds an n-gram's probability before interpolation (`share`) and its `backoff` weight as a context.
    """

    def __init__(
        self,
        entries: pa.Table,
        bloom_cells: np.ndarray,
        unknown_chance: float,
        start_backoff: float,
    ):
        keys = entries["key"].to_numpy().view(np.uint64)
        pairs = np.column_stack(
            [entries["share"].to_numpy(), entries["backoff"].to_numpy()]
        )
        self._pairs = SortedHashTable(keys, pairs.view(np.uint64).ravel(), 0)
        self._cells = bloom_cells
        self._unknown_chance = unknown_chance
        self._start_backoff = start_backoff

    def __len__(self) -> int:
        return len(self._pairs)

    def partial_scores(self, texts: TextArray) -> list:
        """Score each text using only the frequent entries, returning the columns of `PARTIAL_SCORES_SCHEMA`."""
        first, second, third, offsets = extract_trigrams(texts)
        keys = np.stack(
            [
                third,
                _ngram_keys(second, third),
                _ngram_keys(_ngram_keys(first, second), third),
            ]
        )
        pairs, maybe_rare = self._looked_up(keys, second == BOUNDARY_HASH)
        token_indices, orders = np.divmod(np.flatnonzero(maybe_rare), 3)

        probs, backoffs = pairs.view(np.float32).reshape(3, -1, 2).transpose(2, 0, 1)
        probs[0, probs[0] == 0] = self._unknown_chance
        # A token's contexts are the unigram and the bigram that end at the previous token.
        backoffs = np.roll(backoffs[:2] + (backoffs[:2] == 0), 1, axis=1)
        backoffs[1, offsets[:-1]] = self._start_backoff
        return [
            np.diff(offsets),
            segment_sums(_log_chances([*probs, *backoffs]), offsets, np.float64),
            pa.LargeListArray.from_arrays(
                np.searchsorted(token_indices, offsets),
                keys[orders, token_indices].view(np.int64),
            ),
        ]

    def _looked_up(
        self, keys: np.ndarray, is_text_start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the frequent entries, indexed by (order, token), and a mask of possibly rare keys, by (token, order).

        An n-gram is looked up only if its prefix and suffix were both found, since it cannot be more frequent than either.
        """
        pairs = np.zeros_like(keys)
        maybe_rare = np.zeros(keys.T.shape, bool)
        is_frequent = maybe_known = np.ones(len(is_text_start), bool)
        for ngrams, order_pairs, rare_mask in zip(keys, pairs, maybe_rare.T):
            indices = np.flatnonzero(is_frequent)
            order_pairs[indices] = self._pairs[ngrams[indices]]
            is_frequent = order_pairs != 0
            indices = np.flatnonzero(maybe_known & ~is_frequent)
            rare_mask[indices] = self._may_be_rare(ngrams[indices])
            is_frequent, maybe_known = (
                mask & (np.roll(mask, 1) | is_text_start)
                for mask in (is_frequent, is_frequent | rare_mask)
            )
        return pairs, maybe_rare

    def _may_be_rare(self, keys: np.ndarray) -> np.ndarray:
        bit_masks = _bloom_bit_masks(keys)
        return (
            self._cells[_range_partition(keys, len(self._cells))] & bit_masks
            == bit_masks
        )


@dataclass(frozen=True)
class TrigramPartitioner:
    """Partitions trigrams by their middle word, so that one bucket holds all statistics for that word.

    To limit skew, middle words in a hot (`crowded`) class are salted with the last word, which never splits a bigram.
    """

    crowded: np.ndarray
    parts: int
    per_part: int

    def spreads(self, words: np.ndarray) -> np.ndarray:
        """Return a mask of the words that belong to a hot class."""
        return self.crowded[_word_class(words)]

    def home(self, second: np.ndarray, third: np.ndarray) -> np.ndarray:
        """Return a 32-bit partition hash that is equal for trigrams that must be co-located."""
        return second * GOLDEN_RATIO_64 + third * self.spreads(second) >> 32

    def part(self, partition_hashes: np.ndarray) -> np.ndarray:
        """Return the counting pass for each partition hash, based on its lowest 8 bits."""
        return (partition_hashes & 0xFF) * self.parts >> 8

    def bucket(self, second: np.ndarray, third: np.ndarray) -> np.ndarray:
        """Return each trigram's bucket within its pass, monotonic in the upper 24 bits of its partition hash."""
        return (self.home(second, third) >> 8) * self.per_part >> 24


@dataclass(frozen=True)
class WordDictionary:
    """Dictionary-encodes words: a `frequent` word as its index, and any other as an escape code plus its hash."""

    frequent: np.ndarray

    def encoded(self, words: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        """Encode each segment of words as a list of codes and a list of hashes for the out-of-dictionary words."""
        codes = (
            pc.index_in(words, pa.array(self.frequent))
            .fill_null(len(self.frequent))
            .to_numpy()
        )
        escaped_indices = np.flatnonzero(codes == len(self.frequent))
        return [
            pa.LargeListArray.from_arrays(offsets, codes.astype(np.int16)),
            pa.LargeListArray.from_arrays(
                np.searchsorted(escaped_indices, offsets),
                words[escaped_indices].view(np.int64),
            ),
        ]

    def decoded(self, code_lists: pa.Array, hash_lists: pa.Array) -> np.ndarray:
        """Decode the output of `encoded` into a flat array of word hashes."""
        codes = code_lists.flatten().to_numpy().view(np.uint16)
        words = self.frequent.take(codes, mode="clip")
        words[codes == len(self.frequent)] = (
            hash_lists.flatten().to_numpy().view(np.uint64)
        )
        return words


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained model: the frequent (`common`) entries, and the rare ones, which are looked up in `passes` passes.

    `rare_lists` has `ENTRY_LISTS_SCHEMA` and `tasks` partitions by bucket, so each pass shuffles only its lookups.
    """

    common: FrequentEntries
    rare_lists: DataFrame
    tasks: int
    passes: int

    @property
    def rare(self) -> DataFrame:
        """The `key` and `gain` of each rare entry."""
        return self.rare_lists.select(inline(arrays_zip("keys", "gains"))).toDF(
            "key", "gain"
        )

    def perplexities(
        self, documents: DataFrame, score_udf: Callable[[Column], Column] | None = None
    ) -> DataFrame:
        """Replace `text` with its per-token `perplexity`, counting the end of the text as a token.

        A custom `score_udf` must return the partial scores from `common`. Any extra fields it returns become columns.
        """
        score_udf = score_udf or make_text_udf(
            self.common.partial_scores, PARTIAL_SCORES_SCHEMA
        )

        def with_partial_scores(rows: DataFrame) -> DataFrame:
            return with_struct_fields(rows, score_udf(sanitized_text())).drop("text")

        passes = self.passes
        parts = (
            documents.filter(pmod(xxhash64("text"), passes) == part)
            for part in range(passes)
        )
        scored = (
            _union_all([self._settled(with_partial_scores(part)) for part in parts])
            if passes
            else with_partial_scores(documents)
        )
        scored = scored.withColumn(
            "perplexity", exp(-col("log_chance") / col("tokens"))
        )
        return scored.drop("tokens", "log_chance", "wanted")

    def _settled(self, rows: DataFrame) -> DataFrame:
        """Look up each row's `wanted` keys among the rare entries and add their gains to `log_chance`."""
        row_id_col = temp_column_name()
        gain_col = temp_column_name()
        num_buckets = self.tasks * BUCKETS_PER_TASK
        with short_lived_tables(rows.sparkSession) as materialize:
            rows = materialize(
                rows.withColumn(row_id_col, monotonically_increasing_id())
            )
            lookups = map_batches(
                rows.select("wanted", row_id_col),
                partial(_build_lookup_lists, num_buckets),
                LOOKUP_LISTS_SCHEMA,
            )
            combined = self.rare_lists.unionByName(
                lookups.repartition(self.tasks, "bucket"), allowMissingColumns=True
            )
            # Spark skips this shuffle, since both sides of the union are already partitioned that way.
            combined = combined.repartition(self.tasks, "bucket").sortWithinPartitions(
                "bucket", col("wanted").isNotNull()
            )
            gains = map_batches(
                combined, _sum_gains_by_owner, f"{row_id_col} long, gain double"
            )
            gains = gains.groupBy(row_id_col).agg(F.sum("gain").alias(gain_col))
            rows = rows.drop("wanted").join(gains, row_id_col, "left")
            log_prob = col("log_chance") + coalesce(gain_col, lit(0.0))
            return written(
                rows.withColumn("log_chance", log_prob).drop(row_id_col, gain_col)
            )


def extract_trigrams(
    texts: TextArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the three word hashes of the trigram ending at each word or end-of-text token, plus per-text offsets."""
    words = texts.lower_ascii().words()
    third = np.insert(words.hashes, words.offsets[1:], BOUNDARY_HASH)
    second = np.roll(third, 1)
    first = np.where(second == BOUNDARY_HASH, BOUNDARY_HASH, np.roll(second, 1))
    return first, second, third, words.offsets + np.arange(len(texts) + 1)


def train_kneser_ney(documents: DataFrame, min_count: int = 5) -> KneserNeyModel:
    """Train a model on all texts, keeping every word and each bigram and trigram seen at least `min_count` times.

    Out-of-vocabulary words are treated as a single extra word.
    """
    # Sanitize the text in each pass only if the corpus contains invalid UTF-8.
    text = coalesce(col("text").cast("string"), lit(""))
    total_bytes, all_valid = documents.agg(
        F.sum(octet_length(text) + 1), bool_and(is_valid_utf8(text))
    ).first()
    total_bytes = total_bytes or 1
    texts = documents.select((text if all_valid else sanitized_text()).alias("text"))
    passes = min(math.ceil(total_bytes / PASS_BYTES), MAX_PASSES)
    tasks = max(
        math.ceil(total_bytes / passes / TASK_BYTES),
        get_parallelism(documents.sparkSession),
    )
    with short_lived_tables(documents.sparkSession) as materialize:
        sample_counts = materialize(_sample_word_counts(documents))
        partitioner = TrigramPartitioner(
            _find_hot_classes(sample_counts), passes, tasks * BUCKETS_PER_TASK
        )
        dictionary = _build_word_dictionary(sample_counts)
        pass_stats = [
            materialize(
                _counted(texts, part, partitioner, dictionary, tasks, min_count)
            )
            for part in range(passes)
        ]
        return _split_by_frequency(
            *_estimate_entries(_union_all(pass_stats), min_count, materialize)
        )


def _ngram_keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return the key of each n-gram formed by appending a word to its context."""
    return mix64(contexts * GOLDEN_RATIO_64 + words)


def _union_all(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.union(right), parts)


def _word_class(words: np.ndarray) -> np.ndarray:
    return (words >> 64 - CLASS_BITS).view(np.int64)


def _range_partition(keys: np.ndarray, num_ranges: int) -> np.ndarray:
    """Map each key to a Bloom filter cell or a bucket, such that a bucket's keys cover a contiguous range of cells."""
    return (
        (keys.view(np.int64) >> BLOOM_CELL_SHIFT) & (1 << MAX_BLOOM_CELL_BITS) - 1
    ) * num_ranges >> MAX_BLOOM_CELL_BITS


def _bloom_bit_masks(keys: np.ndarray) -> np.ndarray:
    return reduce(
        np.bitwise_or,
        (np.uint64(1) << (keys >> shift & 63) for shift in BLOOM_BIT_SHIFTS),
    )


def _split_batches_by_bucket(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split the batches wherever `bucket` changes."""
    return (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(run_offsets(batch["bucket"].to_numpy()))
    )


def _group_batches_by_bucket(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Yield an iterator of batches for each `bucket`. The input must be sorted by bucket."""
    return (
        group
        for _, group in groupby(
            _split_batches_by_bucket(batches), lambda batch: batch["bucket"][0].as_py()
        )
    )


def _sample_word_counts(documents: DataFrame) -> DataFrame:
    """Count each `word` in a sample of the texts. The result only tunes the shuffle and never affects model counts."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        return (
            count_keys(texts.lower_ascii().words().hashes.view(np.int64))
            for _, texts in iter_text_chunks(batches)
        )

    sample = documents.sample(SAMPLED_SHARE, seed=0).select(
        sanitized_text().alias("text")
    )
    return (
        map_batches(sample, count_words, "word long, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )


def _find_hot_classes(sample_counts: DataFrame) -> np.ndarray:
    """Return a mask of the word classes that are too frequent for one bucket. The boundary's class is always hot."""
    class_counts = sample_counts.groupBy(
        shiftrightunsigned("word", 64 - CLASS_BITS).alias("class")
    ).agg(F.sum("n").alias("n"))
    is_hot = np.zeros(1 << CLASS_BITS, bool)
    is_hot[
        class_counts.filter(col("n") > CROWDED_TOKENS * SAMPLED_SHARE)
        .toArrow()["class"]
        .to_numpy()
    ] = True
    is_hot[_word_class(np.array([BOUNDARY_HASH]))] = True
    return is_hot


def _build_word_dictionary(sample_counts: DataFrame) -> WordDictionary:
    recurring = sample_counts.filter(col("n") > 1)
    frequent = (
        recurring.orderBy(desc("n"), "word").limit(MAX_NUMBERED_WORDS).toArrow()["word"]
    )
    return WordDictionary(np.append(BOUNDARY_HASH, frequent.to_numpy().view(np.uint64)))


def _counted(
    texts: DataFrame,
    part: int,
    buckets: TrigramPartitioner,
    numbers: WordDictionary,
    tasks: int,
    min_count: int,
) -> DataFrame:
    """Run one counting pass and return its statistics as `STATISTICS_SCHEMA` rows."""
    trigram_lists = map_batches(
        texts, partial(_count_trigrams, part, buckets, numbers), TRIGRAM_LISTS_SCHEMA
    )
    sorted_lists = trigram_lists.repartitionById(
        tasks, col("bucket") % tasks
    ).sortWithinPartitions("bucket")
    return map_batches(
        sorted_lists,
        partial(_compute_ngram_statistics, min_count, buckets, numbers),
        STATISTICS_SCHEMA,
    )


def _count_trigrams(
    part: int,
    buckets: TrigramPartitioner,
    numbers: WordDictionary,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list]:
    def extract_pass_trigrams(texts: TextArray) -> list[np.ndarray]:
        first, second, third, _ = extract_trigrams(texts)
        partition_hashes = buckets.home(second, third)
        selected = np.flatnonzero(buckets.part(partition_hashes) == part)
        first = first[selected]
        second = second[selected]
        third = third[selected]
        return [
            partition_hashes[selected] >> 8 << 40
            | first * GOLDEN_RATIO_64 + third >> 24,
            first,
            second,
            third,
        ]

    # One sort orders the buckets and makes nearly all equal trigrams adjacent. The rest are merged after the shuffle.
    for sort_keys, *words in coalesce_arrays(
        (extract_pass_trigrams(texts) for _, texts in iter_text_chunks(batches)),
        POOLED_TRIGRAMS,
    ):
        order = approx_argsort(sort_keys)
        words = [column[order] for column in words]
        is_run_boundary = np.ones(len(order) + 1, bool)
        is_run_boundary[1:-1] = reduce(
            np.logical_or, (column[1:] != column[:-1] for column in words)
        )
        offsets = np.flatnonzero(is_run_boundary)
        words = [column[offsets[:-1]] for column in words]
        bucket_ids, counts = _to_bucket_lists(
            buckets.bucket(*words[1:]), [np.diff(offsets)]
        )
        first, second, third = (
            numbers.encoded(column, counts.offsets.to_numpy()) for column in words
        )
        yield [bucket_ids, *first, *second, *third, counts]


def _to_bucket_lists(buckets: np.ndarray, columns: Sequence[np.ndarray]) -> list:
    """Return the distinct buckets and, for each column, one list of values per bucket. `buckets` must be sorted."""
    offsets = run_offsets(buckets)
    return [
        buckets[offsets[:-1]],
        *(pa.LargeListArray.from_arrays(offsets, column) for column in columns),
    ]


def _sum_trigram_counts(
    first: np.ndarray, second: np.ndarray, third: np.ndarray, counts: np.ndarray
) -> list[np.ndarray]:
    indices, _, counts = _aggregate_by_key(
        _ngram_keys(_ngram_keys(first, second), third), counts
    )
    return [first[indices], second[indices], third[indices], counts]


def _aggregate_by_key(keys: np.ndarray, *counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each distinct key, return a representative index, the group size and the sum of each `counts` array."""
    order, offsets = group_hashes(keys)
    return (
        order[offsets[:-1]],
        np.diff(offsets),
        *(np.diff(sizes_to_offsets(column[order])[offsets]) for column in counts),
    )


def _sum_trigrams_by_bucket(
    batches: Iterator[pa.RecordBatch], bucket_fn: Callable = _ngram_keys
) -> Iterator[list[np.ndarray]]:
    """Sum trigram counts per bucket. Input must be sorted by the last two words' bucket, with one bucket per batch."""

    def to_numpy_columns(batch: pa.RecordBatch) -> list[np.ndarray]:
        *words, counts = (column.to_numpy() for column in batch.columns)
        return [*(column.view(np.uint64) for column in words), counts]

    numpy_batches = (to_numpy_columns(batch) for batch in batches if len(batch))
    for _, bucket_batches in groupby(
        numpy_batches, lambda columns: bucket_fn(columns[1][:1], columns[2][:1]).item()
    ):
        acc = []
        for chunk in coalesce_arrays(bucket_batches, POOLED_TRIGRAMS):
            acc = _sum_trigram_counts(
                *(map(np.concatenate, zip(acc, chunk)) if acc else chunk)
            )
        yield acc


def _compute_ngram_statistics(
    min_count: int,
    buckets: TrigramPartitioner,
    numbers: WordDictionary,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list]:
    def make_rows(
        kind: int,
        keys: np.ndarray,
        *fields: np.ndarray | int,
        total: np.ndarray | int = 0,
    ) -> list:
        return [
            np.broadcast_to(column, len(keys)).astype(np.int64)
            for column in (kind, keys, *fields, total)
        ]

    def decode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = {
            name: numbers.decoded(batch[name], batch[f"{name}_hashes"])
            for name in ("first", "second", "third")
        }
        return pa.record_batch(words | {"n": batch["n"].flatten()})

    for first, second, third, counts in _sum_trigrams_by_bucket(
        map(decode_batch, _split_batches_by_bucket(batches)), buckets.bucket
    ):
        contexts = _ngram_keys(first, second)
        bigrams = _ngram_keys(second, third)
        retained = np.flatnonzero(counts >= min_count)
        trigrams = _ngram_keys(contexts[retained], third[retained])
        yield make_rows(
            TRIGRAM,
            trigrams,
            contexts[retained],
            bigrams[retained],
            counts[retained],
            counts[retained],
        )

        bigram_indices, bigram_weights, bigram_counts = _aggregate_by_key(
            bigrams, counts
        )
        is_retained = bigram_counts >= min_count
        retained = bigram_indices[is_retained]
        yield make_rows(
            BIGRAM,
            bigrams[retained],
            second[retained],
            third[retained],
            bigram_counts[is_retained],
            bigram_weights[is_retained],
        )

        # Count each word in the middle position or, if it is hot and its trigrams are salted, as the end of a bigram.
        context_indices, successor_counts, context_counts = _aggregate_by_key(
            contexts, counts
        )
        middle_words = second[context_indices]
        is_unsalted = ~buckets.spreads(middle_words)
        word_indices, _, *word_stats, totals = _aggregate_by_key(
            middle_words, context_counts * is_unsalted, is_unsalted, successor_counts
        )
        yield make_rows(
            WORD, middle_words[word_indices], 0, 0, *word_stats, total=totals
        )
        is_hot = buckets.spreads(third[bigram_indices])
        hot_word_indices, word_weights, word_counts = _aggregate_by_key(
            third[bigram_indices[is_hot]], bigram_counts[is_hot]
        )
        yield make_rows(
            WORD,
            third[bigram_indices[is_hot][hot_word_indices]],
            0,
            0,
            word_counts,
            word_weights,
        )

        for kind, weights in (
            (BIGRAM_SPECTRUM, bigram_weights),
            (TRIGRAM_SPECTRUM, counts),
        ):
            distinct_weights, frequencies = count_keys(weights[weights <= 4])
            yield make_rows(kind, distinct_weights, 0, 0, 0, frequencies)


def _word_statistics(statistics: DataFrame, bigram_mass: Column) -> DataFrame:
    """Sum each word's `count`, `weight` and `total`, and the discounted mass (`kept`) of bigrams that start with it."""
    is_word = col("kind") == WORD
    word = when(is_word, col("key")).otherwise(col("context")).alias("key")
    word_sums = (
        F.sum(when(is_word, col(name))).alias(name)
        for name in ("count", "weight", "total")
    )
    retained_mass = F.sum(when(~is_word, bigram_mass)).alias("kept")
    return (
        statistics.filter(col("kind").isin(WORD, BIGRAM))
        .groupBy(word)
        .agg(*word_sums, retained_mass)
    )


def _estimate_entries(
    statistics: DataFrame, min_count: int, materialize: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, float, float]:
    """Return the entries with `count` and `gain`, the unknown-word probability and the start-of-text backoff weight."""
    kind = col("kind")
    key = col("key")
    weight = col("weight")
    share = col("share").cast("double")
    counts_of_counts = (
        statistics.filter(kind >= BIGRAM_SPECTRUM)
        .groupBy("kind", "key")
        .sum("weight")
        .collect()
    )
    bigram_mass, trigram_mass = (
        _discounted_weight(
            _estimate_discounts(
                {
                    value: freq
                    for row_kind, value, freq in counts_of_counts
                    if row_kind == target_kind
                }
            )
        )
        for target_kind in (BIGRAM_SPECTRUM, TRIGRAM_SPECTRUM)
    )
    bigrams = statistics.filter(kind == BIGRAM).withColumn("mass", bigram_mass)
    trigrams = statistics.filter(kind == TRIGRAM).withColumn("mass", trigram_mass)
    backoff = coalesce(1 - col("kept") / col("total"), lit(1)).cast("float")

    words = materialize(_word_statistics(statistics, bigram_mass))
    histogram = (
        words.groupBy(least(weight, lit(5))).agg(count("*"), F.sum(weight)).collect()
    )
    discounts = _estimate_discounts({value: freq for value, freq, _ in histogram})
    bigram_types = sum(total for _, _, total in histogram)
    reserved_mass = (
        sum(
            discounts[min(value, 3) - 1] * freq / bigram_types
            for value, freq, _ in histogram
        )
        or 1.0
    )
    uniform_prob = reserved_mass / (sum(freq for _, freq, _ in histogram) + 1)
    unknown_prob = float(np.float32(uniform_prob))
    words = words.withColumn(
        "share",
        (_discounted_weight(discounts) / max(bigram_types, 1) + uniform_prob).cast(
            "float"
        ),
    )
    words = words.withColumns(
        {"backoff": backoff, "chance": share, "otherwise": lit(unknown_prob)}
    )

    # A word pair's count as a context equals its bigram count. The double-boundary context occurs once per text.
    start_key = (
        _ngram_keys(np.array([BOUNDARY_HASH]), np.array([BOUNDARY_HASH]))
        .view(np.int64)
        .item()
    )
    context_mass = trigrams.groupBy(col("context").alias("key")).agg(
        F.sum("mass").alias("kept")
    )
    num_texts = (
        words.filter(key == int(BOUNDARY_HASH)).agg(F.sum("count")).first()[0] or 1
    )
    start_context = materialize(
        context_mass.filter(key == start_key)
        .withColumn("total", lit(num_texts))
        .withColumn("backoff", backoff)
    )
    start_backoff = start_context.agg(F.max("backoff")).first()[0] or 1.0

    frequent_words = words.filter(col("count") >= min_count)
    bigrams = _interpolate(bigrams, frequent_words, frequent_words).join(
        context_mass.filter(key != start_key), "key", "left"
    )
    bigrams = materialize(bigrams.withColumn("total", col("count"))).withColumn(
        "backoff", backoff
    )
    contexts = bigrams.select(*start_context.columns).union(start_context)
    trigrams = _interpolate(trigrams, contexts, bigrams).withColumn(
        "backoff", lit(1).cast("float")
    )

    # An entry raises the probability of its last word, and its backoff weight lowers that of the next word.
    gain = log(col("chance") / col("otherwise") * col("backoff")).alias("gain")
    entries = [
        ngrams.select("key", "count", "share", "backoff", gain)
        for ngrams in (words, bigrams, trigrams)
    ]
    return materialize(_union_all(entries)), unknown_prob, start_backoff


def _interpolate(
    ngrams: DataFrame, contexts: DataFrame, suffixes: DataFrame
) -> DataFrame:
    """Compute each n-gram's discounted probability (`share`), backoff term (`otherwise`) and their sum (`chance`)."""
    contexts = contexts.filter(col("kept").isNotNull()).select(
        col("key").alias("context"), "total", "backoff"
    )
    suffixes = suffixes.select(col("key").alias("suffix"), "chance")
    joined = ngrams.drop("total").join(contexts, "context").join(suffixes, "suffix")
    discounted_prob = (col("mass") / col("total")).cast("float")
    backoff_prob = col("backoff") * col("chance")
    terms = {
        "share": discounted_prob,
        "chance": discounted_prob + backoff_prob,
        "otherwise": backoff_prob,
    }
    return joined.select(
        "key", "count", *(term.alias(name) for name, term in terms.items())
    )


def _split_by_frequency(
    entries: DataFrame, unknown_chance: float, start_backoff: float
) -> KneserNeyModel:
    """Collect the most frequent entries up to the broadcast limit. Partition the rest and build their Bloom filter."""
    histogram = (
        entries.groupBy("count")
        .agg(count("*").alias("n"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    counts, frequencies = (column.to_numpy() for column in histogram.columns)
    over_limit = np.cumsum(frequencies) > MAX_BROADCAST_ENTRIES
    is_rare = col("count") <= int(counts[over_limit].max(initial=0))
    num_rare = int(frequencies[over_limit].sum())
    tasks = max(
        math.ceil(num_rare / ENTRIES_PER_TASK),
        entries.sparkSession.sparkContext.defaultParallelism,
    )
    rare_df = entries.filter(is_rare).select("key", "gain")
    rare_df = repartition_and_checkpoint(
        map_batches(
            rare_df,
            partial(_build_entry_lists, tasks * BUCKETS_PER_TASK),
            ENTRY_LISTS_SCHEMA,
        ),
        tasks,
        "bucket",
    )
    bloom_cells = _build_bloom_filter(rare_df, num_rare)
    frequent_df = entries.filter(~is_rare).select("key", "share", "backoff")
    frequent_entries = FrequentEntries(
        frequent_df.toArrow(), bloom_cells, unknown_chance, start_backoff
    )
    lookups_per_pass = max(PASS_LOOKUPS, counts @ frequencies * PASS_FRACTION)
    return KneserNeyModel(
        frequent_entries,
        rare_df,
        tasks,
        math.ceil(counts[over_limit] @ frequencies[over_limit] / lookups_per_pass),
    )


def _build_bloom_filter(rare_lists: DataFrame, num_entries: int) -> np.ndarray:
    cells = np.zeros(
        1 << min((num_entries // 2).bit_length(), MAX_BLOOM_CELL_BITS), np.uint64
    )
    if num_entries:
        key_lists = rare_lists.select("bucket", "keys").sortWithinPartitions("bucket")
        segments = map_batches(
            key_lists,
            partial(_build_bloom_segments, len(cells)),
            "start int, cells array<long>",
        ).toArrow()
        for start, segment in zip(segments["start"].to_pylist(), segments["cells"]):
            cells[start : start + len(segment)] |= segment.values.to_numpy().view(
                np.uint64
            )
    return cells


def _build_bloom_segments(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    for bucket_batches in _group_batches_by_bucket(batches):
        yield from _build_bloom_segment(size, bucket_batches)


def _build_bloom_segment(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    """Yield the start offset and cells of the segment that these keys cover in a Bloom filter of `size` cells."""
    cells = np.zeros(size, np.uint64)
    start = size
    end = 0
    for batch in batches:
        keys = batch["keys"].flatten().to_numpy().view(np.uint64)
        cell_indices = _range_partition(keys, size)
        np.bitwise_or.at(cells, cell_indices, _bloom_bit_masks(keys))
        start = cell_indices.min(initial=start)
        end = (cell_indices + 1).max(initial=end)
    if start < end:
        yield [
            [start],
            pa.LargeListArray.from_arrays(
                [0, end - start], cells[start:end].view(np.int64)
            ),
        ]


def _estimate_discounts(counts_of_counts: dict[int, int]) -> Sequence[float]:
    """Estimate the discounts for weights 1, 2 and 3+ from the number of n-grams with each weight from 1 to 4."""
    frequencies = np.array([counts_of_counts.get(weight, 0) for weight in range(1, 5)])
    weights = np.arange(1, 4)
    if not frequencies.all():
        return FALLBACK_DISCOUNTS
    discounts = (
        weights
        - (weights + 1)
        * frequencies[0]
        / (frequencies[0] + 2 * frequencies[1])
        * frequencies[1:]
        / frequencies[:-1]
    )
    return discounts.tolist() if (discounts > 0).all() else FALLBACK_DISCOUNTS


def _discounted_weight(discounts: Sequence[float]) -> Column:
    weight = col("weight")
    return weight - when(weight == 1, discounts[0]).when(
        weight == 2, discounts[1]
    ).otherwise(discounts[2])


def _log_chances(terms: Sequence[np.ndarray]) -> np.ndarray:
    unigram, bigram, trigram, bigram_backoff, trigram_backoff = terms
    return np.log(
        trigram
        + trigram_backoff * (bigram + bigram_backoff * unigram.astype(np.float64))
    )


def _bucket_by_key(buckets: int, pairs: Iterator[list[np.ndarray]]) -> Iterator[list]:
    for keys, values in coalesce_arrays(pairs, POOLED_TRIGRAMS):
        bucket_ids = _range_partition(keys, buckets).astype(np.min_scalar_type(buckets))
        order = np.argsort(bucket_ids, kind="stable")
        yield _to_bucket_lists(bucket_ids[order], [keys[order], values[order]])


def _build_entry_lists(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    return _bucket_by_key(
        buckets,
        ([batch["key"].to_numpy(), batch["gain"].to_numpy()] for batch in batches),
    )


def _build_lookup_lists(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    def explode_lookups(key_lists: pa.Array, row_ids: pa.Array) -> list[np.ndarray]:
        return [
            key_lists.flatten().to_numpy(),
            np.repeat(row_ids.to_numpy(), key_lists.value_lengths().to_numpy()),
        ]

    return _bucket_by_key(
        buckets, (explode_lookups(*batch.columns) for batch in batches)
    )


def _look_up_gains(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Yield the row ID and gain of each matching lookup. Only a bucket's entries, which must come first, are buffered."""
    for bucket_batches in _group_batches_by_bucket(batches):
        entries, table = [], None
        for batch in bucket_batches:
            keys, gains, lookup_keys, row_ids = (
                lists.flatten().to_numpy() for lists in batch.columns[1:]
            )
            if table is None:
                entries.append((keys.view(np.uint64), gains))
            if len(lookup_keys):
                table = (
                    SortedHashTable(*map(np.concatenate, zip(*entries)), 0)
                    if table is None
                    else table
                )
                lookup_gains = table[lookup_keys.view(np.uint64)]
                yield [row_ids[lookup_gains != 0], lookup_gains[lookup_gains != 0]]


def _sum_gains_by_owner(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for row_ids, gains in coalesce_arrays(_look_up_gains(batches), POOLED_TRIGRAMS):
        unique_ids, inverse = np.unique(row_ids, return_inverse=True)
        yield [unique_ids, np.bincount(inverse, gains)]
