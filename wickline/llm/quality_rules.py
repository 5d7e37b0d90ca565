"""Quality filters for documents that are short, repetitive, or perplexity outliers for their language."""

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, log10, percentile

from wickline.llm.arrays import (
    GOLDEN_RATIO_64,
    group_hashes,
    hash_windows,
    segment_ids,
    segment_sums,
)
from wickline.llm.kneser_ney import (
    PARTIAL_SCORES_SCHEMA,
    KneserNeyModel,
    train_kneser_ney,
)
from wickline.llm.texts import TextArray, WordSpans, make_text_udf
from wickline.operators.joins import broadcast_if_small
from wickline.session import written

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3
TEXT_STATS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"

# Perplexity is bucketed into this many bins per power of ten to keep each language's histogram small.
BINS_PER_DECADE = 1_000


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter.

    Each language's bounds lie `fence` interquartile ranges beyond its log-perplexity quartiles. Heavily duplicated text
    has low perplexity without being low quality, so the lower bound rejects at most `max_low_share` of a language.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    fence: float = 1.5
    max_low_share: float = 0.005


def evaluate_quality(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    model: KneserNeyModel | None = None,
) -> DataFrame:
    """Return `doc_id`, `lang`, the `TEXT_STATS_SCHEMA` fields, `perplexity`, `base_failed`, bounds and `kept` per row.

    `base_failed` flags documents with too few words, or too many words in repeated trigrams. Perplexity bounds are
    computed from the remaining documents. Unless `model` is given, one is trained on all documents. Null or empty
    text has no words and fails. A null `lang` is treated as its own language, bounds are inclusive, and duplicate
    rows are all counted. Other columns are ignored.
    """
    model = model or train_kneser_ney(documents)
    common_model = model.common
    schema = f"{TEXT_STATS_SCHEMA}, {PARTIAL_SCORES_SCHEMA}"
    metrics_udf = make_text_udf(
        lambda texts: [
            *_compute_text_stats(texts),
            *common_model.partial_scores(texts),
        ],
        schema,
    )
    too_short = col("n_words") < rules.min_words
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    metrics_df = model.perplexities(
        documents.select("doc_id", "lang", "text"), metrics_udf
    )
    metrics_df = written(
        metrics_df.withColumn("base_failed", too_short | too_repetitive)
    )

    perplexity_bin = F.round(log10("perplexity") * BINS_PER_DECADE)
    grouped_bins = metrics_df.filter(~col("base_failed")).groupBy(
        col("lang").alias("band_lang"), perplexity_bin.alias("level")
    )
    bounds_df = broadcast_if_small(
        written(_compute_perplexity_bounds(grouped_bins.count(), rules))
    )
    return metrics_df.join(
        bounds_df, col("lang").eqNullSafe(col("band_lang")), "left"
    ).select(
        *metrics_df.columns,
        F.pow(10, col("low") / BINS_PER_DECADE).alias("min_perplexity"),
        F.pow(10, col("high") / BINS_PER_DECADE).alias("max_perplexity"),
        (~col("base_failed") & perplexity_bin.between(col("low"), col("high"))).alias(
            "kept"
        ),
    )


def _compute_perplexity_bounds(
    histogram_df: DataFrame, rules: QualityRules
) -> DataFrame:
    low_quantile, q1, q3 = (
        percentile("level", quantile, col("count"))
        for quantile in (rules.max_low_share, 0.25, 0.75)
    )
    margin = rules.fence * (q3 - q1)
    low = least(low_quantile, q1 - margin)
    high = q3 + margin
    return histogram_df.groupBy("band_lang").agg(low.alias("low"), high.alias("high"))


def _compute_text_stats(texts: TextArray) -> list:
    words = texts.words()
    symbol_positions = np.flatnonzero(
        reduce(np.logical_or, (texts.data == symbol for symbol in SYMBOLS))
    )
    continuation_positions = np.flatnonzero(~texts.starts_character())
    return [
        np.diff(words.offsets),
        segment_sums(words.ends - words.starts, words.offsets)
        - np.diff(np.searchsorted(continuation_positions, texts.offsets)),
        np.diff(np.searchsorted(symbol_positions, texts.offsets)),
        [_count_duplicate_lines(text) for text in texts],
        segment_sums(_repeated_ngram_mask(words), words.offsets),
    ]


def _count_duplicate_lines(text: bytes) -> int:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return len(lines) - len(set(lines))


def _repeated_ngram_mask(words: WordSpans) -> np.ndarray:
    ngram_hashes, is_complete = hash_windows(words.hashes, words.offsets, REPEAT_WINDOW)
    ngram_hashes += segment_ids(words.offsets).view(np.uint64) * GOLDEN_RATIO_64
    ngram_starts = np.flatnonzero(is_complete)
    order, group_offsets = group_hashes(ngram_hashes[ngram_starts])
    singleton_offsets = group_offsets[:-1][np.diff(group_offsets) == 1]
    is_repeat_start = is_complete.copy()
    is_repeat_start[ngram_starts[order[singleton_offsets]]] = False
    in_repeat = is_repeat_start.copy()
    for shift in range(1, REPEAT_WINDOW):
        in_repeat[shift:] |= is_repeat_start[:-shift]
    return in_repeat
