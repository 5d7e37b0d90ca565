"""Predefined corpus jobs over a directory of tables. Each applies one operator to a full table and returns a report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from wickline.llm import byte_bpe
from wickline.llm.exact_dedup import find_exact_duplicates
from wickline.llm.jaccard_join import find_near_duplicate_groups
from wickline.llm.line_dedup import dedup_lines
from wickline.llm.lm_scoring import score_documents, train_language_model
from wickline.llm.packing import chunk_documents, pack_chunks
from wickline.llm.quality_classifier import QualityModel, train_quality_model
from wickline.llm.quality_rules import evaluate_quality
from wickline.llm.secret_scan import SECRET_PATTERNS, find_secrets, top_identifier_words
from wickline.llm.token_cache import resolve_tokenizer_path
from wickline.llm.url_filter import ALLOW, BLOCK, SiteRule, classify_urls
from wickline.sources.tables import get_table_path

BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
PACKING_TOKENIZER_FILE = "word_bpe_49k.json"

LANGUAGE_MODEL_FOLDS = 10
QUALITY_FOLDS = 5
MIN_QUALITY_SCORE = 0.3

SITE_RULES = (
    SiteRule(BLOCK, "net"),
    SiteRule(ALLOW, "example.net", "/en/"),
    SiteRule(BLOCK, "example.com", "/de/"),
    SiteRule(ALLOW, "org", "/fr/"),
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table from `data_dir`."""
    return spark.read.parquet(get_table_path(data_dir, "documents"))


def held_out(num_folds: int) -> Column:
    """Return whether a row's `doc_id` hashes to the holdout fold. Rows with a null ID are always held out."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % num_folds == 0, lit(True)
    )


def fit_quality_model(documents: DataFrame, data_dir: str) -> QualityModel:
    """Train a quality classifier on the `labels` table in `data_dir`, excluding the holdout fold."""
    labels = documents.sparkSession.read.parquet(get_table_path(data_dir, "labels"))
    return train_quality_model(documents, labels.filter(~held_out(QUALITY_FOLDS)))


def packing_manifest(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed sequences, with a checksum replacing its token IDs."""
    chunks = chunk_documents(
        documents, resolve_tokenizer_path(PACKING_TOKENIZER_FILE, tokenizer_dir)
    )
    return pack_chunks(
        chunks.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as `kind:start:end`, with counts and a digest of those matching known patterns."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    documents = read_documents(spark, data_dir)
    return find_secrets(documents, top_identifier_words(documents)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*SECRET_PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        size(filter_by_kind("novel")).cast("long").alias("n_novel"),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    return find_exact_duplicates(read_documents(spark, data_dir))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word statistics and perplexity, and whether it passes the quality filters."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    perplexity_cols = ["perplexity", "min_perplexity", "max_perplexity"]
    return evaluate_quality(read_documents(spark, data_dir)).select(
        "doc_id", *count_cols, "base_failed", "kept", *perplexity_cols
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's byte-level BPE token count, with digests of its token IDs and decoded text."""
    ranks = byte_bpe.read_ranks(resolve_tokenizer_path(BYTE_RANKS_FILE, tokenizer_dir))
    return byte_bpe.encode(
        read_documents(spark, data_dir), ranks, round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report the position of each document chunk in the packed training sequences."""
    return packing_manifest(read_documents(spark, data_dir), tokenizer_dir)


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the smallest `doc_id` in its near-duplicate group, based on shingle Jaccard similarity."""
    return find_near_duplicate_groups(read_documents(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's log10 probability under recurrent and unigram models fitted on the training folds."""
    holdout_flag = held_out(LANGUAGE_MODEL_FOLDS).alias("held_out")
    documents = read_documents(spark, data_dir).select("doc_id", "text", holdout_flag)
    model = train_language_model(documents.filter(~col("held_out")))
    return score_documents(documents, model).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(model.vocabulary.tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines from each document, and report which lines were removed."""
    cleaned = dedup_lines(read_documents(spark, data_dir))
    return cleaned.select(
        "doc_id",
        "n_lines",
        size("removed_lines").alias("n_removed"),
        "removed_lines",
        "text",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's predicted probability of a positive label, and whether it meets `MIN_QUALITY_SCORE`."""
    documents = read_documents(spark, data_dir)
    score = fit_quality_model(documents, data_dir).score()
    scored = documents.select(
        "doc_id", held_out(QUALITY_FOLDS).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each page's URL is allowed, along with the matching site rule or pattern."""
    pages = spark.read.parquet(get_table_path(data_dir, "pages"))
    return classify_urls(pages, SITE_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "glob"
    )


JOBS = (
    secret_scan,
    exact_dedup,
    quality_rules,
    bpe_round_trip,
    sequence_packing,
    jaccard_groups,
    language_model_scores,
    quality_scores,
    line_dedup,
    url_verdicts,
)
