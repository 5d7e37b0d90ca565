"""Five-stage pipeline that turns raw documents into a packing manifest of training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but the last preserve
the schema of `docs`. Null texts are treated as empty, rows with a null id are filtered by text like any other row,
extra columns pass through regardless of their names, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, struct

from wickline.llm.jaccard_join import drop_near_duplicates
from wickline.llm.jobs import (
    MIN_QUALITY_SCORE,
    packing_manifest,
    fit_quality_model,
    read_documents,
)
from wickline.llm.line_dedup import dedup_lines
from wickline.llm.secret_scan import top_identifier_words, redact_secrets
from wickline.session import written


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on `labels` in `sf_dir`. Without labels, keep all rows."""
    return docs.filter(fit_quality_model(docs, sf_dir).score() >= MIN_QUALITY_SCORE)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, keeping the first occurrence, and drop documents that become blank as a result."""
    deduped_df = dedup_lines(
        docs.select(
            "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
        )
    )
    filtered_df = deduped_df.filter(
        (size("removed_lines") == 0) | col("text").rlike(r"\S")
    )
    return _refresh_n_chars(
        filtered_df.select(
            col("row").withField("text", col("text")).alias("row")
        ).select("row.*")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep a single row with the smallest id from each group of near-duplicate or identical rows."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping any documents."""
    return _refresh_n_chars(redact_secrets(docs, top_identifier_words(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a training sequence and an offset within it."""
    return packing_manifest(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", keep_one_per_group),
    ("secret_scan", mask_secrets),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, materializing each result in the shared checkpoint directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs


def _refresh_n_chars(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )
