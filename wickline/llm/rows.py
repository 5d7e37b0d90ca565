"""Row keys and deduplication for documents whose ids may be duplicated or null."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64

from wickline.llm.texts import temp_column_name, sanitized_text
from wickline.operators.joins import broadcast_if_small
from wickline.session import written

ROW_KEY_TYPE = "struct<no_id: boolean, doc_id: long, text_hash: long>"


def row_key() -> Column:
    """Build a composite key from the id and text hash. It is never null and sorts by id with nulls last."""
    doc_id = col("doc_id").cast("long")
    return struct(doc_id.isNull(), doc_id, xxhash64(sanitized_text())).cast(
        ROW_KEY_TYPE
    )


def deduplicate_rows(documents: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep one row per `key` that is duplicated in `keys_df`, plus all other rows. Only duplicates are shuffled."""
    key_col = temp_column_name()
    duplicate_keys_df = written(
        keys_df.groupBy(col("key").alias(key_col))
        .count()
        .filter(col("count") > 1)
        .select(key_col)
    )
    if duplicate_keys_df.isEmpty():
        return documents
    keyed_df = documents.withColumn(key_col, row_key())
    duplicate_keys_df = broadcast_if_small(duplicate_keys_df)
    deduplicated_df = keyed_df.join(
        duplicate_keys_df, key_col, "left_semi"
    ).dropDuplicates([key_col])
    return (
        keyed_df.join(duplicate_keys_df, key_col, "left_anti")
        .unionByName(deduplicated_df)
        .drop(key_col)
    )
