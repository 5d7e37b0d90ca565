"""End-to-end tests for the corpus pipeline."""

from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.corpus import (
    make_documents,
    replace_random_words,
    edge_case_rows,
    random_text,
)
from wickline.session import written

LABELS_SCHEMA = "doc_id long, quality int"


def test_each_stage_applies_its_transformation(spark, tmp_path):
    article = random_text(1_000, 300)
    rows = [
        (n, random_text(n, 60).replace(" ", " " if n % 4 else "### "))
        for n in range(100, 200)
    ]
    rows += [
        (200, f"{article}\nShare this page"),
        (201, f"{random_text(201, 60)}\nShare this page!"),
        (202, article),
        (203, replace_random_words(article, 1, 2).replace("a ", "a\n")),
        # Fake password used only for this test.
        (204, f"{random_text(204, 60)} password: hunter2hunter2"),
        *edge_case_rows(),
    ]
    labels_df = spark.createDataFrame(
        [(n, int(n % 4 > 0)) for n in range(100, 180)], LABELS_SCHEMA
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    docs = make_documents(spark, rows, clashing=True).withColumn(
        "n_chars", length("text").cast("long")
    )
    input_dtypes, results = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = written(stage(spark, docs, str(tmp_path)))
        results.append(docs.collect())
    filtered, line_deduped, doc_deduped, redacted, packed = (
        {row.doc_id: row for row in result} for result in results
    )

    assert set(range(100, 205)) - set(filtered) == set(range(100, 200, 4))
    assert (
        line_deduped[201].text == random_text(201, 60)
        and line_deduped[200] == filtered[200]
        and 202 not in line_deduped
    )
    assert (
        set(line_deduped) - set(doc_deduped) == {203}
        and [row.doc_id for row in results[2]].count(8) == 1
    )
    assert redacted[204].text.endswith("password: [SECRET]") and set(redacted) == set(
        doc_deduped
    ) == set(packed)
    assert all(
        row.n_chars == len(row.text)
        for row in redacted.values()
        if row.text is not None
    )


def test_empty_tables(spark, tmp_path):
    make_documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], LABELS_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert result.isEmpty()
