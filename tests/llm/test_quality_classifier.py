"""Tests for the quality classifier: FTRL updates, held-out accuracy and edge cases."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from tests.llm.corpus import make_documents, edge_case_rows, random_text
from wickline.llm import jobs
from wickline.llm.quality_classifier import FtrlConfig, train_quality_model
from wickline.llm.texts import TextArray

LABELS_SCHEMA = "doc_id long, quality int"


def test_weight_updates_match_reference_ftrl(spark):
    ftrl = FtrlConfig(bits=10, l1=0.3)
    text = "buy now buy now Now!"
    indices, values, _ = ftrl.features(TextArray.of(pa.array([text])))
    z, n = np.zeros((2, len(indices)))

    def compute_weights() -> np.ndarray:
        curvature = (ftrl.beta + n**0.5) / ftrl.alpha + ftrl.l2
        return np.where(abs(z) <= ftrl.l1, 0, -(z - np.sign(z) * ftrl.l1) / curvature)

    for _ in range(4):
        weights = compute_weights()
        gradient = values / (1 + math.exp(-weights @ values))
        z += gradient - ((n + gradient**2) ** 0.5 - n**0.5) / ftrl.alpha * weights
        n += gradient**2
    model = train_quality_model(
        make_documents(spark, [(1, text)]),
        spark.createDataFrame([(1, 0)], LABELS_SCHEMA),
        ftrl,
        epochs=4,
    )
    assert model.weights[indices] == pytest.approx(compute_weights(), rel=1e-5)
    assert 0 < np.count_nonzero(model.weights) < len(indices)


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["same same", "same", "", "same words again"]
    indices, values, offsets = FtrlConfig().features(TextArray.of(pa.array(texts)))
    for text, start, end in zip(texts, offsets, offsets[1:]):
        expected = FtrlConfig().features(TextArray.of(pa.array([text])))
        assert (indices[start:end].tolist(), values[start:end].tolist()) == (
            expected[0].tolist(),
            expected[1].tolist(),
        )


def test_handles_edge_case_rows_and_labels(spark):
    rows = [
        *edge_case_rows(),
        *(
            (n, random_text(n, 40).replace(" ", " " if n % 2 else "$$$ "))
            for n in range(100, 200)
        ),
    ]
    labels = [
        (1, 1),
        (6, 1),
        (8, 1),
        (8, 0),
        (9, None),
        (None, 1),
        (999, 0),
        *((n, n % 2) for n in range(100, 180)),
    ]
    corpus = make_documents(spark, rows, clashing=True)
    model = train_quality_model(
        corpus, spark.createDataFrame(labels, LABELS_SCHEMA), max_examples=60
    )
    scores = corpus.select("doc_id", model.score()).collect()
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert all((dict(scores)[n] > 0.5) == n % 2 for n in range(180, 200))
    assert dict(scores)[1] == dict(scores)[2] == dict(scores)[3]


def test_handles_empty_input(spark):
    model = train_quality_model(
        make_documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert make_documents(spark, []).select(model.score()).collect() == []
    assert (
        make_documents(spark, [(1, "anything")]).select(model.score()).first()[0] == 0.5
    )


def test_job_is_accurate_without_label_leakage(spark, data_dir, tmp_path):
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    flipped_quality = when(
        jobs.held_out(jobs.QUALITY_FOLDS), 1 - col("quality")
    ).otherwise(col("quality"))
    labels_df.withColumn("quality", flipped_quality).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    scores_pdf, flipped_scores_pdf = (
        jobs.quality_scores(spark, str(input_dir)).toPandas()
        for input_dir in (data_dir, tmp_path)
    )
    assert scores_pdf.equals(flipped_scores_pdf)
    held_out_pdf = scores_pdf.query("held_out").merge(labels_df.toPandas())
    assert (
        held_out_pdf.quality.nunique() == 2
        and (held_out_pdf.predicted == held_out_pdf.quality).mean() > 0.97
    )
