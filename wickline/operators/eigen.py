"""Leading singular vectors of a sparse matrix stored as a DataFrame in coordinate (COO) format.

If either dimension is small, its Gram matrix is computed in one pass. Otherwise Lanczos iteration (Golub and
Van Loan, *Matrix Computations*, chapter 10) runs on vectors stored as DataFrames, so neither dimension is limited.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct, xxhash64

from wickline.operators.frames import collect_at_most, stack
from wickline.operators.joins import broadcast_if_small
from wickline.session import register_pickle_by_value, written

register_pickle_by_value(__name__)

# The largest dimension for which the Gram matrix is computed. This affects the algorithm used, not the result.
GRAM_SIDE = 1_024
GRAM_BATCH_ROWS = 512
TOLERANCE = 1e-10


def leading_eigenpair(
    entries: DataFrame, rows: str, columns: str
) -> tuple[float, DataFrame]:
    """Return the largest eigenvalue of X'X and its unit eigenvector, as a `weight` for each value of `columns`.

    `entries` holds the non-zero `value`s of X, must not be empty, and is read several times.
    """
    if labels := collect_at_most(entries.select(columns).distinct(), GRAM_SIDE):
        return _eigenpair_by_gram_matrix(
            entries, rows, columns, sorted(label for (label,) in labels)
        )
    if labels := collect_at_most(entries.select(rows).distinct(), GRAM_SIDE):
        eigenvalue, row_weights = _eigenpair_by_gram_matrix(
            entries, columns, rows, sorted(label for (label,) in labels)
        )
        return eigenvalue, _linear_combination(
            columns, (eigenvalue**-0.5, _matvec(entries, row_weights, rows, columns))
        )
    return _eigenpair_by_lanczos(entries, rows, columns)


def _eigenpair_by_gram_matrix(
    entries: DataFrame, large_dim: str, small_dim: str, labels: list
) -> tuple[float, DataFrame]:
    sparse_rows = (
        entries.groupBy(large_dim)
        .agg(collect_list(struct(small_dim, "value")).alias("line"))
        .select("line")
    )
    partial_sums = sparse_rows.mapInArrow(
        partial(_partial_gram_matrix, pa.array(labels)), "cell long, part double"
    )
    flat_indices, sums = (
        partial_sums.groupBy("cell").agg(F.sum("part")).toArrow().columns
    )
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.bincount(flat_indices, sums, len(labels) ** 2).reshape(len(labels), -1)
    )
    weights = pa.table({small_dim: labels, "weight": eigenvectors[:, -1]})
    return float(eigenvalues[-1]), entries.sparkSession.createDataFrame(weights)


def _partial_gram_matrix(
    labels: pa.Array, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute the lower triangle of X'X for one partition of X, whose rows are lists of (label, value) pairs."""
    gram = np.zeros((len(labels), len(labels)))
    for batch in batches:
        for start in range(0, batch.num_rows, GRAM_BATCH_ROWS):
            sparse_rows = batch["line"].slice(start, GRAM_BATCH_ROWS)
            entry_labels, entry_values = sparse_rows.flatten().flatten()
            dense = np.zeros((len(sparse_rows), len(labels)))
            dense[
                np.repeat(np.arange(len(sparse_rows)), sparse_rows.value_lengths()),
                pc.index_in(entry_labels, labels),
            ] = entry_values
            gram += dense.T @ dense
    flat_indices = np.flatnonzero(np.tril(gram))
    yield pa.record_batch({"cell": flat_indices, "part": gram.ravel()[flat_indices]})


def _eigenpair_by_lanczos(
    entries: DataFrame, rows: str, columns: str
) -> tuple[float, DataFrame]:
    """Run Lanczos iteration, storing vectors unnormalized with their norms. Only the tridiagonal matrix is collected."""
    vectors = [
        written(
            entries.select(columns)
            .distinct()
            .withColumn("weight", xxhash64(columns) / 2.0**63)
        )
    ]
    norms, diagonal = [_l2_norm(vectors[0])], []
    for step in count():
        scores = written(_matvec(entries, vectors[step], columns, rows))
        diagonal.append((_l2_norm(scores) / norms[step]) ** 2)
        terms = [
            (1, _matvec(entries, scores, rows, columns)),
            (-diagonal[step], vectors[step]),
        ]
        if step:
            terms.append((-(norms[step] ** 2) / norms[step - 1], vectors[step - 1]))
        vectors.append(
            written(
                _linear_combination(
                    columns, *((factor / norms[step], term) for factor, term in terms)
                )
            )
        )
        norms.append(_l2_norm(vectors[-1]))
        eigenvalues, eigenvectors = np.linalg.eigh(
            np.diag(diagonal) + np.diag(norms[1:-1], -1)
        )
        if norms[-1] * abs(eigenvectors[-1, -1]) <= TOLERANCE * eigenvalues[-1]:
            return float(eigenvalues[-1]), written(
                _linear_combination(
                    columns, *zip(eigenvectors[:, -1] / norms[:-1], vectors)
                )
            )


def _matvec(
    entries: DataFrame, vector: DataFrame, join_key: str, group_key: str
) -> DataFrame:
    weight = F.sum(col("value") * col("weight")).alias("weight")
    return (
        entries.join(broadcast_if_small(vector), join_key)
        .groupBy(group_key)
        .agg(weight)
    )


def _linear_combination(side: str, *terms: tuple[float, DataFrame]) -> DataFrame:
    scaled = (
        vector.withColumn("weight", col("weight") * float(factor))
        for factor, vector in terms
    )
    return stack(*scaled).groupBy(side).agg(F.sum("weight").alias("weight"))


def _l2_norm(vector: DataFrame) -> float:
    return vector.agg(F.sum(col("weight") * col("weight"))).first()[0] ** 0.5
