"""K-means clustering and principal component analysis (PCA) for dense vectors.

Input rows have ``id`` and ``vector``; every vector is L2-normalized first.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from twinsift.kernels.batches import matrix_to_list_array, to_normalized_matrix
from twinsift.operators.frames import get_key_type
from twinsift.scratch import materialize_with_count, materialize
from twinsift.sources.tables import Table


def cluster_into_cells(
    vectors: DataFrame, cell_count: int, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Run k-means. Return each cell's centroid as ``center``, and the rows with ``cell_id`` and ``squared_distance``."""
    if cell_count < 1:
        raise ValueError(f"The number of cells must be positive, not {cell_count}")
    normalized = Normalizer(inputCol="raw", outputCol="features").transform(
        vectors.select("id", array_to_vector(col("vector")).alias("raw"))
    )
    points, point_count = materialize_with_count(normalized.drop("raw"))
    if point_count and cell_count > 1:
        assignments = (
            KMeans(k=cell_count, predictionCol="cell_id", maxIter=25, seed=seed)
            .fit(points)
            .transform(points)
        )
    else:
        assignments = points.withColumn("cell_id", lit(0))

    mean = vector_to_array(Summarizer.mean(col("features")))
    centroids = materialize(assignments.groupBy("cell_id").agg(mean.alias("center")))
    distance_expr = "aggregate(zip_with(vector, center, (a, b) -> (a - b) * (a - b)), 0D, (total, part) -> total + part)"
    joined = assignments.withColumn("vector", vector_to_array(col("features"))).join(
        broadcast(centroids), "cell_id"
    )
    return centroids, joined.selectExpr(
        "id", "vector", f"{distance_expr} AS squared_distance", "cell_id"
    )


@dataclass(frozen=True)
class Projection:
    """A PCA projection: the ``mean`` vector, and orthonormal principal components as the rows of ``axes``."""

    mean: np.ndarray
    axes: np.ndarray

    @classmethod
    def learn(cls, vectors: DataFrame, input_dim: int, output_dim: int) -> Projection:
        """Fit PCA in one pass by summing moment matrices, whose size depends only on ``input_dim``."""
        if not 0 < output_dim <= input_dim:
            raise ValueError(f"Cannot reduce {input_dim} values to {output_dim}")

        def accumulate_moments(batches):
            total = np.zeros((input_dim + 1, input_dim + 1))
            for batch in batches:
                # Prepend a column of ones so the Gram matrix also contains the row count and column sums.
                augmented = np.insert(to_normalized_matrix(batch), 0, 1.0, axis=1)
                total += augmented.T @ augmented
            yield pa.record_batch(
                {"cell": np.arange(total.size), "value": total.ravel()}
            )

        sums = np.zeros((input_dim + 1, input_dim + 1))
        partial_sums = vectors.select("vector").mapInArrow(
            accumulate_moments, "cell bigint, value double"
        )
        for flat_index, value in partial_sums.groupBy("cell").sum("value").collect():
            sums.flat[flat_index] = value
        means = sums / max(sums[0, 0], 1)
        covariance = means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:])
        return cls(means[0, 1:], np.linalg.eigh(covariance)[1].T[::-1][:output_dim])

    @classmethod
    def load(cls, table: Table) -> Projection:
        return cls(*map(np.array, table.read().select("mean", "axes").first()))

    def save(self, table: Table) -> None:
        arrow_table = pa.table(
            {"mean": [self.mean.tolist()], "axes": [self.axes.tolist()]}
        )
        table.overwrite(table.spark.createDataFrame(arrow_table))

    def reduce(self, vectors: DataFrame) -> DataFrame:
        """Return each vector's projected coordinates (``reduced``) and squared reconstruction error (``residual``)."""
        mean, axes = self.mean, self.axes

        def project(batches):
            for batch in batches:
                centered = to_normalized_matrix(batch) - mean
                reduced = centered @ axes.T
                residual = ((centered - reduced @ axes) ** 2).sum(axis=1)
                yield pa.record_batch(
                    {
                        "id": batch["id"],
                        "reduced": matrix_to_list_array(reduced),
                        "residual": residual,
                    }
                )

        return vectors.mapInArrow(
            project,
            f"id {get_key_type(vectors)}, reduced array<double>, residual double",
        )
