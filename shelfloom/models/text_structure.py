"""K-means clusters and dense embeddings of the catalog's L2-normalized text vectors."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, arrow_udf, get, lit

from shelfloom.functions.sparse_rows import SparseRows, to_list_array
from shelfloom.functions.vectors import entries, stored_indices, stored_values
from shelfloom.operators.linear_algebra import gram_matrices, project
from shelfloom.operators.tfidf import (
    VECTOR_COLUMN,
    CatalogVectors,
    vectors_to_arrays,
    normalize_vectors,
)
from shelfloom.settings import NUM_BUCKETS
from shelfloom.sources.datasets import write_dataset
from shelfloom.sources.scratch import materialize

_ID_COLUMNS = ("record_no", "parent_asin")


def save_matrix(spark: SparkSession, matrix: np.ndarray, path: str) -> None:
    """Write a matrix of centroids or basis vectors as rows of ``id`` and ``values``."""
    table = pa.table(
        {"id": np.arange(len(matrix), dtype=np.int32), "values": to_list_array(matrix)}
    )
    write_dataset(spark.createDataFrame(table).coalesce(1), path)


def load_matrix(spark: SparkSession, path: str) -> np.ndarray:
    """Read a matrix written by ``save_matrix``."""
    return np.array(
        [row["values"] for row in sorted(spark.read.parquet(path).collect())]
    )


def _records_with_text(catalog: DataFrame, num_buckets: int) -> DataFrame:
    records = CatalogVectors.fit(catalog, num_buckets, _ID_COLUMNS).records
    return normalize_vectors(
        records.filter(array_max(stored_values(VECTOR_COLUMN)) > 0)
    )


@dataclass(frozen=True, eq=False)
class TextClusters:
    """Cluster centroids, plus each record's cluster assignment and distance to its centroid."""

    centres: np.ndarray
    records: DataFrame

    @classmethod
    def fit(
        cls,
        catalog: DataFrame,
        k: int = 20,
        iterations: int = 20,
        num_buckets: int = NUM_BUCKETS,
    ) -> "TextClusters":
        """Run k-means on the records that have text."""
        records = _records_with_text(catalog, num_buckets)
        if records.isEmpty():
            assignments = records.withColumn("cluster_id", lit(0))
        else:
            # The block solver fails when there are fewer distinct vectors than clusters.
            k_means = KMeans(k=k, maxIter=iterations, tol=0.02, seed=0, solver="row")
            model = k_means.setParams(
                featuresCol=VECTOR_COLUMN, predictionCol="cluster_id"
            ).fit(records)
            assignments = materialize(model.transform(records))

        # The model's centroids predate the final assignment step, so recompute them.
        sizes = np.zeros(k, np.int64)
        for cluster, size in assignments.groupBy("cluster_id").count().collect():
            sizes[cluster] = size
        grouped = assignments.select("cluster_id", entries(VECTOR_COLUMN)).groupBy(
            "cluster_id", "bucket"
        )
        cluster, bucket, weight_sum = (
            column.to_numpy() for column in grouped.sum("weight").toArrow()
        )
        centroids = np.zeros((k, num_buckets))
        centroids[cluster, bucket] = weight_sum / sizes[cluster]

        @arrow_udf("double")
        def distance_to_centroid(
            cluster_id: pa.Array, buckets: pa.Array, weights: pa.Array
        ) -> pa.Array:
            labels = cluster_id.to_numpy()
            distances = np.empty(len(cluster_id))
            for positions, chunk in SparseRows.of_lists(buckets, weights).chunks():
                residuals = chunk.dense(num_buckets) - centroids[labels[positions]]
                distances[positions] = np.linalg.norm(residuals, axis=1)
            return pa.array(distances)

        vector_columns = (stored_indices(VECTOR_COLUMN), stored_values(VECTOR_COLUMN))
        clustered_records = assignments.select(
            *_ID_COLUMNS,
            "cluster_id",
            get(lit(sizes), "cluster_id").alias("cluster_size"),
            distance_to_centroid("cluster_id", *vector_columns).alias("distance"),
        )
        return cls(centroids, clustered_records)


@dataclass(frozen=True, eq=False)
class TextEmbeddings:
    """Orthonormal basis vectors, one per row, and each record's ``embedding`` in that basis."""

    directions: np.ndarray
    records: DataFrame

    @classmethod
    def fit(
        cls, catalog: DataFrame, n_components: int = 32, num_buckets: int = NUM_BUCKETS
    ) -> "TextEmbeddings":
        """Compute an exact truncated SVD from a Gram matrix built in one distributed pass."""
        records = vectors_to_arrays(_records_with_text(catalog, num_buckets), prefix="")
        (gram,) = gram_matrices(records, num_buckets, lit(0))
        components = np.linalg.eigh(gram).eigenvectors[:, ::-1][:, :n_components]
        # Eigenvector signs are arbitrary; normalize them to keep embeddings comparable across runs.
        largest_loadings = components[
            np.abs(components).argmax(axis=0), np.arange(components.shape[1])
        ]
        basis = components * np.sign(largest_loadings)
        return cls(
            basis.T, records.select(*_ID_COLUMNS, project(basis).alias("embedding"))
        )
