"""Hashed TF-IDF vectors of cleaned catalog records."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import ElementwiseProduct, HashingTF, Normalizer, Tokenizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, explode, lit

from shelfloom.functions import vectors
from shelfloom.functions.catalog import combined_text
from shelfloom.operators.cleaning import latest_products
from shelfloom.settings import NUM_BUCKETS
from shelfloom.sources.datasets import write_dataset
from shelfloom.sources.scratch import materialize

VECTOR_COLUMN = "tfidf_features"

# Every record is also counted in this sentinel bucket, so the same pass yields the document count.
_DOC_COUNT_BUCKET = -1


def tokenize(df: DataFrame, text_col: str) -> DataFrame:
    """Add ``words`` by lower-casing ``text_col`` and splitting on each ASCII whitespace character.

    Punctuation and empty tokens are preserved, except for trailing empty tokens.
    """
    return Tokenizer(inputCol=text_col, outputCol="words").transform(df)


def hash_words(df: DataFrame, num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """Replace ``words`` with ``term_counts``, a sparse vector of counts per hash bucket."""
    hashing_tf = HashingTF(
        inputCol="words", outputCol="term_counts", numFeatures=num_buckets
    )
    return hashing_tf.transform(df).drop("words")


def with_terms(catalog: DataFrame) -> DataFrame:
    """Add each record's ``combined_text`` and its ``words``."""
    return tokenize(
        catalog.withColumn("combined_text", combined_text()), "combined_text"
    )


def with_term_counts(catalog: DataFrame, num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """Add each record's ``term_counts``."""
    return hash_words(with_terms(catalog), num_buckets).drop("combined_text")


def document_frequencies(tf_vectors: DataFrame, sign: Column | int = 1) -> DataFrame:
    """Compute ``doc_freq`` for each nonempty ``bucket``, with the record count in bucket -1.

    The counts are additive; records with a ``sign`` of -1 are subtracted.
    """
    buckets = array_append(vectors.stored_indices("term_counts"), _DOC_COUNT_BUCKET)
    by_bucket = tf_vectors.withColumn("bucket", explode(buckets)).groupBy("bucket")
    return by_bucket.agg(F.sum(lit(sign)).alias("doc_freq"))


@dataclass(frozen=True, eq=False)
class TextWeights:
    """Fitted document frequencies: one count per bucket, regardless of catalog size."""

    n_records: int
    doc_freq: np.ndarray

    @classmethod
    def fit(cls, catalog: DataFrame, num_buckets: int = NUM_BUCKETS) -> "TextWeights":
        """Fit on all records, including those with duplicate keys or no text."""
        frequencies = document_frequencies(with_term_counts(catalog, num_buckets))
        return cls.from_frequencies(frequencies, num_buckets)

    @classmethod
    def from_frequencies(
        cls, frequencies: DataFrame, num_buckets: int
    ) -> "TextWeights":
        """Read the rows of ``document_frequencies``."""
        counts = dict(frequencies.select("bucket", "doc_freq").collect())
        doc_freq = np.array(
            [counts.get(bucket, 0) for bucket in range(num_buckets)], np.int64
        )
        return cls(counts.get(_DOC_COUNT_BUCKET, 0), doc_freq)

    @property
    def num_buckets(self) -> int:
        """The dimension of the vectors."""
        return len(self.doc_freq)

    @property
    def idf(self) -> np.ndarray:
        """The smoothed inverse document frequency; 0 for a bucket that every record uses."""
        return np.log((self.n_records + 1) / (self.doc_freq + 1))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return ``bucket``, ``doc_freq`` and ``idf`` for all buckets, including empty ones."""
        buckets = np.arange(self.num_buckets, dtype=np.int32)
        return spark.createDataFrame(
            pa.table({"bucket": buckets, "doc_freq": self.doc_freq, "idf": self.idf})
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the weights as a Parquet dataset, overwriting any existing one."""
        table = self.to_frame(spark).withColumn(
            "n_records", lit(self.n_records).cast("bigint")
        )
        write_dataset(table.coalesce(1), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TextWeights":
        """Load weights written by ``save``."""
        rows = sorted(
            spark.read.parquet(path).select("bucket", "doc_freq", "n_records").collect()
        )
        return cls(
            rows[0].n_records, np.array([row.doc_freq for row in rows], np.int64)
        )

    def weigh(self, tf_vectors: DataFrame) -> DataFrame:
        """Replace ``term_counts`` with the IDF-scaled, unnormalized sparse ``tfidf_features``."""
        idf_scaler = ElementwiseProduct(
            scalingVec=Vectors.dense(self.idf),
            inputCol="term_counts",
            outputCol=VECTOR_COLUMN,
        )
        return idf_scaler.transform(tf_vectors).drop("term_counts")

    def vectorize(self, catalog: DataFrame) -> DataFrame:
        """Add ``tfidf_features`` to records, including ones not seen during fitting."""
        return self.weigh(with_term_counts(catalog, self.num_buckets))


@dataclass(frozen=True)
class CatalogVectors:
    """Weights fitted on a catalog, and its ``records`` with their ``tfidf_features``."""

    weights: TextWeights
    records: DataFrame

    @classmethod
    def fit(
        cls,
        catalog: DataFrame,
        num_buckets: int = NUM_BUCKETS,
        keep_cols: Sequence[str] = ("record_no", "parent_asin"),
    ) -> "CatalogVectors":
        """Fit and apply weights, tokenizing once; retain only ``keep_cols`` from the input."""
        tf_vectors = materialize(
            with_term_counts(catalog, num_buckets).select(*keep_cols, "term_counts")
        )
        weights = TextWeights.from_frequencies(
            document_frequencies(tf_vectors), num_buckets
        )
        return cls(weights, weights.weigh(tf_vectors))


def normalize_vectors(df: DataFrame) -> DataFrame:
    """L2-normalize ``tfidf_features``. Zero vectors are unchanged."""
    normalized = Normalizer(inputCol=VECTOR_COLUMN, outputCol="unit_vector").transform(
        df
    )
    return normalized.withColumn(VECTOR_COLUMN, col("unit_vector")).drop("unit_vector")


def vectors_to_arrays(df: DataFrame, prefix: str = "tfidf_") -> DataFrame:
    """Replace ``tfidf_features`` with two array columns: its nonzero buckets and their weights."""
    array_cols = [
        vectors.nonzero_indices(VECTOR_COLUMN).alias(f"{prefix}buckets"),
        vectors.nonzero_values(VECTOR_COLUMN).alias(f"{prefix}weights"),
    ]
    position = df.columns.index(VECTOR_COLUMN)
    return df.select(*df.columns[:position], *array_cols, *df.columns[position + 1 :])


def product_unit_vectors(
    catalog: DataFrame, num_buckets: int, keep_cols: Sequence[str]
) -> DataFrame:
    """Return each product's ``keep_cols`` and its unit vector as ``buckets`` and ``weights``."""
    records = CatalogVectors.fit(
        catalog, num_buckets, ["record_no", "parent_asin", *keep_cols]
    ).records
    return vectors_to_arrays(normalize_vectors(latest_products(records)), prefix="")
