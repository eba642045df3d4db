"""Queries that build the product and user feature tables and their intermediate results."""

from pyspark.sql import DataFrame, SparkSession

from shelfloom.operators import features, review_stats
from shelfloom.operators.sampling import sample_rows
from shelfloom.operators.tfidf import CatalogVectors, vectors_to_arrays
from shelfloom.plans.inputs import (
    output_path,
    read_catalog,
    read_catalog_text,
    read_reviews,
)
from shelfloom.settings import SAMPLE_FRACTION, SAMPLE_SIZE
from shelfloom.sources.datasets import write_dataset


def reviews_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid decoded reviews with defaults and dates, as used by all features."""
    return read_reviews(spark, folder)


def catalog_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Return decoded catalog records with a non-null key, flattened text and a valid price or 0."""
    return read_catalog(spark, folder)


def product_features(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Write each record's attributes, review statistics, TF-IDF vector and popularity."""
    table = features.product_features(
        read_catalog_text(spark, folder), read_reviews(spark, folder)
    )
    return vectors_to_arrays(
        write_dataset(table, output_path(spark, output, "product_features"))
    )


def user_stats(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Write each user's review count and mean rating."""
    table = review_stats.user_stats(read_reviews(spark, folder))
    return write_dataset(table, output_path(spark, output, "user_stats"))


def review_sample(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    fraction: float = SAMPLE_FRACTION,
    size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Write a small seeded sample of the cleaned reviews."""
    sample = sample_rows(read_reviews(spark, folder), fraction, size)
    return write_dataset(sample, output_path(spark, output, "sample_reviews"))


def product_review_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate rating, helpfulness and recency per reviewed product, even if not in the catalog."""
    return review_stats.product_review_stats(read_reviews(spark, folder))


def product_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute popularity for all records, reviewed or not, without reading long text columns."""
    records = read_catalog(spark, folder).select("record_no", "parent_asin", "title")
    return features.with_review_features(records, read_reviews(spark, folder)).select(
        *records.columns, "review_count", "avg_user_rating", "popularity_score"
    )


def latest_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rating matrix: the latest rating for each user-product pair."""
    return review_stats.latest_ratings(read_reviews(spark, folder))


def product_vector_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join separately computed TF-IDF vectors to the catalog's titles on the product key."""
    vectors = CatalogVectors.fit(read_catalog_text(spark, folder)).records
    vectors = vectors.withColumnRenamed("record_no", "vector_record_no")
    titles = read_catalog(spark, folder).select("record_no", "parent_asin", "title")
    return features.attach_vectors(titles, vectors_to_arrays(vectors)).select(
        "record_no",
        "vector_record_no",
        "parent_asin",
        "title",
        "tfidf_buckets",
        "tfidf_weights",
    )
