"""Queries that report data quality issues in the exports and their impact."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfloom.operators import quality
from shelfloom.operators.features import with_review_features
from shelfloom.plans.inputs import (
    output_path,
    read_catalog,
    read_raw_lines,
    read_reviews,
)
from shelfloom.sources.datasets import read_table, write_dataset


def _union_by_dataset(reviews: DataFrame, metadata: DataFrame) -> DataFrame:
    return reviews.select(lit("reviews").alias("dataset"), "*").union(
        metadata.select(lit("metadata"), "*")
    )


def cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the skipped, loaded, removed and kept lines of each raw file."""
    return _union_by_dataset(
        quality.audit_reviews(read_raw_lines(spark, folder, "review_lines")),
        quality.audit_catalog(read_raw_lines(spark, folder, "catalog_lines")),
    )


def json_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the keys and JSON types in the raw files to detect schema drift."""
    return _union_by_dataset(
        quality.field_profile(read_raw_lines(spark, folder, "review_lines")),
        quality.field_profile(read_raw_lines(spark, folder, "catalog_lines")),
    )


def review_rejects(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Quarantine every review line that ingestion drops, with the rejection reason."""
    rejects = quality.review_rejects(read_raw_lines(spark, folder, "review_lines"))
    return write_dataset(rejects, output_path(spark, output, "review_quarantine"))


def catalog_rejects(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Quarantine every catalog line that ingestion drops, with the rejection reason."""
    rejects = quality.catalog_rejects(read_raw_lines(spark, folder, "catalog_lines"))
    return write_dataset(rejects, output_path(spark, output, "catalog_quarantine"))


def uncatalogued_products(spark: SparkSession, folder: str) -> DataFrame:
    """Find reviewed products missing from the catalog, and therefore from the feature table."""
    return quality.uncatalogued_products(
        read_reviews(spark, folder), read_catalog(spark, folder)
    )


def misspelt_product_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Find uncatalogued product IDs that match a catalog key after trimming and uppercasing."""
    return quality.misspelt_product_ids(
        read_reviews(spark, folder), read_catalog(spark, folder)
    )


def product_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Group products with identical features and description into variant families."""
    return quality.product_variants(read_catalog(spark, folder))


def catalog_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate product keys and list the fields with conflicting values."""
    return quality.key_conflicts(read_table(spark, folder, "products"))


def feature_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the numeric product features per category, showing how often each is zero-filled."""
    features = with_review_features(
        read_catalog(spark, folder), read_reviews(spark, folder)
    )
    return quality.feature_profile(features)
