"""Queries that load the raw JSON Lines exports."""

from pyspark.sql import DataFrame, SparkSession

from shelfloom.jobs.feature_datasets import build_feature_datasets
from shelfloom.jobs.ingest import ingest_catalog, ingest_reviews
from shelfloom.operators.parsing import load_catalog, load_reviews
from shelfloom.operators.tfidf import vectors_to_arrays
from shelfloom.plans.inputs import output_folder, unpack_lines
from shelfloom.sources.json_lines import read_lines


def feature_datasets_job(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Write the five feature datasets from both raw files and return the product features."""
    review_source = unpack_lines(spark, folder, "review_lines")
    catalog_source = unpack_lines(spark, folder, "catalog_lines")
    output = output_folder(spark, output)
    build_feature_datasets(spark, review_source, catalog_source, output)
    return vectors_to_arrays(spark.read.parquet(f"{output}/product_features"))


def review_ingest(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Parse and validate the raw reviews, add the review date, and write the result."""
    source = unpack_lines(spark, folder, "review_lines")
    return ingest_reviews(spark, source, output_folder(spark, output)).rows


def catalog_ingest(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Parse the raw catalog leniently, clean its keys and prices, and write the result."""
    source = unpack_lines(spark, folder, "catalog_lines")
    return ingest_catalog(spark, source, output_folder(spark, output)).rows


def reviews_loaded(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the raw reviews into typed, unvalidated columns for inspection or custom validation."""
    return load_reviews(read_lines(spark, unpack_lines(spark, folder, "review_lines")))


def catalog_loaded(spark: SparkSession, folder: str) -> DataFrame:
    """Return the parseable raw catalog records as typed columns, before key and price validation."""
    return load_catalog(read_lines(spark, unpack_lines(spark, folder, "catalog_lines")))
