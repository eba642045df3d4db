"""Shared input readers and output path helpers for queries."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from shelfloom.operators.cleaning import (
    clean_decoded_catalog,
    clean_decoded_reviews,
    latest_products,
)
from shelfloom.sizing import repartition_small_scan
from shelfloom.sources.datasets import SUCCESS_MARKER, read_table
from shelfloom.sources.files import glob
from shelfloom.sources.json_lines import write_lines
from shelfloom.sources.scratch import new_scratch_path


def read_reviews(spark: SparkSession, folder: str, table: str = "reviews") -> DataFrame:
    """Read valid rows from ``reviews`` or ``review_updates``, filling defaults and adding dates."""
    return clean_decoded_reviews(read_table(spark, folder, table))


def read_catalog(
    spark: SparkSession, folder: str, table: str = "products"
) -> DataFrame:
    """Read ``products`` or ``product_updates``, adding text columns and cleaned prices.

    Records without a product key are dropped.
    """
    return clean_decoded_catalog(read_table(spark, folder, table))


def read_catalog_text(spark: SparkSession, folder: str) -> DataFrame:
    """Read the catalog like ``read_catalog``, repartitioning small scans for tokenization."""
    return clean_decoded_catalog(
        repartition_small_scan(read_table(spark, folder, "products"))
    )


def read_raw_lines(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read the numbered raw lines of ``review_lines`` or ``catalog_lines`` for parsing."""
    return repartition_small_scan(read_table(spark, folder, table))


def read_products(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest cleaned record for each product."""
    return latest_products(read_catalog(spark, folder))


def unpack_lines(spark: SparkSession, folder: str, table: str) -> str:
    """Write an archived table of raw lines as JSON Lines files and return their directory."""
    path = new_scratch_path(spark, table)
    write_lines(read_table(spark, folder, table), path)
    return path


def unpack_lines_once(spark: SparkSession, folder: str, table: str, output: str) -> str:
    """Write files like ``unpack_lines``, but under ``output``, reusing any completed write."""
    if not (success_markers := glob(spark, f"{output}/{table}/*/{SUCCESS_MARKER}")):
        path = f"{output}/{table}/{uuid.uuid4().hex}"
        write_lines(read_table(spark, folder, table), path)
        return path
    return min(success_markers).removesuffix(f"/{SUCCESS_MARKER}")


def output_folder(spark: SparkSession, output: str | None = None) -> str:
    """Return a query's output directory: ``output`` if set, else a new shared scratch path."""
    return output or new_scratch_path(spark, "output")


def output_path(spark: SparkSession, output: str | None, dataset: str) -> str:
    """Return the path of ``dataset`` in the output directory."""
    return f"{output_folder(spark, output)}/{dataset}"
