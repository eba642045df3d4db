"""Queries that write the initial tables and update them incrementally from the weekly exports."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfloom.jobs.refresh import (
    DocumentFrequencies,
    ExportStore,
    ProductStats,
    UserStats,
)
from shelfloom.operators.changes import feature_changes
from shelfloom.plans.inputs import (
    output_path,
    read_catalog,
    read_catalog_text,
    read_products,
    read_reviews,
)


def _refreshed_stats(
    spark: SparkSession, folder: str, kind: type[ProductStats | UserStats], path: str
) -> DataFrame:
    """Build and incrementally refresh the statistics, dropping review text since none uses it."""
    store = ExportStore.of_reviews(spark, f"{path}/store")
    store.initialize(read_reviews(spark, folder).drop("title", "text"))
    stats = kind(store, f"{path}/totals")
    stats.refresh()
    store.merge(read_reviews(spark, folder, "review_updates").drop("title", "text"))
    stats.refresh()
    return stats.read()


def catalog_upsert(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Upsert the catalog exports into a stored catalog with one current record per product."""
    store = ExportStore.of_catalog(spark, output_path(spark, output, "catalog_store"))
    store.initialize(read_catalog(spark, folder))
    store.merge(read_catalog(spark, folder, "product_updates"))
    return store.read()


def review_upsert(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Upsert new, late-arriving and edited reviews into the stored reviews."""
    store = ExportStore.of_reviews(spark, output_path(spark, output, "review_store"))
    store.initialize(read_reviews(spark, folder))
    store.merge(read_reviews(spark, folder, "review_updates"))
    return store.read().drop("exported_on")


def product_stats_refresh(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Update the stored statistics of the products affected by the review exports."""
    path = output_path(spark, output, "refreshed_product_stats")
    return _refreshed_stats(spark, folder, ProductStats, path)


def user_stats_refresh(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Update the stored statistics and ``refreshed_on`` of users affected by the review exports."""
    path = output_path(spark, output, "refreshed_user_stats")
    return _refreshed_stats(spark, folder, UserStats, path)


def idf_refresh(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Update the stored document frequencies; return old and new frequency and IDF per bucket."""
    path = output_path(spark, output, "refreshed_text_weights")
    store = ExportStore.of_catalog(spark, f"{path}/store")
    store.initialize(read_catalog_text(spark, folder))
    frequencies = DocumentFrequencies(store, f"{path}/totals")
    frequencies.refresh()
    store.merge(read_catalog(spark, folder, "product_updates"))
    frequencies.refresh()
    old = frequencies.read(version=0)
    new = frequencies.read()
    comparison = {
        "bucket": pa.array(range(new.num_buckets), pa.int32()),
        "old_doc_freq": old.doc_freq,
        "new_doc_freq": new.doc_freq,
        "old_idf": old.idf,
        "new_idf": new.idf,
    }
    return spark.createDataFrame(pa.table(comparison))


def product_feature_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the product features inserted or updated by the exports, for incremental reloads."""
    return feature_changes(
        read_products(spark, folder),
        read_reviews(spark, folder),
        read_catalog(spark, folder, "product_updates"),
        read_reviews(spark, folder, "review_updates"),
    )
