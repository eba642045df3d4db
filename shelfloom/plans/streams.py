"""Queries that stream all available data from an export table and return the stored result."""

from pyspark.sql import DataFrame, SparkSession

from shelfloom.operators.cleaning import clean_decoded_catalog, clean_decoded_reviews
from shelfloom.operators.tfidf import TextWeights, vectors_to_arrays
from shelfloom.plans.inputs import (
    output_folder,
    output_path,
    read_catalog_text,
    read_products,
    unpack_lines_once,
)
from shelfloom.schemas import CLEAN_REVIEWS
from shelfloom.sources.datasets import is_complete
from shelfloom.streaming import statistics
from shelfloom.streaming.feeds import read_lines_stream, read_table_stream
from shelfloom.streaming.ingest import append_deduplicated_reviews, ingest_review_lines
from shelfloom.streaming.sessions import LiveSessions
from shelfloom.streaming.vectors import LiveCatalogVectors


def _review_stream(spark: SparkSession, folder: str) -> DataFrame:
    return clean_decoded_reviews(read_table_stream(spark, folder, "reviews"))


def stream_review_ingest(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Append cleaned reviews from incoming JSON Lines files with exactly-once semantics."""
    output = output_folder(spark, output)
    lines = read_lines_stream(
        spark, unpack_lines_once(spark, folder, "review_lines", output)
    )
    ingest_review_lines(lines, output).awaitTermination()
    return spark.read.schema(CLEAN_REVIEWS).parquet(f"{output}/reviews")


def stream_review_dedup(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Deduplicate the review stream, since the source can redeliver records."""
    path = output_path(spark, output, "distinct_reviews")
    append_deduplicated_reviews(_review_stream(spark, folder), path).awaitTermination()
    return spark.read.schema(CLEAN_REVIEWS).parquet(path)


def stream_product_stats(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Incrementally update each product's review statistics and popularity."""
    table = statistics.LiveProductStats(
        spark, output_path(spark, output, "live_product_stats")
    )
    return table.catch_up(_review_stream(spark, folder))


def stream_user_features(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Incrementally update each user's statistics and ten latest products for online ranking."""
    table = statistics.LiveUserFeatures(
        spark, output_path(spark, output, "live_user_features")
    )
    return table.catch_up(_review_stream(spark, folder))


def stream_category_daily(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Track daily review volume and ratings per catalog category."""
    path = output_path(spark, output, "category_daily")
    table = statistics.LiveCategoryDaily(spark, path, read_products(spark, folder))
    return table.catch_up(_review_stream(spark, folder))


def stream_rating_bursts(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Flag products with a burst of low ratings in a three-day sliding window."""
    table = statistics.LiveRatingBursts(
        spark, output_path(spark, output, "rating_bursts")
    )
    return table.catch_up(_review_stream(spark, folder))


def stream_review_sessions(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Sessionize each user's reviews to help identify related purchases or bulk reviewing."""
    table = LiveSessions(spark, output_path(spark, output, "review_sessions"))
    return table.catch_up(_review_stream(spark, folder))


def stream_catalog_vectors(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Vectorize new and updated products using the saved IDF weights of the initial catalog."""
    output = output_folder(spark, output)
    weights_path = f"{output}/text_weights"
    if not is_complete(spark, weights_path):
        TextWeights.fit(read_catalog_text(spark, folder)).save(spark, weights_path)
    weights = TextWeights.load(spark, weights_path)
    table = LiveCatalogVectors(spark, f"{output}/live_vectors", weights)
    updates = clean_decoded_catalog(read_table_stream(spark, folder, "product_updates"))
    return vectors_to_arrays(table.catch_up(updates).drop("exported_on"))
