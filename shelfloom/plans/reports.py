"""Queries that report on assortment, prices, audiences and trends."""

from pyspark.sql import DataFrame, SparkSession

from shelfloom.operators import reports
from shelfloom.plans.inputs import read_catalog, read_products, read_reviews


def top_products_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the twenty most popular products in each category."""
    products = read_products(spark, folder)
    reviews = read_reviews(spark, folder)
    return reports.top_products_by_category(products, reviews)


def category_store_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up assortment, prices, ratings and unreviewed counts by store, category and overall."""
    return reports.category_store_rollup(
        read_products(spark, folder), read_reviews(spark, folder)
    )


def product_monthly_history(spark: SparkSession, folder: str) -> DataFrame:
    """Compute cumulative product stats and popularity per month with reviews, for backfills."""
    return reports.monthly_history(read_reviews(spark, folder))


def trending_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return each month's top ten products by month-over-month increase in review count."""
    return reports.trending_products(read_reviews(spark, folder))


def reviewer_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate distinct reviewer counts per store, per category and overall."""
    return reports.audience_reach(
        read_products(spark, folder), read_reviews(spark, folder)
    )


def price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute price quantiles per category, to define price bands and validate the price limit."""
    return reports.price_quantiles(read_catalog(spark, folder))
