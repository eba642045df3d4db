"""Queries for product similarity and user recommendations."""

from pyspark.sql import DataFrame, SparkSession

from shelfloom.operators import categories, overlap
from shelfloom.operators.content import TextSpace
from shelfloom.operators.evaluation import backtest
from shelfloom.operators.popular import recommend_popular_unseen
from shelfloom.operators.review_stats import rating_totals, with_rating_totals
from shelfloom.plans.inputs import (
    read_catalog,
    read_catalog_text,
    read_products,
    read_reviews,
)


def user_category_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each user's review count, review share and average rating per category."""
    reviews = read_reviews(spark, folder)
    products = read_products(spark, folder)
    return categories.user_category_affinity(reviews, products)


def popular_unseen_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend to each user the ten most popular catalog products they have not reviewed."""
    reviews = read_reviews(spark, folder)
    products = read_catalog(spark, folder).select("parent_asin").distinct()
    return recommend_popular_unseen(with_rating_totals(products, reviews), reviews)


def also_reviewed_products(spark: SparkSession, folder: str) -> DataFrame:
    """Find each product's ten nearest neighbours by cosine similarity of their reviewer sets."""
    return overlap.find_item_neighbours(read_reviews(spark, folder))


def neighbour_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend ten products per user with item-based collaborative filtering."""
    reviews = read_reviews(spark, folder)
    return overlap.recommend_from_neighbours(
        reviews, overlap.find_item_neighbours(reviews)
    )


def product_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequent itemsets of two or three co-reviewed products as bundle candidates."""
    return overlap.find_frequent_itemsets(read_reviews(spark, folder))


def content_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend to each user the ten unreviewed products most similar to their text profile."""
    return TextSpace.of(read_catalog_text(spark, folder)).recommend(
        read_reviews(spark, folder)
    )


def popularity_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest popularity-based recommendations against the holdout reviews."""

    def recommend(train_df: DataFrame, user_histories: DataFrame, k: int) -> DataFrame:
        return recommend_popular_unseen(
            rating_totals(train_df, "parent_asin"), user_histories, k
        )

    return backtest(read_reviews(spark, folder), recommend)


def neighbour_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest item-based recommendations for comparison with the popularity baseline."""

    def recommend(train_df: DataFrame, user_histories: DataFrame, k: int) -> DataFrame:
        return overlap.recommend_from_neighbours(
            user_histories, overlap.find_item_neighbours(train_df), k
        )

    return backtest(read_reviews(spark, folder), recommend)
