"""Queries on the bipartite graph of users and the products they reviewed."""

from pyspark.sql import DataFrame, SparkSession

from shelfloom.operators import graph, grouping
from shelfloom.operators.core import core
from shelfloom.operators.overlap import find_item_neighbours
from shelfloom.operators.similar_users import similar_users
from shelfloom.plans.inputs import read_reviews


def review_graph_core(spark: SparkSession, folder: str) -> DataFrame:
    """Return the k-core: users and products with enough reviews for collaborative filtering."""
    return core(read_reviews(spark, folder))


def review_graph_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of products linked by shared users."""
    return grouping.connected_components(read_reviews(spark, folder))


def product_walk_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each product's PageRank, an alternative to count-based popularity."""
    return graph.product_pagerank(read_reviews(spark, folder))


def rating_biases(spark: SparkSession, folder: str) -> DataFrame:
    """Compute adjusted mean ratings that separate product bias from user bias."""
    return graph.RatingBiases.fit(read_reviews(spark, folder)).adjusted_ratings()


def product_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect communities of products with shared reviewers, regardless of catalog category."""
    reviews = read_reviews(spark, folder)
    return grouping.detect_communities(reviews, find_item_neighbours(reviews))


def similar_reviewers(spark: SparkSession, folder: str) -> DataFrame:
    """Find user pairs with similar product sets, a sign of shared preferences or review rings."""
    return similar_users(read_reviews(spark, folder))
