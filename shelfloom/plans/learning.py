"""Queries that train, save and apply models.

Review-based models train only on reviews before ``settings.HOLDOUT_START``, so that they can be
evaluated on the later reviews as a holdout set.
"""

import json

from pyspark.sql import DataFrame, SparkSession

from shelfloom.models.categories import predict_categories
from shelfloom.models.factors import AffinityModel, RatingModel
from shelfloom.models.hybrid import (
    OUTPUT_ATTRIBUTES,
    CandidateGenerator,
    HybridRecommender,
)
from shelfloom.models.imputation import estimate_prices, estimate_ratings
from shelfloom.models.liking import LikingModel
from shelfloom.models.sentiment import SentimentModel
from shelfloom.models.text_structure import TextClusters, TextEmbeddings, save_matrix
from shelfloom.models.topics import Topics
from shelfloom.operators.content import TextSpace
from shelfloom.operators.review_stats import USER_PRODUCT_KEY, split_by_time
from shelfloom.plans.inputs import (
    output_folder,
    output_path,
    read_catalog_text,
    read_products,
    read_reviews,
)
from shelfloom.sizing import repartition_small_scan
from shelfloom.sources.datasets import write_dataset
from shelfloom.sources.files import write_text
from shelfloom.sources.scratch import materialize


def rating_factor_model(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Fit user and product latent factors on training ratings and predict the holdout ratings."""
    train_df, holdout_df = split_by_time(read_reviews(spark, folder))
    return (
        RatingModel.fit(train_df)
        .save(output_path(spark, output, "rating_model"))
        .predict(holdout_df)
    )


def factor_recommendations(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Fit latent factors on implicit feedback and write ten unseen products per known user."""
    train_df, _ = split_by_time(read_reviews(spark, folder))
    output = output_folder(spark, output)
    model = AffinityModel.fit(train_df).save(f"{output}/affinity_model")
    return write_dataset(model.recommend(train_df), f"{output}/factor_recommendations")


def learned_ranking(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Train a ranker on the feature tables and rank each user's holdout products."""
    train_df, holdout_df = split_by_time(read_reviews(spark, folder))
    model = LikingModel.fit(train_df, read_products(spark, folder))
    model.save(output_path(spark, output, "liking_model"))
    return model.rank(holdout_df)


def hybrid_recommendations(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Rerank popular, co-reviewed and text-similar candidates and write the final recommendations.

    These recommendations are for publishing, so they use all reviews, including the holdout set.
    """
    # Training and inference both scan these repeatedly, so prune columns and materialize them once.
    reviews = materialize(
        read_reviews(spark, folder).select(*USER_PRODUCT_KEY, "rating", "timestamp")
    )
    products = materialize(read_products(spark, folder).select(*OUTPUT_ATTRIBUTES))
    text_space = TextSpace.of(read_catalog_text(spark, folder))
    model = HybridRecommender.fit(reviews, CandidateGenerator(products, text_space))
    output = output_folder(spark, output)
    model.save(spark, f"{output}/hybrid_ranker")
    return write_dataset(model.recommend(reviews), f"{output}/hybrid_recommendations")


def review_sentiment(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Fit a sentiment model on the text of training reviews and score the holdout reviews."""
    train_df, holdout_df = split_by_time(
        repartition_small_scan(read_reviews(spark, folder))
    )
    model = SentimentModel.fit(train_df)
    model.save(spark, output_path(spark, output, "sentiment_model"))
    return model.score(holdout_df).select(
        *USER_PRODUCT_KEY, "timestamp", "rating", "sentiment"
    )


def cold_start_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each product's mean rating from its catalog record, to cover unreviewed products."""
    return estimate_ratings(
        read_catalog_text(spark, folder), read_reviews(spark, folder)
    )


def price_estimation(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each product's price from text, category and store, to impute missing prices."""
    return estimate_prices(read_catalog_text(spark, folder))


def category_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each product's category from text, to impute missing labels and detect wrong ones."""
    return predict_categories(read_catalog_text(spark, folder))


def product_text_clusters(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Group the catalog into twenty clusters by text similarity and save the centroids."""
    clusters = TextClusters.fit(read_catalog_text(spark, folder))
    save_matrix(spark, clusters.centres, output_path(spark, output, "cluster_centres"))
    return clusters.records


def product_embeddings(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Reduce each text vector to a 32-dimensional embedding and save the projection matrix."""
    embeddings = TextEmbeddings.fit(read_catalog_text(spark, folder))
    save_matrix(
        spark, embeddings.directions, output_path(spark, output, "embedding_directions")
    )
    return embeddings.records


def product_topics(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Return each product's topic distribution and the top terms of its dominant topic.

    The terms of all topics are saved as JSON.
    """
    topics = Topics.fit(read_products(spark, folder))
    write_text(
        spark, output_path(spark, output, "topic_terms.json"), json.dumps(topics.terms)
    )
    return topics.products
