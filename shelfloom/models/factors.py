"""Alternating least squares (ALS) matrix factorization for ratings and recommendations."""

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    sequence,
    size,
    sqrt,
)

from shelfloom.functions.numbers import clip
from shelfloom.functions.vectors import dot
from shelfloom.models.least_squares import LeastSquares
from shelfloom.operators.graph import PRODUCT, USER, RatingBiases
from shelfloom.operators.nearest.index import VectorIndex
from shelfloom.operators.popular import recommend_popular_unseen
from shelfloom.operators.ranking import top_per_group
from shelfloom.operators.review_stats import (
    USER_PRODUCT_KEY,
    filter_by_users,
    rating_totals,
    reviewed_pairs,
    join_user_and_product,
)
from shelfloom.settings import MAX_RATING, MIN_RATING, NEUTRAL_RATING
from shelfloom.sources import files
from shelfloom.sources.datasets import write_dataset
from shelfloom.sources.scratch import materialize, materialize_with_metric


@dataclass(frozen=True)
class RatingModel:
    """Predicts ratings as the mean + user and product ``bias`` + the dot product of ``factors``."""

    mean: float
    users: DataFrame
    products: DataFrame

    @classmethod
    def fit(
        cls,
        reviews: DataFrame,
        rank: int = 8,
        iterations: int = 5,
        regularization: float = 0.4,
    ) -> "RatingModel":
        """Fit the biases, then fit the latent factors to the residuals."""
        biases = RatingBiases.fit(reviews, iterations=2)
        mean = NEUTRAL_RATING if biases.mean is None else biases.mean
        pairs = rating_totals(reviews, *USER_PRODUCT_KEY)
        rated = join_user_and_product(pairs, biases.users, biases.products, reviews)
        baseline = mean + col("user.bias") + col("product.bias")
        residual = col("rating_sum") / col("review_count") - baseline
        als = LeastSquares(rank, iterations, regularization)
        users, products = als.fit(
            rated.select(*USER_PRODUCT_KEY, residual.alias("value"))
        )
        return cls(
            mean,
            biases.users.join(users, USER),
            biases.products.join(products, PRODUCT),
        )

    def predict(self, reviews: DataFrame) -> DataFrame:
        """Predict a rating for each pair in ``reviews``; unknown users or products contribute 0."""
        user, product = col("user"), col("product")
        effects = (user.bias, product.bias, dot(user.factors, product.factors))
        rating = sum((coalesce(effect, lit(0.0)) for effect in effects), lit(self.mean))
        return join_user_and_product(
            reviewed_pairs(reviews), self.users, self.products, reviews
        ).select(
            *USER_PRODUCT_KEY,
            (user.isNull() | product.isNull()).alias("cold_start"),
            clip(rating, MIN_RATING, MAX_RATING).alias("predicted_rating"),
        )

    def save(self, path: str) -> "RatingModel":
        """Save the model and return a copy backed by the saved tables."""
        users = write_dataset(self.users, f"{path}/users")
        products = write_dataset(self.products, f"{path}/products")
        files.write_text(
            users.sparkSession, f"{path}/model.json", json.dumps({"mean": self.mean})
        )
        return RatingModel(self.mean, users, products)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RatingModel":
        """Load a model written by ``save``."""
        mean = json.loads(files.read_text(spark, f"{path}/model.json"))["mean"]
        users, products = (
            spark.read.parquet(f"{path}/{side}") for side in ("users", "products")
        )
        return cls(mean, users, products)


@dataclass(frozen=True)
class AffinityModel:
    """Implicit-feedback ``factors`` learned from user-product interactions, ignoring ratings."""

    users: DataFrame
    products: DataFrame

    @classmethod
    def fit(
        cls,
        reviews: DataFrame,
        rank: int = 16,
        iterations: int = 6,
        regularization: float = 8.0,
        confidence: float = 40.0,
    ) -> "AffinityModel":
        """Fit the factors, using each reviewed pair as implicit feedback of weight ``confidence``."""
        als = LeastSquares(rank, iterations, regularization, confidence)
        return cls(*als.fit(reviewed_pairs(reviews).withColumn("value", lit(1.0))))

    def recommend(self, reviews: DataFrame, k: int = 10) -> DataFrame:
        """Recommend each user's top ``k`` unreviewed products by affinity ``score``.

        Candidates come from a vector search instead of scoring every user against every product.
        If it finds too few, popular products are scored as a fallback, so a user gets fewer than
        ``k`` only when no other products remain. Unknown users and products are excluded.
        """
        seen = materialize(reviewed_pairs(reviews))
        seen_counts = seen.groupBy(USER).agg(count("*").alias("n_excluded"))
        users, n_users = materialize_with_metric(
            self.users.join(seen_counts, USER), count("*")
        )

        def select_top_k(candidates: DataFrame) -> DataFrame:
            ranked = top_per_group(candidates, [USER], [desc("score"), PRODUCT], k)
            return ranked.select(USER, "rank", PRODUCT, "score")

        matches = self._matches(users, k).join(
            seen, list(USER_PRODUCT_KEY), "left_anti"
        )
        is_rank_k = col("rank") == k
        top_k, n_complete_users = materialize_with_metric(
            select_top_k(matches), count_if(is_rank_k)
        )
        if n_complete_users == n_users:
            return top_k

        fallback_users = users.join(top_k.filter(is_rank_k), USER, "left_anti")
        fallback_histories = materialize(filter_by_users(seen, fallback_users))
        known_products = rating_totals(reviews, PRODUCT).join(
            self.products, PRODUCT, "left_semi"
        )
        popular = materialize(
            recommend_popular_unseen(known_products, fallback_histories, k).select(
                *USER_PRODUCT_KEY
            )
        )
        affinity = dot(col("user.factors"), col("product.factors")).alias("score")
        fallbacks = join_user_and_product(popular, self.users, self.products).select(
            *USER_PRODUCT_KEY, affinity
        )
        return select_top_k(
            fallbacks.join(top_k, list(USER_PRODUCT_KEY), "left_anti").unionByName(
                top_k.drop("rank")
            )
        )

    def _matches(self, users: DataFrame, k: int) -> DataFrame:
        """Retrieve candidates by maximum inner product search.

        An extra dimension pads all product vectors to the same norm, so ranking by cosine
        similarity is equivalent to ranking by inner product (Bachrach et al., 2014).
        """
        factors = col("factors").cast("array<double>")
        squared_norm = dot(factors, factors)
        max_squared_norm, rank = self.products.agg(
            F.max(squared_norm), F.max(size(factors))
        ).first()

        def as_vector(key: str, padding: Column) -> list[Column]:
            return [
                col(key).alias("id"),
                sequence(lit(0), size(factors)).alias("buckets"),
                array_append(factors, padding).alias("weights"),
            ]

        max_squared_norm = max_squared_norm or 1.0
        items = self.products.select(
            *as_vector(PRODUCT, sqrt(max_squared_norm - squared_norm))
        )
        queries = users.select(*as_vector(USER, lit(0.0)), "n_excluded")
        index = VectorIndex.build(items, (rank or 0) + 1)
        matches = index.search(queries, k, scale_queries=False).toDF(
            *USER_PRODUCT_KEY, "score"
        )
        return matches.withColumn("score", col("score") * math.sqrt(max_squared_norm))

    def save(self, path: str) -> "AffinityModel":
        """Save the model and return a copy backed by the saved tables."""
        return AffinityModel(
            write_dataset(self.users, f"{path}/users"),
            write_dataset(self.products, f"{path}/products"),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "AffinityModel":
        """Load a model written by ``save``."""
        return cls(
            spark.read.parquet(f"{path}/users"), spark.read.parquet(f"{path}/products")
        )
