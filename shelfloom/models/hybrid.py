"""Two-stage recommendations: generate candidates from three sources, then rerank them."""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    desc,
    lit,
    log1p,
    percentile_approx,
    when,
)

from shelfloom.functions.catalog import rating_features
from shelfloom.models.classifier import Classifier, with_features
from shelfloom.operators.content import TextSpace
from shelfloom.operators.overlap import find_item_neighbours, recommend_from_neighbours
from shelfloom.operators.popular import recommend_popular_unseen
from shelfloom.operators.ranking import top_per_group
from shelfloom.operators.review_stats import (
    USER_PRODUCT_KEY,
    filter_by_users,
    reviewed_pairs,
    split_by_time,
    with_rating_totals,
)
from shelfloom.settings import LIKED_RATING
from shelfloom.skew import salted_join
from shelfloom.sources.scratch import materialize

SOURCES = ("popular", "co_reviewed", "text_similar")
OUTPUT_ATTRIBUTES = ("parent_asin", "average_rating", "rating_number")
_DAMPING = 5


@dataclass(frozen=True)
class CandidateGenerator:
    """Retrieves up to ``per_source`` unreviewed catalog ``products`` per user from each source."""

    products: DataFrame
    space: TextSpace
    per_source: int = 10

    def gather(self, reviews: DataFrame, histories: DataFrame) -> DataFrame:
        """Generate candidates and features for the users in ``histories``, a subset of ``reviews``.

        Each source contributes its score and reciprocal rank, or 0 for both if it did not
        retrieve the candidate.
        """
        k = self.per_source
        attributes = self.products.select(*OUTPUT_ATTRIBUTES)
        products = materialize(with_rating_totals(attributes, reviews))
        catalog_ids = products.select(col("parent_asin").alias("neighbour"))
        neighbours = materialize(find_item_neighbours(reviews))
        neighbours = salted_join(
            neighbours, catalog_ids, ["neighbour"], ["parent_asin"], "left_semi"
        )
        candidates_by_source = {
            "popular": (
                recommend_popular_unseen(products, histories, k),
                log1p("popularity_score"),
            ),
            "co_reviewed": (
                recommend_from_neighbours(histories, neighbours, k),
                log1p("score"),
            ),
            "text_similar": (self.space.recommend(histories, k), col("cosine")),
        }
        unioned = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            [
                df.select(
                    *USER_PRODUCT_KEY,
                    (1 / col("rank")).alias(name),
                    score.alias(f"{name}_score"),
                )
                for name, (df, score) in candidates_by_source.items()
            ],
        )
        max_exprs = [
            F.max(name).alias(name) for name in unioned.drop(*USER_PRODUCT_KEY).columns
        ]
        candidates = materialize(
            unioned.groupBy(*USER_PRODUCT_KEY).agg(*max_exprs).fillna(0)
        )

        count = col("review_count")
        feature_exprs = rating_features() | {
            "log_review_count": log1p(count),
            "user_rating": (col("rating_sum") - count * LIKED_RATING)
            / (count + _DAMPING),
        }
        product_features = products.withColumns(feature_exprs).select(
            "parent_asin", *feature_exprs
        )
        return salted_join(candidates, product_features, ["parent_asin"], ["user_id"])


@dataclass(frozen=True)
class HybridRecommender:
    """Reranks candidates by the predicted probability that the user will review and like them."""

    sources: CandidateGenerator
    classifier: Classifier

    @classmethod
    def fit(
        cls,
        reviews: DataFrame,
        sources: CandidateGenerator,
        label_fraction: float = 0.15,
    ) -> "HybridRecommender":
        """Train on a temporal split, taking labels from the latest ``label_fraction`` of reviews."""
        (cutoff,) = reviews.agg(
            percentile_approx("timestamp", 1 - label_fraction)
        ).first()
        earlier, later = split_by_time(
            reviews.select(*USER_PRODUCT_KEY, "rating", "timestamp"), cutoff or 0
        )
        liked = later.filter(col("rating") >= LIKED_RATING)
        candidates = sources.gather(
            earlier, materialize(filter_by_users(earlier, liked))
        )
        positives = reviewed_pairs(liked).withColumn("label", lit(1.0))
        examples = (
            candidates.join(positives, list(USER_PRODUCT_KEY), "left")
            .fillna(0, "label")
            .withColumn("weight", lit(1.0))
        )
        feature_cols = candidates.drop(*USER_PRODUCT_KEY).columns
        return cls(
            sources,
            Classifier.fit(
                with_features(examples, feature_cols), len(feature_cols), 0.0001
            ),
        )

    def recommend(self, reviews: DataFrame, k: int = 10) -> DataFrame:
        """Return each user's top ``k`` candidates, with the ``sources`` that retrieved them."""
        candidates = self.sources.gather(reviews, reviews)
        features = with_features(candidates, candidates.drop(*USER_PRODUCT_KEY).columns)
        scored = self.classifier.with_probability(features, "score")
        source_names = array_compact(
            array(*[when(col(name) > 0, name) for name in SOURCES])
        )
        top_k = top_per_group(scored, ["user_id"], [desc("score"), "parent_asin"], k)
        return top_k.select(
            "user_id", "rank", "parent_asin", "score", source_names.alias("sources")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier, overwriting any existing one."""
        self.classifier.save(spark, path)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, sources: CandidateGenerator
    ) -> "HybridRecommender":
        """Load a saved classifier and pair it with the given candidate generator."""
        return cls(sources, Classifier.load(spark, path))
