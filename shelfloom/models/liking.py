"""A ranker that predicts whether a user likes a product, from user and product feature tables."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    create_map,
    desc,
    explode,
    lit,
    log1p,
)

from shelfloom.functions import measures
from shelfloom.functions.catalog import price_features, rating_features
from shelfloom.models.classifier import Classifier, with_features
from shelfloom.operators.ranking import rank_within_groups
from shelfloom.operators.review_stats import (
    USER_PRODUCT_KEY,
    reviewed_pairs,
    join_user_and_product,
)
from shelfloom.settings import LIKED_RATING
from shelfloom.skew import HotKeys
from shelfloom.sources.datasets import write_dataset
from shelfloom.sources.scratch import materialize

_TOTAL_COLUMNS = (*measures.RATING_TOTALS, "liked_count")
_DAMPING = 5


def _total_aggregates() -> list[Column]:
    liked = count_if(col("rating") >= LIKED_RATING).alias("liked_count")
    return [*measures.rating_totals(), liked]


def _feature_columns() -> dict[str, Column]:
    """Build feature expressions from a pair's own totals and its user and product features.

    The pair's own reviews are subtracted from the user and product totals. Otherwise the label
    would leak into the training features, which never happens when scoring an unreviewed pair.
    """
    feature_exprs = {}
    for side in ("user", "product"):
        count, rating_sum, liked = (
            coalesce(col(side)[name], lit(0)) - col(name) for name in _TOTAL_COLUMNS
        )
        feature_exprs[f"{side}_log_count"] = log1p(count)
        feature_exprs[f"{side}_evidence"] = count / (count + _DAMPING)
        feature_exprs[f"{side}_rating"] = (rating_sum - count * LIKED_RATING) / (
            count + _DAMPING
        )
        feature_exprs[f"{side}_dislikes"] = (count - liked) / (count + _DAMPING)
    for name in rating_features() | price_features():
        feature_exprs[name] = coalesce(col("product")[name], lit(0.0))
    return feature_exprs


@dataclass(frozen=True)
class LikingModel:
    """The user and product feature tables, and the classifier trained on them."""

    users: DataFrame
    products: DataFrame
    classifier: Classifier

    @classmethod
    def fit(cls, reviews: DataFrame, products: DataFrame) -> "LikingModel":
        """Build both feature tables and train on them. ``products`` needs one row per product."""
        attributes = rating_features() | price_features()
        catalog = products.withColumns(attributes).select("parent_asin", *attributes)
        user_features = materialize(
            reviews.groupBy("user_id").agg(*_total_aggregates())
        )
        product_features = materialize(
            reviews.groupBy("parent_asin")
            .agg(*_total_aggregates())
            .join(catalog, "parent_asin", "full")
        )

        feature_exprs = _feature_columns()
        count = col("review_count")
        liked = col("liked_count")
        weighted_labels = explode(create_map(lit(1.0), liked, lit(0.0), count - liked))
        pairs = reviews.groupBy(*USER_PRODUCT_KEY).agg(*_total_aggregates())
        examples = (
            join_user_and_product(pairs, user_features, product_features, reviews)
            .withColumns(feature_exprs)
            .select(*feature_exprs, weighted_labels.alias("label", "weight"))
            .filter(col("weight") > 0)
        )
        classifier = Classifier.fit(
            with_features(examples, list(feature_exprs)), len(feature_exprs), 0.001
        )
        return cls(user_features, product_features, classifier)

    def rank(self, reviews: DataFrame) -> DataFrame:
        """Compute a ``score`` for each pair in ``reviews`` and ``rank`` each user's products by it."""
        unseen = reviewed_pairs(reviews).withColumns(
            dict.fromkeys(_TOTAL_COLUMNS, lit(0))
        )
        feature_exprs = _feature_columns()
        inputs = join_user_and_product(
            unseen, self.users, self.products, reviews
        ).withColumns(feature_exprs)
        features = with_features(inputs, list(feature_exprs)).select(
            *USER_PRODUCT_KEY, "features"
        )
        scored = self.classifier.with_probability(features, "score")
        hot_users = HotKeys.of(reviews, "user_id")
        return rank_within_groups(scored, hot_users, [desc("score"), "parent_asin"])

    def save(self, path: str) -> None:
        """Save the feature tables and classifier, overwriting any existing model."""
        write_dataset(self.users, f"{path}/users")
        write_dataset(self.products, f"{path}/products")
        self.classifier.save(self.users.sparkSession, f"{path}/classifier")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LikingModel":
        """Load a model written by ``save``."""
        return cls(
            spark.read.parquet(f"{path}/users"),
            spark.read.parquet(f"{path}/products"),
            Classifier.load(spark, f"{path}/classifier"),
        )
