"""Aggregations over cleaned reviews. Partial aggregation handles product and user skew."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from shelfloom.functions import measures
from shelfloom.settings import DEFAULTS, HOLDOUT_START, Settings
from shelfloom.skew import HotKeys

USER_PRODUCT_KEY = ("user_id", "parent_asin")


def product_review_stats(
    reviews: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the mean rating, review count, mean votes and recency of each reviewed product."""
    totals = reviews.groupBy("parent_asin").agg(
        *measures.product_totals(settings=settings)
    )
    return totals.select("parent_asin", *measures.product_statistics(settings))


def user_stats(reviews: DataFrame) -> DataFrame:
    """Compute each user's review count and mean rating."""
    return rating_totals(reviews, "user_id").select(
        "user_id", *measures.user_statistics()
    )


def rating_totals(reviews: DataFrame, *keys: str) -> DataFrame:
    """Compute ``review_count`` and ``rating_sum`` grouped by ``keys``."""
    return reviews.groupBy(*keys).agg(*measures.rating_totals())


def with_rating_totals(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add each product's ``review_count`` and ``rating_sum``, both 0 if it has no reviews."""
    joined = products.join(rating_totals(reviews, "parent_asin"), "parent_asin", "left")
    return joined.fillna(0, measures.RATING_TOTALS)


def reviewed_pairs(reviews: DataFrame) -> DataFrame:
    """Return the distinct user-product pairs."""
    return reviews.select(*USER_PRODUCT_KEY).distinct()


def filter_by_users(reviews: DataFrame, users: DataFrame) -> DataFrame:
    """Return the rows of ``reviews`` whose ``user_id`` appears in ``users``."""
    user_ids = users.select("user_id").distinct()
    return HotKeys.of(reviews, "user_id").look_up(reviews, user_ids, "left_semi")


def join_user_and_product(
    pairs: DataFrame,
    users: DataFrame,
    products: DataFrame,
    skew_source: DataFrame | None = None,
) -> DataFrame:
    """Left join ``users`` and ``products`` to ``pairs`` as the structs ``user`` and ``product``.

    A struct is null for an unmatched ID. Pass ``skew_source`` to detect hot keys from a DataFrame
    that is cheaper to scan than ``pairs``.
    """
    hot_users, hot_products = HotKeys.of_each(
        pairs if skew_source is None else skew_source, *USER_PRODUCT_KEY
    )

    def to_struct(df: DataFrame, key: str, name: str) -> DataFrame:
        return df.select(key, struct(*df.drop(key).columns).alias(name))

    with_user = hot_users.join(
        pairs, to_struct(users, "user_id", "user"), ["parent_asin"], "left"
    )
    return hot_products.join(
        with_user, to_struct(products, "parent_asin", "product"), ["user_id"], "left"
    )


def latest_ratings(reviews: DataFrame) -> DataFrame:
    """Return the latest rating per user and product, breaking timestamp ties by highest rating."""
    return (
        reviews.groupBy(*USER_PRODUCT_KEY)
        .agg(
            F.max(struct("timestamp", "rating")).alias("last"),
            count("*").alias("n_reviews"),
        )
        .select(*USER_PRODUCT_KEY, "last.rating", "last.timestamp", "n_reviews")
    )


def split_by_time(
    reviews: DataFrame, cutoff: int = HOLDOUT_START
) -> tuple[DataFrame, DataFrame]:
    """Split reviews into those before ``cutoff`` (epoch milliseconds) or undated, and the rest."""
    ts = col("timestamp")
    return reviews.filter(ts.isNull() | (ts < cutoff)), reviews.filter(ts >= cutoff)
