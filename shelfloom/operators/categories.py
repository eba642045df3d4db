"""Review aggregations by product category."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from shelfloom.functions import measures
from shelfloom.functions.catalog import category_name
from shelfloom.skew import HotKeys


def category_totals(reviews: DataFrame, products: DataFrame, key: str) -> DataFrame:
    """Aggregate ``review_count``, ``rating_sum`` and ``n_verified`` by ``key`` and ``category``.

    ``products`` must have one row per product. Reviews with no matching product count as 'Unknown'.
    """
    product_totals = reviews.groupBy("parent_asin", key).agg(
        *measures.rating_totals(), count_if("verified_purchase").alias("n_verified")
    )
    categories = products.select("parent_asin", "main_category")
    return (
        HotKeys.of(reviews, "parent_asin")
        .join(product_totals, categories, [key], "left")
        .groupBy(key, category_name().alias("category"))
        .agg(*measures.sum_columns(*measures.RATING_TOTALS, "n_verified"))
    )


def user_category_affinity(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Return review count, share and mean rating per user and category, plus the user's overall mean."""
    user_window = Window.partitionBy("user_id")
    user_review_count = F.sum("review_count").over(user_window)
    return category_totals(reviews, products, "user_id").select(
        "user_id",
        "category",
        "review_count",
        measures.mean_rating().alias("avg_rating"),
        (col("review_count") / user_review_count).alias("review_share"),
        (F.sum("rating_sum").over(user_window) / user_review_count).alias(
            "user_avg_rating"
        ),
    )
