"""Review statistics shared by batch, incremental and streaming jobs.

Reviews are first aggregated into additive *totals*, which can be merged and retracted. The
published means and scores are derived from those totals.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, when

from shelfloom.settings import DEFAULTS, Settings

RATING_TOTALS = ("review_count", "rating_sum")
PRODUCT_TOTALS = (*RATING_TOTALS, "vote_count", "vote_sum", "recent_count")
PRODUCT_STATISTICS = (
    "avg_user_rating",
    "review_count",
    "avg_helpful_votes",
    "recency_score",
)


def rating_totals(sign: Column | int = 1) -> list[Column]:
    """Return aggregates for ``RATING_TOTALS``. Rows with a ``sign`` of -1 are retracted."""
    return [
        F.sum(lit(sign)).alias("review_count"),
        F.sum(col("rating").cast("double") * sign).alias("rating_sum"),
    ]


def product_totals(
    sign: Column | int = 1, settings: Settings = DEFAULTS
) -> list[Column]:
    """Return aggregates for ``PRODUCT_TOTALS``. Rows with a ``sign`` of -1 are retracted."""
    votes = col("helpful_vote").cast("bigint")
    is_recent = col("timestamp") > settings.recency_cutoff
    return [
        *rating_totals(sign),
        F.sum(when(votes.isNotNull(), sign).otherwise(0)).alias("vote_count"),
        F.sum(votes * sign).alias("vote_sum"),
        F.sum(when(is_recent, sign).otherwise(0)).alias("recent_count"),
    ]


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in names]


def mean_rating() -> Column:
    """Compute the mean rating from totals; null if there are no reviews."""
    return try_divide("rating_sum", "review_count")


def product_statistics(settings: Settings = DEFAULTS) -> list[Column]:
    """Derive the ``PRODUCT_STATISTICS`` columns from totals. Recency is the mean review weight."""
    recent = col("recent_count")
    count = col("review_count")
    weight_sum = (
        recent * settings.recent_weight + (count - recent) * settings.old_weight
    )
    return [
        mean_rating().alias("avg_user_rating"),
        count,
        try_divide("vote_sum", "vote_count").alias("avg_helpful_votes"),
        try_divide(weight_sum, count).alias("recency_score"),
    ]


def user_statistics() -> list[Column]:
    """Derive a user's review count and mean rating from totals."""
    return [
        col("review_count").alias("user_review_count"),
        mean_rating().alias("user_avg_rating"),
    ]


def popularity(settings: Settings = DEFAULTS) -> Column:
    """Compute ``popularity_score`` as the published review count times mean rating, scaled."""
    rating_sum = col("review_count") * col("avg_user_rating")
    return (rating_sum * settings.popularity_scale).alias("popularity_score")


def popularity_from_totals(settings: Settings = DEFAULTS) -> Column:
    """Compute ``popularity_score`` from the rating sum, so equal sums give exactly equal scores."""
    return (col("rating_sum") * settings.popularity_scale).alias("popularity_score")
