"""Column expressions for catalog records."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, greatest, lit, log1p, when

from shelfloom.settings import (
    LIKED_RATING,
    MAX_PRICE,
    MAX_RATING,
    UNKNOWN_CATEGORY,
    UNKNOWN_STORE,
)


def clean_price(max_price: float = MAX_PRICE) -> Column:
    """Return the price if strictly between 0 and ``max_price``, else 0 (also for null and NaN)."""
    price = col("price").cast("double")
    return when((price > 0) & (price < max_price), price).otherwise(0.0)


def join_text_parts(parts: Column) -> Column:
    """Join non-null array elements with spaces; a null or empty array gives an empty string."""
    return concat_ws(" ", parts)


def combined_text() -> Column:
    """Concatenate the title, features and description. A null title is skipped."""
    return concat_ws(" ", "title", "features_text", "description_text")


def category_name() -> Column:
    """Return the product's reporting category, or ``UNKNOWN_CATEGORY`` if null."""
    return coalesce("main_category", lit(UNKNOWN_CATEGORY))


def store_name() -> Column:
    """Return the product's reporting store, or ``UNKNOWN_STORE`` if null."""
    return coalesce("store", lit(UNKNOWN_STORE))


def rating_features(damping: float = 5) -> dict[str, Column]:
    """Build finite model features from the catalog rating; invalid inputs give 0."""
    avg_rating = col("average_rating")
    n_ratings = greatest("rating_number", lit(0.0))
    has_rating = (avg_rating > 0) & (avg_rating <= MAX_RATING)
    centered_rating = when(has_rating, avg_rating - LIKED_RATING).otherwise(0.0)
    return {
        "has_shown_rating": when(has_rating, 1.0).otherwise(0.0),
        "shown_rating": centered_rating,
        "trusted_rating": centered_rating * n_ratings / (n_ratings + damping),
        "log_rating_number": log1p(n_ratings),
    }


def price_features() -> dict[str, Column]:
    """Build finite model features from ``price_clean``; both are 0 if the price is missing."""
    price = coalesce("price_clean", lit(0.0))
    return {"has_price": (price > 0).cast("double"), "log_price": log1p(price)}
