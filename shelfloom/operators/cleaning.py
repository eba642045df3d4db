"""Validation and defaults for reviews and catalog records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, desc, lit

from shelfloom.functions.catalog import clean_price, join_text_parts
from shelfloom.functions.dates import review_date
from shelfloom.operators.ranking import first_per_group
from shelfloom.settings import DEFAULTS, Settings


def is_valid_review(settings: Settings = DEFAULTS) -> Column:
    """Check that a review has non-null user and product IDs and a rating in the accepted range."""
    has_ids = col("user_id").isNotNull() & col("parent_asin").isNotNull()
    # Cast the limits to float to match the ratings; a float 4.1 is less than a double 4.1.
    low, high = (
        lit(limit).cast("float") for limit in (settings.min_rating, settings.max_rating)
    )
    return has_ids & col("rating").between(low, high)


def clean_reviews(reviews: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Filter to valid reviews and add ``review_date``. Duplicates and empty-string IDs are kept."""
    date = review_date(col("timestamp"), settings.time_zone)
    return reviews.filter(is_valid_review(settings)).withColumn("review_date", date)


def clean_decoded_reviews(
    reviews: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Apply ``clean_reviews`` to a typed table and fill nulls with the parser's defaults."""
    defaults = {
        "title": "",
        "text": "",
        "timestamp": 0,
        "verified_purchase": False,
        "helpful_vote": 0,
    }
    return clean_reviews(reviews, settings).fillna(defaults)


def clean_catalog(records: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Drop records with a null product key and add ``price_clean``. Duplicate keys are kept."""
    valid_records = records.filter(col("parent_asin").isNotNull())
    return valid_records.withColumn("price_clean", clean_price(settings.max_price))


def clean_decoded_catalog(
    products: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Apply ``clean_catalog`` to a typed table.

    Numeric nulls are first filled with 0 (NaN is preserved) and arrays are joined into text.
    """
    filled = products.withColumns(
        {
            "average_rating": coalesce("average_rating", lit(0).cast("float")),
            "rating_number": coalesce("rating_number", lit(0)),
            "price": coalesce("price", lit(0).cast("float")),
            "features_text": join_text_parts(col("features")),
            "description_text": join_text_parts(col("description")),
        }
    )
    return clean_catalog(filled.drop("features", "description"), settings)


def latest_products(catalog: DataFrame) -> DataFrame:
    """Deduplicate by product key, keeping the last record in the export."""
    return first_per_group(catalog, ["parent_asin"], [desc("record_no")])
