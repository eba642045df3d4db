"""The product feature table."""

from pyspark.sql import DataFrame

from shelfloom.functions.measures import PRODUCT_STATISTICS, popularity
from shelfloom.operators.review_stats import product_review_stats
from shelfloom.operators.tfidf import VECTOR_COLUMN, CatalogVectors
from shelfloom.settings import DEFAULTS, Settings
from shelfloom.skew import HotKeys

ATTRIBUTES = (
    "parent_asin",
    "title",
    "main_category",
    "store",
    "average_rating",
    "rating_number",
    "price_clean",
)

# Duplicate keys make the record-to-vector join many-to-many, so use a low salting threshold.
_RECORDS_PER_SALT = 200


def with_review_features(
    catalog: DataFrame, reviews: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add review statistics and popularity to each record, defaulting to 0 if it has no reviews."""
    statistics = product_review_stats(reviews, settings)
    return (
        HotKeys.of(catalog, "parent_asin")
        .look_up(catalog, statistics, "left")
        .fillna(0, PRODUCT_STATISTICS)
        .select(*catalog.columns, *PRODUCT_STATISTICS, popularity(settings))
    )


def product_features(
    catalog: DataFrame, reviews: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return attributes, review statistics, text vector and popularity for each cleaned record.

    Vectors are computed per row, so a key that occurs k times produces k rows and no text is
    shuffled. ``record_no`` is preserved if the catalog has it.
    """
    id_columns = [name for name in catalog.columns if name == "record_no"]
    records = CatalogVectors.fit(
        catalog, settings.num_buckets, [*id_columns, *ATTRIBUTES]
    ).records
    return with_review_features(records, reviews, settings).select(
        *id_columns, *ATTRIBUTES, *PRODUCT_STATISTICS, VECTOR_COLUMN, "popularity_score"
    )


def attach_vectors(records: DataFrame, vectors: DataFrame) -> DataFrame:
    """Left-join precomputed ``vectors`` by product key to ``records``, which need a ``record_no``.

    Each record matches every vector with the same key, so duplicate keys produce quadratic output;
    salting spreads it across tasks. Prefer ``product_features`` when the text is available.
    """
    hot_keys = HotKeys.of(records, "parent_asin", rows_per_salt=_RECORDS_PER_SALT)
    return hot_keys.multiplying_join(records, vectors, ["record_no"], "left")
