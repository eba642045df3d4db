"""Data quality checks that profile the raw exports and audit rows lost in loading and cleaning."""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    inline,
    lit,
    map_keys,
    posexplode_outer,
    reverse,
    sha2,
    size,
    stddev_pop,
    struct,
    to_json,
    translate,
    trim,
    when,
)

from shelfloom.functions import json_values as json
from shelfloom.functions import measures
from shelfloom.functions.catalog import category_name
from shelfloom.functions.numbers import to_float
from shelfloom.operators import parsing
from shelfloom.operators.cleaning import latest_products, is_valid_review
from shelfloom.operators.review_stats import USER_PRODUCT_KEY, rating_totals
from shelfloom.settings import DEFAULTS, Settings
from shelfloom.skew import HotKeys
from shelfloom.sources.scratch import materialize, materialize_with_metric

NUMERIC_FEATURES = (
    "average_rating",
    "rating_number",
    "price_clean",
    *measures.PRODUCT_STATISTICS,
    "popularity_score",
)


def review_rejects(lines: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return rejected review lines unchanged, with the first matching ``reason``."""
    reason = (
        when(col("user_id").isNull(), "missing_user")
        .when(col("parent_asin").isNull(), "missing_product")
        .when(col("raw_rating").isNull(), "missing_rating")
        .when(to_float(col("raw_rating")).isNull(), "bad_rating")
        .when(~is_valid_review(settings), "rating_out_of_range")
    )
    return _select_rejects(
        parsing.parse_review_lines(lines, lines.columns), lines.columns, reason
    )


def catalog_rejects(lines: DataFrame) -> DataFrame:
    """Return rejected catalog lines unchanged, with the first matching ``reason``."""
    reason = when(col("parent_asin").isNull(), "missing_key")
    return _select_rejects(
        parsing.parse_catalog_lines(lines, lines.columns), lines.columns, reason
    )


def _select_rejects(
    parsed: DataFrame, columns: Sequence[str], reason: Column
) -> DataFrame:
    with_reason = parsed.select(*columns, coalesce("fault", reason).alias("reason"))
    return with_reason.filter(col("reason").isNotNull())


def audit_reviews(lines: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row counting the review lines read, skipped, loaded, removed and kept."""
    parsed = parsing.parse_review_lines(lines)
    return _count_line_outcomes(
        parsed, parsing.is_loaded_review(), is_valid_review(settings)
    )


def audit_catalog(lines: DataFrame) -> DataFrame:
    """Return one row counting the catalog lines read, skipped, loaded, removed and kept."""
    parsed = parsing.parse_catalog_lines(lines)
    return _count_line_outcomes(
        parsed, col("fault").isNull(), col("parent_asin").isNotNull()
    )


def _count_line_outcomes(
    parsed: DataFrame, is_loaded: Column, is_valid: Column
) -> DataFrame:
    n_lines = count("*")
    n_loaded = count_if(is_loaded)
    n_valid = count_if(is_loaded & is_valid)
    return parsed.agg(
        n_lines.alias("n_lines"),
        (n_lines - n_loaded).alias("n_skipped"),
        n_loaded.alias("n_loaded"),
        (n_loaded - n_valid).alias("n_removed"),
        n_valid.alias("n_kept"),
    )


def field_profile(lines: DataFrame) -> DataFrame:
    """Count how often each top-level field is absent or has a value of each JSON type."""
    fields = col("object")
    position = col("position")
    key = col("key")
    keys = map_keys(fields)
    has_duplicate_keys = size(array_distinct(keys)) < size(keys)
    # The outer explode keeps one row for an empty object, so it counts towards the total.
    exploded_fields = posexplode_outer(fields).alias("position", "key", "value")
    field_rows = (
        parsing.with_type_tagged_object(lines)
        .filter(fields.isNotNull())
        .withColumn("keys_from_end", when(has_duplicate_keys, reverse(keys)))
        .withColumn("n_keys", size(fields))
        .select("keys_from_end", "n_keys", exploded_fields)
        .withColumn("type", json.json_type(json.restore_json_null(col("value"))))
    )
    reverse_pos = coalesce(col("n_keys") - position, lit(1))
    is_last_for_key = coalesce(
        array_position("keys_from_end", key) == reverse_pos, lit(True)
    )
    type_counts = [
        count_if(col("type") == name).alias(f"n_{name}") for name in json.JSON_TYPES
    ]
    by_key = field_rows.filter(is_last_for_key).groupBy("key")
    counts = by_key.agg(
        count("*").alias("n_present"),
        count_if(reverse_pos == 1).alias("n_closed"),
        *type_counts,
    )
    counts, n_objects = materialize_with_metric(counts, F.sum("n_closed"))
    return counts.filter(key.isNotNull()).select(
        json.as_text(key).alias("field"),
        ((n_objects or 0) - col("n_present")).alias("n_absent"),
        *[f"n_{name}" for name in json.JSON_TYPES],
    )


def uncatalogued_products(reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return reviewed products missing from the catalog. The features exclude their reviews."""
    per_pair = reviews.groupBy(*USER_PRODUCT_KEY).agg(
        *measures.rating_totals(), F.max("review_date").alias("last_review_date")
    )
    per_product = per_pair.groupBy("parent_asin").agg(
        *measures.sum_columns(*measures.RATING_TOTALS),
        count("*").alias("n_users"),
        F.max("last_review_date").alias("last_review_date"),
    )
    catalog_keys = catalog.select("parent_asin").distinct()
    return per_product.join(catalog_keys, "parent_asin", "left_anti").select(
        "parent_asin",
        "review_count",
        "n_users",
        measures.mean_rating().alias("avg_user_rating"),
        "last_review_date",
    )


def misspelt_product_ids(reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find uncatalogued IDs that differ from a catalog key only by ASCII case or space padding.

    IDs are matched exactly everywhere else, so these reviews are excluded from the features.
    ``catalog_key`` is the smallest of the ``n_matches`` matching keys. Correcting an ID is safe
    only when the match is unique.
    """
    upper_id = translate("parent_asin", string.ascii_lowercase, string.ascii_uppercase)
    normalized_id = trim(upper_id).alias("spelling")
    catalog_keys = catalog.select("parent_asin").distinct()
    key_lookup = catalog_keys.groupBy(normalized_id).agg(
        F.min("parent_asin").alias("catalog_key"), count("*").alias("n_matches")
    )
    unmatched = rating_totals(reviews, "parent_asin").join(
        catalog_keys, "parent_asin", "left_anti"
    )
    matched = unmatched.select("*", normalized_id).join(key_lookup, "spelling")
    return matched.select("parent_asin", "catalog_key", "n_matches", "review_count")


def product_variants(catalog: DataFrame) -> DataFrame:
    """Find products with identical features and description, such as sizes of the same item.

    Variants split their reviews across keys and dominate each other's similar-product results.
    ``family`` is the smallest of the ``n_variants`` keys. Only a SHA-256 digest of the text is
    shuffled. Products with neither features nor a description are excluded.
    """
    text_cols = ("features_text", "description_text")
    digest = when(
        concat(*text_cols).rlike(r"\S"), sha2(to_json(array(*text_cols)), 256)
    )
    digests = catalog.select("record_no", "parent_asin", digest.alias("digest"))
    products = materialize(latest_products(digests).dropna(subset="digest"))
    families = products.groupBy("digest").agg(
        F.min("parent_asin").alias("family"), count("*").alias("n_variants")
    )
    variants = HotKeys.of(products, "digest").look_up(
        products, families.filter("n_variants > 1")
    )
    return variants.select("parent_asin", "family", "n_variants")


def key_conflicts(products: DataFrame) -> DataFrame:
    """Return duplicate product keys in the raw records and the fields whose values conflict.

    Arrays are compared by SHA-256 digest to avoid shuffling long text.
    """
    dtypes = dict(products.drop("record_no", "parent_asin").dtypes)
    digests = {
        name: sha2(to_json(name), 256)
        for name in dtypes
        if dtypes[name].startswith("array")
    }
    versions = (
        products.filter(col("parent_asin").isNotNull())
        .withColumns(digests)
        .groupBy("parent_asin", *dtypes)
        .agg(count("*").alias("n_records"), F.max("record_no").alias("record_no"))
    )

    def flag_conflict(name: str) -> Column:
        is_partly_null = count(name).between(1, count("*") - 1)
        return when(is_partly_null | (F.min(name) != F.max(name)), name)

    conflicting_fields = array_compact(array(*map(flag_conflict, sorted(dtypes))))
    per_key = versions.groupBy("parent_asin").agg(
        F.sum("n_records").alias("n_records"),
        count("*").alias("n_versions"),
        F.max("record_no").alias("last_record_no"),
        conflicting_fields.alias("differing_fields"),
    )
    return per_key.filter(col("n_records") > 1)


def feature_profile(
    features: DataFrame, columns: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Compute count, zero count, min, max, mean and stddev of each numeric feature by category."""

    def summarize(name: str) -> Column:
        value = col(name).cast("double")
        return struct(
            lit(name).alias("feature"),
            count("*").alias("n_records"),
            count_if(value == 0).alias("n_zero"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            avg(value).alias("mean_value"),
            stddev_pop(value).alias("std_value"),
        )

    by_category = features.groupBy(category_name().alias("category"))
    summaries = by_category.agg(array(*map(summarize, columns)).alias("summaries"))
    return summaries.select("category", inline("summaries"))
