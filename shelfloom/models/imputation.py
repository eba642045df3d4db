"""Imputation of missing ratings and prices that the feature table would otherwise fill with 0.

Both use ridge regression on text, category and numeric attributes, plus a per-store effect.
Products are hashed into folds by key, and each is predicted by a model trained on the other folds,
so estimates of known values are free of target leakage and can be used to evaluate the model.
"""

import math
from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    concat,
    count,
    exp,
    get,
    lit,
    log,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from shelfloom.functions.catalog import (
    category_name,
    price_features,
    rating_features,
    store_name,
)
from shelfloom.functions.measures import mean_rating
from shelfloom.functions.numbers import clip
from shelfloom.operators.linear_algebra import gram_matrices, project
from shelfloom.operators.review_stats import with_rating_totals
from shelfloom.operators.tfidf import product_unit_vectors
from shelfloom.settings import DEFAULTS, NEUTRAL_RATING, Settings
from shelfloom.skew import salted_join
from shelfloom.sources.scratch import materialize

N_FOLDS = 4
_ATTRIBUTES = (
    "main_category",
    "store",
    "average_rating",
    "rating_number",
    "price_clean",
)
_CATEGORY_BUCKETS = 128
_MIN_PRICE = 0.01


def estimate_ratings(
    catalog: DataFrame, reviews: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each product's catalog-based ``estimated_rating`` and its observed mean rating."""
    products = product_unit_vectors(catalog, settings.num_buckets, _ATTRIBUTES)
    rated = with_rating_totals(products, reviews).withColumn("target", mean_rating())
    feature_exprs = (rating_features() | price_features()).values()
    estimated = _cross_fit(
        rated, feature_exprs, ["review_count"], settings.num_buckets, penalty=10.0
    )
    rating = coalesce("estimate", lit(NEUTRAL_RATING))
    return estimated.select(
        "parent_asin",
        "review_count",
        col("target").alias("avg_user_rating"),
        clip(rating, settings.min_rating, settings.max_rating).alias(
            "estimated_rating"
        ),
    )


def estimate_prices(catalog: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each product's ``estimated_price``; null only if no other product has a price."""
    products = product_unit_vectors(catalog, settings.num_buckets, _ATTRIBUTES)
    priced = products.withColumn(
        "target", when(col("price_clean") > 0, log("price_clean"))
    )
    feature_exprs = rating_features().values()
    estimated = _cross_fit(
        priced, feature_exprs, ["price_clean"], settings.num_buckets, penalty=3.0
    )
    price = clip(exp("estimate"), _MIN_PRICE, math.nextafter(settings.max_price, 0))
    return estimated.select(
        "parent_asin", "price_clean", price.alias("estimated_price")
    )


def _cross_fit(
    products: DataFrame,
    feature_exprs: Iterable[Column],
    keep_cols: list[str],
    num_buckets: int,
    penalty: float,
) -> DataFrame:
    """Compute an out-of-fold ``estimate`` of ``target``. A null target marks a value to impute.

    The normal equations of all folds are aggregated in one pass, so more folds add no extra passes.
    """
    values = [lit(1.0), *feature_exprs, lit(1.0)]
    numeric_offset = num_buckets + _CATEGORY_BUCKETS
    num_features = numeric_offset + len(values) - 1
    category_bucket = num_buckets + pmod(
        F.hash(category_name()), lit(_CATEGORY_BUCKETS)
    )
    positions = array(category_bucket, *map(lit, range(numeric_offset, num_features)))
    featurized = materialize(
        products.select(
            "parent_asin",
            "target",
            *keep_cols,
            store_name().alias("store"),
            pmod(xxhash64("parent_asin"), lit(N_FOLDS)).cast("int").alias("fold"),
            concat("buckets", positions).alias("buckets"),
            concat("weights", array(*values)).alias("weights"),
        )
    )
    target, fold = col("target"), col("fold")
    labeled = featurized.filter(target.isNotNull())
    with_target = labeled.withColumns(
        {
            "buckets": array_append("buckets", num_features),
            "weights": array_append("weights", target),
        }
    )
    grams = gram_matrices(with_target, num_features + 1, fold, N_FOLDS)

    # The last feature is the constant 1, so its Gram entries hold each fold's count and target sum.
    counts, sums = grams[:, -2, -2], grams[:, -2, -1]
    if np.count_nonzero(counts) < 2:
        leave_one_out_count = float(counts.sum()) - target.isNotNull().cast("int")
        mean = try_divide(
            float(sums.sum()) - coalesce(target, lit(0.0)), leave_one_out_count
        )
        return featurized.withColumn("estimate", mean)

    models = [
        _solve_ridge(np.delete(grams, held_out, 0).sum(0), penalty)
        for held_out in range(N_FOLDS)
    ]
    fitted = materialize(
        featurized.withColumn("fits", project(np.column_stack(models))).drop(
            "buckets", "weights"
        )
    )

    def estimate_store_effect(held_out: int) -> Column:
        residual = when(fold != held_out, target - col("fits")[held_out])
        return coalesce(F.sum(residual), lit(0.0)) / (count(residual) + penalty)

    effects = array(*map(estimate_store_effect, range(N_FOLDS)))
    stores = fitted.groupBy("store").agg(effects.alias("effects"))
    estimate = get("fits", fold) + get("effects", fold)
    return salted_join(fitted, stores, ["store"], ["parent_asin"]).withColumn(
        "estimate", estimate
    )


def _solve_ridge(gram: np.ndarray, penalty: float) -> np.ndarray:
    """Solve normal equations whose last column is the target; the intercept is not penalized."""
    penalties = np.full(len(gram) - 1, penalty)
    penalties[-1] = 0
    return np.linalg.solve(gram[:-1, :-1] + np.diag(penalties), gram[:-1, -1])
