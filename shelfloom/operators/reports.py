"""Reports on assortment, prices, audiences and trends.

``products`` has one row per product (see ``cleaning.latest_products``). Reviews are always
pre-aggregated by product, or by product and month, before any join or window.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lag,
    lit,
    map_from_arrays,
    nullif,
    percentile_approx,
    trunc,
    try_divide,
    when,
    xxhash64,
)

from shelfloom.functions import measures
from shelfloom.functions.catalog import category_name, store_name
from shelfloom.operators.ranking import top_per_group
from shelfloom.operators.review_stats import with_rating_totals

PERCENTILES = (10, 25, 50, 75, 90, 99)


def top_products_by_category(
    products: DataFrame, reviews: DataFrame, k: int = 20
) -> DataFrame:
    """Return the top ``k`` products in each category by rating sum."""
    catalog = products.select(category_name().alias("category"), "parent_asin", "title")
    order_by = [desc("rating_sum"), "parent_asin"]
    return top_per_group(
        with_rating_totals(catalog, reviews), ["category"], order_by, k
    ).select(
        "category",
        "rank",
        "parent_asin",
        "title",
        "review_count",
        measures.popularity_from_totals(),
    )


def category_store_rollup(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Roll up product counts, ratings and prices by category and store, by category and overall."""
    catalog = products.select(
        "parent_asin",
        category_name().alias("category"),
        store_name().alias("store"),
        nullif("price_clean", lit(0.0)).alias("price"),
    )
    # Spark omits the grand total for empty input, so add an all-null row that affects no aggregate.
    null_row = products.sparkSession.range(1, numPartitions=1).drop("id")
    rated = with_rating_totals(catalog, reviews).unionByName(
        null_row, allowMissingColumns=True
    )
    level = when(grouping("store") == 0, "store").when(
        grouping("category") == 0, "category"
    )
    groups = rated.rollup("category", "store").agg(
        level.otherwise("all").alias("level"),
        count("parent_asin").alias("n_products"),
        count_if(col("review_count") == 0).alias("n_unreviewed"),
        coalesce(F.sum("review_count"), lit(0)).alias("review_count"),
        try_divide(F.sum("rating_sum"), F.sum("review_count")).alias("avg_user_rating"),
        avg("price").alias("avg_price"),
    )
    report = groups.filter((col("n_products") > 0) | (col("level") == "all"))
    return report.select("level", *groups.drop("level").columns)


def monthly_history(reviews: DataFrame) -> DataFrame:
    """Compute each product's cumulative statistics for every month in which it had reviews."""
    month = trunc("review_date", "month").alias("review_month")
    monthly = reviews.groupBy("parent_asin", month).agg(*measures.product_totals())
    window = Window.partitionBy("parent_asin").orderBy("review_month")
    keys = ("parent_asin", "review_month")
    running_totals = monthly.select(
        *keys,
        col("review_count").alias("new_reviews"),
        *[F.sum(name).over(window).alias(name) for name in measures.PRODUCT_TOTALS],
    )
    return running_totals.select(
        *keys,
        "new_reviews",
        *measures.product_statistics(),
        measures.popularity_from_totals(),
    )


def trending_products(reviews: DataFrame, k: int = 10) -> DataFrame:
    """Return each month's top ``k`` products by month-over-month increase in review count."""
    month = trunc("review_date", "month").alias("review_month")
    dated_reviews = reviews.filter(col("timestamp") > 0)
    monthly = dated_reviews.groupBy("parent_asin", month).agg(
        count("*").alias("review_count")
    )
    window = Window.partitionBy("parent_asin").orderBy("review_month")
    is_consecutive_month = lag("review_month").over(window) == add_months(
        "review_month", -1
    )
    previous_count = when(
        is_consecutive_month, lag("review_count").over(window)
    ).otherwise(0)
    trending = (
        monthly.withColumn("previous_count", previous_count)
        .withColumn("gain", col("review_count") - col("previous_count"))
        .filter(col("gain") > 0)
    )
    return top_per_group(
        trending, ["review_month"], [desc("gain"), "parent_asin"], k
    ).select(
        "review_month", "rank", "parent_asin", "review_count", "previous_count", "gain"
    )


def audience_reach(
    products: DataFrame, reviews: DataFrame, precision: int = 14
) -> DataFrame:
    """Count reviews and approximate distinct users per store, per category and overall.

    Per-product HyperLogLog sketches are merged at each level. Each has ``2 ** precision``
    registers, giving a standard error of about 0.8% at the default precision.
    """
    # Hash the IDs first because the sketch ignores empty strings.
    sketches = reviews.groupBy("parent_asin").agg(
        count("*").alias("review_count"),
        hll_sketch_agg(xxhash64("user_id"), precision).alias("users"),
    )
    names = array(store_name(), category_name(), lit("all"))
    levels = map_from_arrays(lit(["store", "category", "all"]), names)
    zero_row = reviews.sparkSession.sql(
        "SELECT 'all' AS level, 'all' AS name, 0L AS review_count"
    )
    return (
        sketches.join(products, "parent_asin")
        .select(explode(levels).alias("level", "name"), "review_count", "users")
        .unionByName(zero_row, allowMissingColumns=True)
        .groupBy("level", "name")
        .agg(
            F.sum("review_count").alias("review_count"),
            hll_sketch_estimate(hll_union_agg("users")).alias("n_reviewers"),
        )
    )


def price_quantiles(
    catalog: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate percentiles of valid prices per category using a mergeable quantile sketch."""
    probabilities = [percentile / 100 for percentile in percentiles]
    prices = percentile_approx("price", probabilities, round(1 / rank_error))
    summaries = (
        catalog.filter(col("price_clean") > 0)
        .groupBy(category_name().alias("category"))
        .agg(count("*").alias("n_prices"), prices.alias("prices"))
    )
    rows = inline(arrays_zip(lit(list(percentiles)), "prices")).alias(
        "percentile", "price"
    )
    return summaries.select("*", rows).select(
        "category", "percentile", "n_prices", "price"
    )
