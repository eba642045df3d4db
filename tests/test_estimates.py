"""Tests that sketch-based reports stay within their error bounds."""

import numpy as np

from shelfloom.operators.cleaning import latest_products
from shelfloom.operators.reports import (
    PERCENTILES,
    audience_reach,
    category_store_rollup,
)
from shelfloom.plans.features_sql import CLEAN_CATALOG
from shelfloom.plans.reports import price_quantiles, reviewer_reach
from shelfloom.plans.reports_sql import EXACT_REACH
from tests.builders import (
    make_cleaned_catalog,
    make_cleaned_reviews,
    make_catalog_record,
    make_review,
    collect_sorted_tuples,
)
from tests.comparison import run_sql


def test_reach_estimate_is_close_to_exact_count(spark, larger_tables):
    estimated, exact = (
        table.to_pandas().set_index(["level", "name"]).sort_index()
        for table in (
            reviewer_reach(spark, larger_tables).toArrow(),
            run_sql(EXACT_REACH, larger_tables),
        )
    )
    assert estimated.review_count.equals(exact.review_count)
    np.testing.assert_allclose(
        estimated.n_reviewers, exact.n_reviewers, rtol=0.03, atol=1
    )


def test_reach_counts_empty_user_id(spark):
    reviews_df = make_cleaned_reviews(
        spark, [make_review("", "p"), make_review("", "p"), make_review("u", "absent")]
    )
    assert collect_sorted_tuples(
        audience_reach(
            make_cleaned_catalog(spark, [make_catalog_record("p")]), reviews_df
        )
    ) == [
        ("all", "all", 2, 1),
        ("category", "Unknown", 2, 1),
        ("store", "Unknown Store", 2, 1),
    ]


def test_price_quantiles_are_within_rank_error_bound(spark, larger_tables):
    priced_products = (
        run_sql(CLEAN_CATALOG, larger_tables).to_pandas().query("price_clean > 0")
    )
    prices = priced_products.groupby(
        priced_products.main_category.fillna("Unknown")
    ).price.apply(np.sort)
    rows = price_quantiles(spark, larger_tables).collect()
    assert len(rows) == len(prices) * len(PERCENTILES)
    for category, percentile, n_prices, price in rows:
        assert n_prices == len(prices[category])
        ranks = np.flatnonzero(prices[category] == price) + 1
        assert np.abs(ranks - percentile / 100 * n_prices).min() <= 0.01 * n_prices + 1


def test_rollup_of_empty_catalog_has_grand_total(spark):
    products_df = latest_products(
        make_cleaned_catalog(spark, [make_catalog_record(None)])
    )
    rollup_df = category_store_rollup(
        products_df, make_cleaned_reviews(spark, [make_review("u", "p")])
    )
    assert collect_sorted_tuples(rollup_df) == [
        ("all", None, None, 0, 0, 0, None, None)
    ]
