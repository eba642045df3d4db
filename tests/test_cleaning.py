"""Tests for validation rule boundaries and sampling."""

import math
from collections import Counter
from datetime import date

import pytest

from shelfloom.operators.cleaning import clean_decoded_reviews, latest_products
from shelfloom.operators.features import with_review_features
from shelfloom.operators.quality import (
    key_conflicts,
    misspelt_product_ids,
    product_variants,
)
from shelfloom.operators.sampling import sample_rows
from shelfloom.plans.features import review_sample, reviews_clean
from shelfloom.settings import Settings
from tests.builders import (
    DAY,
    make_cleaned_catalog,
    make_cleaned_reviews,
    make_df,
    make_catalog_record,
    make_review,
    collect_sorted_tuples,
)


def test_rating_bounds_are_inclusive(spark):
    rows = [make_review("", "", rating) for rating in (None, math.nan, 0.5, 1, 5, 5.5)]
    rows += [make_review(None, "p"), make_review("u", None)]
    assert collect_sorted_tuples(make_cleaned_reviews(spark, rows), "rating") == [
        (1.0,),
        (5.0,),
    ]


def test_rating_bound_is_inclusive_despite_float_rounding(spark):
    reviews_df = make_df(spark, "reviews", [make_review("u", "p", 4.1)])
    assert clean_decoded_reviews(reviews_df, Settings(min_rating=4.1)).count() == 1


@pytest.mark.parametrize(
    ("zone", "days"), [("UTC", (2, 3)), ("America/New_York", (2, 2))]
)
def test_dates_use_configured_rather_than_session_time_zone(spark, zone, days):
    timestamps = (2**63 - 1, None, -DAY, 2 * DAY - 1, 2 * DAY)
    rows = [make_review("u", "p", timestamp=timestamp) for timestamp in timestamps]
    cleaned_df = clean_decoded_reviews(
        make_df(spark, "reviews", rows), Settings(time_zone=zone)
    )
    expected_dates = [None, *[date(1970, 1, day) for day in (1, 1, *days)]]
    assert [row.review_date for row in cleaned_df.collect()] == expected_dates


def test_price_bounds_are_exclusive(spark):
    prices = [None, math.nan, -1, 0, 9999.9999, 10000, 9.99]
    catalog_df = make_cleaned_catalog(
        spark, [make_catalog_record("p", price=price) for price in prices]
    )
    assert collect_sorted_tuples(catalog_df, "price_clean") == [(0.0,)] * 6 + [
        (9.989999771118164,)
    ]


def test_keeps_latest_record_per_product(spark):
    catalog_df = make_cleaned_catalog(
        spark,
        [
            make_catalog_record("p", "old"),
            make_catalog_record(None, "x"),
            make_catalog_record("p", None),
        ],
    )
    assert collect_sorted_tuples(
        latest_products(catalog_df), "parent_asin", "title"
    ) == [("p", None)]


def test_key_conflicts_compare_raw_values(spark):
    rows = [
        *[make_catalog_record("same", price=math.nan, features=[None])] * 2,
        make_catalog_record("lists", features=[], description=["a", "b"]),
        make_catalog_record("lists", features=None, description=["a b"]),
        make_catalog_record("nulls", "x", price=math.nan),
        make_catalog_record("nulls", None, price=1.0),
        make_catalog_record("single"),
    ]
    assert collect_sorted_tuples(key_conflicts(make_df(spark, "products", rows))) == [
        ("lists", 2, 2, 4, ["description", "features"]),
        ("nulls", 2, 2, 6, ["price", "title"]),
        ("same", 2, 1, 2, []),
    ]


def test_misspelt_ids_are_matched_to_similar_catalog_keys(spark):
    catalog_df = make_cleaned_catalog(
        spark, [make_catalog_record(key) for key in ("AB", "AB", "CD", "cd")]
    )
    reviews_df = make_cleaned_reviews(
        spark, [make_review("u", key) for key in ("ab ", "ab ", "cd", "Cd", "x")]
    )
    misspelt_df = misspelt_product_ids(reviews_df, catalog_df)
    assert collect_sorted_tuples(misspelt_df) == [
        ("Cd", "CD", 2, 1),
        ("ab ", "AB", 1, 2),
    ]


def test_variants_are_grouped_by_latest_record_text(spark):
    texts = [
        ("a", "mild"),
        ("a", "oily"),
        ("b", "mild"),
        ("c", "mild"),
        ("d", " "),
        ("e", " "),
    ]
    catalog_df = make_cleaned_catalog(
        spark, [make_catalog_record(key, key, features=[text]) for key, text in texts]
    )
    assert collect_sorted_tuples(product_variants(catalog_df)) == [
        ("b", "b", 2),
        ("c", "b", 2),
    ]


def test_recency_and_popularity_scores_use_settings(spark):
    settings = Settings(
        recency_cutoff=10, recent_weight=3, old_weight=1, popularity_scale=2
    )
    reviews_df = make_cleaned_reviews(
        spark, [make_review("u", "p", 4, timestamp=t) for t in (10, 11)]
    )
    scored_df = with_review_features(
        make_cleaned_catalog(spark, [make_catalog_record("p")]), reviews_df, settings
    )
    assert collect_sorted_tuples(scored_df, "recency_score", "popularity_score") == [
        (2.0, 16.0)
    ]


@pytest.mark.parametrize(
    "rule", [{"min_rating": 6}, {"num_buckets": 0}, {"sample_fraction": 2}]
)
def test_rejects_invalid_settings(rule):
    with pytest.raises(ValueError):
        Settings(**rule)


def test_review_sample_is_deterministic_ten_percent(spark, tables):
    population = Counter(collect_sorted_tuples(reviews_clean(spark, tables)))
    sample = collect_sorted_tuples(review_sample(spark, tables))
    assert Counter(sample) <= population
    assert abs(len(sample) - population.total() / 10) <= 1.5 * math.sqrt(
        population.total()
    )
    assert collect_sorted_tuples(review_sample(spark, tables)) == sample


def test_size_limit_does_not_bias_sample(spark):
    ids = [row.id for row in sample_rows(spark.range(100_000), 0.5, 400).collect()]
    assert len(set(ids)) == 400
    assert 150 < sum(row_id < 50_000 for row_id in ids) < 250


def test_sample_is_independent_of_partitioning(spark):
    single_partition, multi_partition = (
        collect_sorted_tuples(sample_rows(spark.range(5000, numPartitions=n)))
        for n in (1, 7)
    )
    assert single_partition == multi_partition
    assert 400 < len(single_partition) < 600


def test_duplicates_are_sampled_independently_regardless_of_task_split(
    spark, monkeypatch
):
    duplicates_df = spark.range(6000).selectExpr(
        "IF(id % 2 = 0, 1, NULL) a", "IF(id % 2 = 1, 1, NULL) b"
    )
    sample = Counter(collect_sorted_tuples(sample_rows(duplicates_df)))
    assert 240 < sample[1, None] < 360 and 240 < sample[None, 1] < 360
    monkeypatch.setattr("shelfloom.operators.sampling._COPIES_PER_TASK", 700)
    assert Counter(collect_sorted_tuples(sample_rows(duplicates_df))) == sample
