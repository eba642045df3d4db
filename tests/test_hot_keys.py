"""Tests that skew-handling code paths return the same results as plain SQL."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, when

from shelfloom.operators import overlap, popular
from shelfloom.operators.ranking import number_rows, rank_within_groups
from shelfloom.operators.review_stats import rating_totals
from shelfloom.skew import HotKeys
from tests.builders import (
    make_cleaned_reviews,
    make_catalog_record,
    make_review,
    make_skewed_reviews,
    collect_sorted_tuples,
    write_tables,
)
from tests.effort import measured


@pytest.fixture(scope="module")
def skewed_tables(tmp_path_factory):
    products = [
        make_catalog_record(
            f"p{n:02}",
            f"word{n % 7} term{n % 3}" * (n % 9 > 0),
            main_category=f"c{n % 4}",
        )
        for n in [*range(75), *[0] * 30, 99]
    ]
    directory = tmp_path_factory.mktemp("skewed")
    reviews = (
        make_skewed_reviews()
        + [make_review("copier", product) for product in ("p01", "p02")] * 30
    )
    updates = [make_review("copier", "p01", 1, exported_on=date(2023, 7, 1))]
    return write_tables(
        directory, reviews=reviews, review_updates=updates, products=products
    )


@pytest.fixture
def third_on_one_key(spark):
    id_col = col("id")
    return spark.range(3000).withColumn(
        "key", when(id_col % 3 > 0, id_col % 500).otherwise(-1)
    )


def test_hot_key_is_detected_and_salted_evenly(third_on_one_key):
    hot_keys = HotKeys.of(third_on_one_key, "key", rows_per_salt=100)
    assert list(hot_keys.salts.values()) == [10]
    counts_df = (
        hot_keys.scatter(third_on_one_key, "id").groupBy(*hot_keys.salted_keys).count()
    )
    assert counts_df.agg(F.max("count")).first()[0] < 150


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, third_on_one_key, how):
    right_df = spark.range(-1, 400).select(col("id").alias("key"), explode(lit([1, 2])))
    hot_keys = HotKeys.of(third_on_one_key, "key", rows_per_salt=100)
    joined_df = hot_keys.join(third_on_one_key, right_df, ["id"], how)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        third_on_one_key.join(right_df, "key", how)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(spark, third_on_one_key, how):
    lookup_df = spark.range(-1, 400).select(
        col("id").alias("key"), (col("id") * 2).alias("value")
    )
    hot_keys = HotKeys.of(third_on_one_key, "key", rows_per_salt=100)
    joined_df = hot_keys.look_up(third_on_one_key, lookup_df, how)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        third_on_one_key.join(lookup_df, "key", how)
    )


def test_row_numbers_are_consecutive_across_uneven_partitions(spark):
    df = spark.range(1000, numPartitions=10).where("id >= 250 AND id % 3 = 0")
    numbered_rows = sorted(collect_sorted_tuples(number_rows(df, "number")))
    assert [row_number for _, row_number in numbered_rows] == list(range(1, 251))


def test_hot_key_ranking_matches_window_row_number(third_on_one_key):
    hot_keys = HotKeys.of(third_on_one_key, "key", rows_per_salt=100)
    expected_rank = F.row_number().over(Window.partitionBy("key").orderBy(desc("id")))
    ranked_df = rank_within_groups(third_on_one_key, hot_keys, [desc("id")])
    assert collect_sorted_tuples(ranked_df) == collect_sorted_tuples(
        third_on_one_key.withColumn("rank", expected_rank)
    )


def test_popular_recommendations_are_exact_at_every_ranking_depth(spark):
    products = [f"p{i:03}" for i in range(300)]
    depths = (1, 63, 64, 130, 253, 254, 256, 299, 300)
    reviews_df = make_cleaned_reviews(
        spark, [make_review(str(n), p) for n in depths for p in products[:n]]
    )
    recs_df = popular.recommend_popular_unseen(
        rating_totals(reviews_df, "parent_asin"), reviews_df, k=3
    )
    assert set(collect_sorted_tuples(recs_df, "user_id", "rank", "parent_asin")) == {
        (str(n), rank, p)
        for n in depths
        for rank, p in enumerate(products[n : n + 3], 1)
    }


def make_hot_user_reviews(spark, n_hot_users: int, n_products: int) -> tuple:
    """Return random reviews and their user-product interaction matrix.

    Each hot user reviews about half the products; each regular user reviews only a few.
    """
    review_probs = np.array([0.5] * n_hot_users + [5 / n_products] * 100)[:, None]
    interactions = (
        np.random.default_rng(n_hot_users).random((len(review_probs), n_products))
        < review_probs
    )
    rows = [
        make_review(f"u{user}", f"p{product:04}")
        for user, product in np.argwhere(interactions)
    ]
    return make_cleaned_reviews(spark, rows), interactions.astype(float)


@pytest.mark.parametrize("n_busy", [30, 200])
def test_item_neighbours_are_exact_with_many_distinct_large_baskets(
    spark, monkeypatch, n_busy
):
    monkeypatch.setattr(overlap, "BLOCK_PRODUCTS", 250)
    reviews_df, interactions = make_hot_user_reviews(spark, n_busy, 640)
    cooccurrence = interactions.T @ interactions * (1 - np.eye(640))
    similarities = cooccurrence / np.sqrt(
        np.outer(interactions.sum(axis=0), interactions.sum(axis=0))
    )
    top_neighbours = np.argsort(
        -np.floor(similarities * 1e9 + 0.5), axis=1, kind="stable"
    )[:, :10]
    assert set(
        collect_sorted_tuples(
            overlap.find_item_neighbours(reviews_df).drop("similarity")
        )
    ) == {
        (
            f"p{product:04}",
            position + 1,
            f"p{neighbour:04}",
            cooccurrence[product, neighbour],
        )
        for (product, position), neighbour in np.ndenumerate(top_neighbours)
    }


def test_shuffled_rows_scale_roughly_linearly_with_basket_size(spark):
    rows_shuffled = []
    for n_products in (1000, 2000):
        with measured(spark) as metrics:
            overlap.find_item_neighbours(
                make_hot_user_reviews(spark, 30, n_products)[0]
            ).toArrow()
        rows_shuffled.append(metrics.rows_shuffled)
    assert (
        15_000 < rows_shuffled[0] < 100_000
        and rows_shuffled[1] < 2.5 * rows_shuffled[0]
    )


def test_item_neighbours_avoid_quadratic_cost_when_users_review_all_products(spark):
    """A naive self-join of these three baskets would produce over a billion rows."""
    products = [f"p{i:05}" for i in range(30_000)]
    rows = [make_review(user, product) for user in "abc" for product in products]
    neighbours = overlap.find_item_neighbours(
        make_cleaned_reviews(spark, rows)
    ).toPandas()
    assert len(neighbours) == 10 * len(products)
    assert set(neighbours.neighbour) == set(products[:11])
    assert set(neighbours.common_users) == {3}
