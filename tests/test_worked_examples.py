"""Check hand-computed results on small synthetic datasets, independently of the reference SQL."""

import json
import math
from datetime import date

import pytest

from shelfloom.operators import graph, grouping, overlap
from shelfloom.plans import features, graphs, quality, recommendations, reports
from shelfloom.settings import HOLDOUT_START
from tests.builders import (
    DAY,
    make_cleaned_reviews,
    make_catalog_record,
    make_review,
    collect_sorted_tuples,
    write_tables,
)


def make_basket_reviews(**products_by_user: str) -> list[dict]:
    return [
        make_review(user, product)
        for user, basket in products_by_user.items()
        for product in basket
    ]


def approx_rows(*rows: tuple) -> list:
    return [pytest.approx(row) for row in rows]


def test_vector_join_fans_out_on_duplicate_keys(spark, tmp_path):
    products = [
        make_catalog_record("a", "red"),
        make_catalog_record("a", None),
        make_catalog_record("b", "red red"),
        make_catalog_record(None, "red"),
    ]
    joined = features.product_vector_join(
        spark, write_tables(tmp_path, products=products)
    )
    # Two of the three records with a non-null key contain "red", which hashes to bucket 52.
    red_weights = [pytest.approx(math.log(4 / 3))]
    doubled_weights = [pytest.approx(2 * math.log(4 / 3))]
    assert collect_sorted_tuples(joined) == [
        (1, 1, "a", "red", [52], red_weights),
        (1, 2, "a", "red", [], []),
        (2, 1, "a", None, [52], red_weights),
        (2, 2, "a", None, [], []),
        (3, 3, "b", "red red", [52], doubled_weights),
    ]


def test_cleaning_audit_counts_rows_dropped_per_step(spark, tmp_path):
    # The unparseable lines are malformed on purpose.
    reviews = [
        *map(
            json.dumps,
            [make_review("u", "p"), make_review("", "p"), make_review("u", "p", 6)],
        ),
        "{",
        " ",
    ]
    catalog = [
        *map(
            json.dumps,
            [
                make_catalog_record("a"),
                make_catalog_record(None),
                make_catalog_record("b", price="n/a"),
            ],
        ),
        "{",
        " ",
    ]
    review_lines, catalog_lines = (
        [{"value": line} for line in raw_lines] for raw_lines in (reviews, catalog)
    )
    folder = write_tables(
        tmp_path, review_lines=review_lines, catalog_lines=catalog_lines
    )
    assert collect_sorted_tuples(quality.cleaning_audit(spark, folder)) == [
        ("metadata", 5, 3, 2, 1, 1),
        ("reviews", 5, 1, 4, 2, 2),
    ]


def test_pagerank_after_two_iterations(spark):
    ranks = graph.product_pagerank(
        make_cleaned_reviews(spark, make_basket_reviews(u="ab", v="a")), 2, damping=0.5
    )
    # After one iteration, u has rank 0.5 + 0.5 * (1/2 + 1) = 1.25 and v has 0.5 + 0.5 * 1/2 = 0.75.
    assert collect_sorted_tuples(ranks) == approx_rows(
        ("a", 2, 0.5 + 0.5 * (0.625 + 0.75)), ("b", 1, 0.5 + 0.5 * 0.625)
    )


def test_rating_biases_after_one_iteration(spark):
    rows = [
        make_review("u", "a", 5),
        make_review("u", "b", 3),
        make_review("v", "b", 1),
    ]
    biases = graph.RatingBiases.fit(
        make_cleaned_reviews(spark, rows), iterations=1, damping=1
    )
    # With a global mean of 3, the product biases are 2/2 for a and -2/3 for b. The residuals sum
    # to 1 + 2/3 for u and -4/3 for v.
    assert collect_sorted_tuples(biases.adjusted_ratings()) == approx_rows(
        ("product", "a", 1, 4),
        ("product", "b", 2, 3 - 2 / 3),
        ("user", "u", 2, 3 + 5 / 9),
        ("user", "v", 1, 3 - 2 / 3),
    )


def test_single_shared_user_does_not_merge_communities(spark):
    reviews = make_cleaned_reviews(
        spark, make_basket_reviews(u="abc", v="abc", w="xy", x="xy", bridge="cxz")
    )
    assert collect_sorted_tuples(
        grouping.detect_communities(reviews, overlap.find_item_neighbours(reviews), 2)
    ) == [
        *[(product, "a", 3) for product in "abc"],
        *[(product, "x", 2) for product in "xy"],
        ("z", "z", 1),
    ]


def test_bundle_support_and_lift(spark, tmp_path):
    rows = make_basket_reviews(
        u1="abc", u2="abc", u3="abc", u4="abc", u5="abcd", u6="ab", u7="a", u8="d"
    )
    bundles = recommendations.product_bundles(
        spark, write_tables(tmp_path, reviews=rows)
    )
    # Of 8 baskets, 7 contain a, 6 contain b and 5 contain c.
    assert sorted(
        ("".join(bundle), n, lift) for bundle, n, lift in bundles.collect()
    ) == approx_rows(
        ("ab", 6, 8 / 7), ("abc", 5, 64 / 42), ("ac", 5, 8 / 7), ("bc", 5, 8 / 6)
    )


def test_similar_reviewers_jaccard_threshold_is_inclusive(spark, tmp_path):
    rows = make_basket_reviews(
        u="abcdef", v="cdefgh", w="defxyz", few="abcd", few_too="abcd"
    )
    similar_pairs = graphs.similar_reviewers(
        spark, write_tables(tmp_path, reviews=rows)
    )
    assert collect_sorted_tuples(similar_pairs) == [("u", "v", 4, 0.5)]


def test_recommendation_score_sums_similarities_over_basket(spark, tmp_path):
    rows = make_basket_reviews(u1="ac", u2="ac", u3="bc", u4="bc", both="ab")
    result = recommendations.neighbour_recommendations(
        spark, write_tables(tmp_path, reviews=rows)
    )
    # Both a and b have 3 users and share 2 of them with c, which has 4.
    similarity = 2 / math.sqrt(12)
    unseen_by_user = {"u1": "b", "u2": "b", "u3": "a", "u4": "a"}
    expected_via_c = [
        (user, 1, product, similarity, 1) for user, product in unseen_by_user.items()
    ]
    assert collect_sorted_tuples(result) == approx_rows(
        ("both", 1, "c", 2 * similarity, 2), *expected_via_c
    )


@pytest.mark.parametrize(
    ("query", "place_of_hit"),
    [(recommendations.popularity_backtest, 2), (recommendations.neighbour_backtest, 1)],
)
def test_backtest_metrics_with_one_hit(spark, tmp_path, query, place_of_hit):
    train_rows = make_basket_reviews(
        u1="ab", u2="ab", u3="z", u4="z", missed="z", hit="a"
    )
    holdout_rows = make_basket_reviews(hit="abn", missed="n", newcomer="a")
    rows = train_rows + [row | {"timestamp": HOLDOUT_START} for row in holdout_rows]
    # One of the two evaluated users gets a hit on b, one of their two targets. It ranks after z by
    # popularity and first by neighbour similarity.
    ndcg = 1 / math.log2(place_of_hit + 1) / (1 + 1 / math.log2(3)) / 2
    assert sorted(
        collect_sorted_tuples(query(spark, write_tables(tmp_path, reviews=rows)))
    ) == approx_rows(*[(k, 2, 0.5, 0.5 / k, 0.25, ndcg) for k in (5, 10, 20)])


def test_trends_and_history_by_month(spark, tmp_path):
    days_and_ratings = [(1, 5), (31, 1), (32, 2), (58, 4), (90, 3)]
    rows = [
        make_review("u", "a", rating, timestamp=day * DAY)
        for day, rating in days_and_ratings
    ]
    folder = write_tables(tmp_path, reviews=rows)
    january, february, april = (date(1970, month, 1) for month in (1, 2, 4))
    assert collect_sorted_tuples(reports.trending_products(spark, folder)) == [
        (january, 1, "a", 1, 0, 1),
        (february, 1, "a", 3, 1, 2),
        (april, 1, "a", 1, 0, 1),
    ]
    assert collect_sorted_tuples(
        reports.product_monthly_history(spark, folder)
    ) == approx_rows(
        ("a", january, 1, 5, 1, 0, 0.5, 0.05),
        ("a", february, 3, 3, 4, 0, 0.5, 0.12),
        ("a", april, 1, 3, 5, 0, 0.5, 0.15),
    )


def test_reviewer_reach_returns_grand_total_when_no_products_match(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        reviews=[make_review("u", "unlisted")],
        products=[make_catalog_record("a")],
    )
    assert collect_sorted_tuples(reports.reviewer_reach(spark, folder)) == [
        ("all", "all", 0, 0)
    ]
