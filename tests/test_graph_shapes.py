"""Tests of graph operators on inputs that are hard because of their topology, not their size."""

import pytest

from shelfloom.operators.core import _cascade, core
from shelfloom.operators.grouping import connected_components
from tests.builders import make_cleaned_reviews, make_review, collect_sorted_tuples
from tests.effort import measured


def make_chain_reviews(prefix: str, length: int) -> list[dict]:
    """Build reviews that form a path graph, with each adjacent product pair sharing one user."""
    return [
        make_review(f"{prefix}{index}", f"{prefix}{index + offset:04}")
        for index in range(length - 1)
        for offset in (0, 1)
    ]


def test_connected_components_handle_long_paths(spark, early_salting):
    star = [make_review("hub", f"s{i:02}") for i in range(40)]
    # This user ID matches a product ID in the chain, which must not connect the two components.
    isolated = [make_review("c0000", "alone"), make_review("other", "alone")]
    components_df = connected_components(
        make_cleaned_reviews(spark, make_chain_reviews("c", 300) + star + isolated)
    )
    assert collect_sorted_tuples(
        components_df.groupBy("component", "n_products", "n_users").count()
    ) == [
        ("alone", 1, 2, 1),
        ("c0000", 300, 299, 300),
        ("s00", 40, 1, 40),
    ]


@pytest.mark.parametrize("nodes_per_task", [1000, 13])
def test_k_core_prunes_until_convergence(spark, monkeypatch, nodes_per_task):
    monkeypatch.setattr(
        "shelfloom.operators.core.FRINGE_NODES_PER_TASK", nodes_per_task
    )
    cycle = [make_review(user, product) for user in "ab" for product in ("c0000", "x")]
    core_df = core(
        make_cleaned_reviews(spark, cycle * 2 + make_chain_reviews("c", 12)),
        min_degree=2,
    )
    assert collect_sorted_tuples(core_df) == [
        (u, p, 2, 2) for u in "ab" for p in ("c0000", "x")
    ]


def test_k_core_prunes_long_chain_without_full_scan_per_step(spark):
    products = ["c0000", *(f"p{i}" for i in range(99))]
    dense = [
        make_review(f"u{user}", product) for user in range(100) for product in products
    ]
    # This user starts well above min_degree and is pruned only after their products are.
    star = [make_review("fan", product) for product in ["p0", *"vwxyz"]]
    with measured(spark) as metrics:
        core_df = core(
            make_cleaned_reviews(spark, dense + star + make_chain_reviews("c", 200)),
            min_degree=2,
        )
        assert set(collect_sorted_tuples(core_df, "user_degree", "product_degree")) == {
            (100, 100)
        }
    assert len(dense) < metrics.rows_read < 20 * len(dense)


def test_k_core_terminates_when_node_loses_all_edges_at_once(spark, monkeypatch):
    cascade_calls = []

    def cascade_spy(*args):
        cascade_calls.append(args)
        assert len(cascade_calls) < 3
        return _cascade(*args)

    monkeypatch.setattr("shelfloom.operators.core._cascade", cascade_spy)
    cycle = [make_review(user, product) for user in "ab" for product in "xy"]
    product_star = [make_review(f"passer-by{i}", "fad") for i in range(6)]
    user_star = [make_review("collector", f"rarity{i}") for i in range(6)]
    core_df = core(
        make_cleaned_reviews(spark, cycle + product_star + user_star), min_degree=2
    )
    assert collect_sorted_tuples(core_df) == [
        (user, product, 2, 2) for user in "ab" for product in "xy"
    ]


def test_k_core_can_be_empty(spark):
    assert core(make_cleaned_reviews(spark, make_chain_reviews("c", 5))).isEmpty()
