"""Test projection-based nearest neighbour search against brute force."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from shelfloom.llm import queries
from shelfloom.llm.neighbours.kd_tree import KdTree
from shelfloom.llm.neighbours.projected import (
    Projection,
    ShardIndex,
    chi_square_quantile,
)
from shelfloom.llm.neighbours.search import SearchSettings, nearest_neighbours
from tests.builders import collect_sorted_tuples

SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(results: list[tuple], vectors: np.ndarray, k: int) -> float:
    """Return recall@k using every 20th vector as a query. Also validate ranks and scores."""
    n_hits, query_ids = 0, range(0, len(vectors), 20)
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).sum(axis=1)
        true_ranking = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ]
        _, ranks, ids, actual_scores = zip(
            *sorted(row for row in results if row[0] == query_id)
        )
        assert ranks == tuple(range(1, k + 1)) and list(ids) == sorted(
            ids, key=true_ranking.index
        )
        assert actual_scores == pytest.approx(scores[list(ids)], rel=1e-12)
        n_hits += len(set(ids) & set(true_ranking[:k]))
    return n_hits / (k * len(query_ids))


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.95, 2) == pytest.approx(5.991, abs=1e-3)
    assert chi_square_quantile(0.99, 12) == pytest.approx(26.217, abs=1e-3)


def test_kd_tree_box_distance_is_lower_bound_on_point_distance():
    points = np.random.default_rng(0).standard_normal((256, 4))
    tree = KdTree.build(points, 4)
    leaves = tree.leaves_of(points)
    assert np.bincount(leaves).tolist() == [16] * 16
    assert (
        tree.gaps(points)[:, leaves] <= np.square(points[:, None] - points).sum(axis=2)
    ).all()


def test_early_termination_prunes_most_candidates_on_clustered_data():
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((37, 48))[np.arange(4000) % 37]
    vectors += 0.2 * rng.standard_normal(vectors.shape)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index = ShardIndex(np.arange(4000), vectors, Projection.draw(48, 1.0, 12, 0.97))
    sample_ids = np.arange(0, 4000, 20)
    query_ids, ids, scores = index.search(
        sample_ids, vectors[sample_ids], np.full(200, -np.inf), 10
    )
    assert (
        compute_recall(
            list(zip(query_ids, [*range(1, 11)] * 200, ids, scores)), vectors, 10
        )
        > 0.95
    )
    assert index.n_verified < 0.1 * 200 * 4000


def test_sharded_search_handles_varying_norms_and_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((1500, 16)) * rng.uniform(0.2, 3, (1500, 1))
    vectors[::3] = 4
    vectors[1::6] = -3 + 1e-6 * vectors[1::6]
    vectors_df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    settings = SearchSettings(shard_rows=100, block_rows=30, sample_rows=60)
    results = collect_sorted_tuples(
        nearest_neighbours(
            vectors_df.filter("vec_id % 20 = 0"), vectors_df, 5, settings
        )
    )
    assert compute_recall(results, vectors, 5) > 0.95
    assert [vec_id for query_id, _, vec_id, _ in results if query_id == 0] == [
        3,
        6,
        9,
        12,
        15,
    ]


def test_ignores_invalid_rows(spark):
    rows = [
        (1, [1.0, 0.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (2, [0.5, 9.0]),
        (3, [-1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows += [(None, [5.0, 5.0]), *enumerate(invalid_vectors, 4)]
    conflicting_columns = dict.fromkeys(
        ["id", "vector", "score", "shard", "rank"], lit(0)
    )
    vectors_df = spark.createDataFrame(rows, SCHEMA).withColumns(conflicting_columns)
    assert collect_sorted_tuples(nearest_neighbours(vectors_df, vectors_df, 20)) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, -1.0),
        (2, 1, 1, 2.0),
        (2, 2, 3, -2.0),
        (3, 1, 1, -1.0),
        (3, 2, 2, -2.0),
    ]
    assert nearest_neighbours(vectors_df, vectors_df.limit(0), 20).count() == 0
    assert nearest_neighbours(vectors_df.limit(0), vectors_df, 20).count() == 0


def test_neighbours_query_meets_recall_target(spark, larger_tables):
    rows = sorted(spark.read.parquet(f"{larger_tables}/embeddings.parquet").collect())
    vectors = np.array([row.embedding for row in rows])
    assert (
        compute_recall(
            collect_sorted_tuples(queries.embedding_neighbours(spark, larger_tables)),
            vectors,
            20,
        )
        > 0.95
    )
