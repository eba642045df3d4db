"""Search one shard using Gaussian projections, following Sun et al., "SRS: solving c-approximate
nearest neighbor queries in high dimensional Euclidean space with a tiny index" (VLDB 2014).

The Gaussian is a stable distribution: under ``m`` random projections, a pair's squared distance is
the true one times a chi-square variable with ``m`` degrees of freedom. Candidates are therefore
verified in order of projected distance, and the search terminates once any vector better than the
current k-th result would already have been seen with the requested confidence.
"""

import math
from dataclasses import dataclass

import numpy as np

from shelfloom.llm.arrays import lengths_to_offsets, concat_ranges
from shelfloom.llm.neighbours.kd_tree import KdTree

_LEAF_SIZE = 64
# Above this fraction of a leaf's pairs, a dense matrix product is faster than gathering candidates.
_DENSE_FRACTION = 0.03
_ROUNDING_TOLERANCE = 1e-9


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute a chi-square quantile by bisection. The degrees of freedom ``dof`` must be even."""
    low, high = 0.0, 100.0 + 10 * dof
    for _ in range(60):
        mid = (low + high) / 2
        terms = ((mid / 2) ** n / math.factorial(n) for n in range(dof // 2))
        is_below = 1 - math.exp(-mid / 2) * sum(terms) < probability
        low, high = (mid, high) if is_below else (low, mid)
    return high


@dataclass(frozen=True)
class Projection:
    """A random projection that reduces inner product search to Euclidean nearest neighbour search.

    Items are augmented to unit norm with an extra component, and queries are normalized. Their
    squared distance is then 2 - 2 * inner product / (query norm * ``longest``).
    """

    matrix: np.ndarray
    longest: float
    quantile: float

    @classmethod
    def draw(
        cls, n_dims: int, max_norm: float, n_axes: int, confidence: float
    ) -> "Projection":
        """Sample a projection for vectors of ``n_dims`` dimensions and norm at most ``max_norm``."""
        if n_axes < 2 or n_axes % 2 or not 0 < confidence < 1:
            raise ValueError(
                "n_axes must be even and positive, and confidence between 0 and 1"
            )
        matrix = np.random.default_rng(0).standard_normal((n_dims + 1, n_axes))
        return cls(matrix, max_norm, chi_square_quantile(confidence, n_axes))

    @property
    def width(self) -> int:
        """The dimensionality of the input vectors."""
        return len(self.matrix) - 1

    def of_items(self, vectors: np.ndarray) -> np.ndarray:
        """Scale, augment and project item vectors."""
        scaled = vectors / self.longest
        extra = np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))
        return np.column_stack([scaled, extra]) @ self.matrix

    def of_queries(self, vectors: np.ndarray) -> np.ndarray:
        """Normalize and project query vectors."""
        return (
            vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ self.matrix[:-1]
        )

    def reach(self, queries: np.ndarray, min_scores: np.ndarray) -> np.ndarray:
        """Return each query's squared search radius in projected space, given ``min_scores``."""
        cosines = min_scores / (np.linalg.norm(queries, axis=1) * self.longest)
        return self.quantile * (2 - 2 * cosines + _ROUNDING_TOLERANCE)


class ShardIndex:
    """A kd-tree index over one shard's projected vectors. ``n_verified`` counts verified pairs."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, projection: Projection
    ) -> None:
        points = projection.of_items(vectors)
        self._projection = projection
        self._tree = KdTree.build(points, (len(ids) // (2 * _LEAF_SIZE)).bit_length())
        leaves = self._tree.leaves_of(points)
        order = np.argsort(leaves, kind="stable")
        self._ids = ids[order]
        self._vectors = vectors[order]
        self._points = points[order]
        self._leaf_offsets = lengths_to_offsets(
            np.bincount(leaves, minlength=self._tree.n_leaves)
        )
        self.n_verified = 0

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, min_scores: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query id, item id and score of the top ``k`` matches that meet ``min_scores``.

        Each query probes its leaves nearest first, doubling the number of leaves on every pass.
        """
        points = self._projection.of_queries(queries)
        min_scores = min_scores.copy()
        sq_dists = self._tree.gaps(points)
        leaf_ranks = sq_dists.argsort(axis=1, kind="stable").argsort(axis=1)
        top_k = (np.empty(0, np.intp), np.empty(0, np.int64), np.empty(0))
        n_probed = 0
        while True:
            sq_radii = self._projection.reach(queries, min_scores)
            to_probe = (
                (leaf_ranks >= n_probed)
                & (leaf_ranks <= 2 * n_probed)
                & (sq_dists <= sq_radii[:, None])
            )
            if not to_probe.any():
                return query_ids[top_k[0]], top_k[1], top_k[2]
            matches = [top_k]
            for leaf in np.flatnonzero(to_probe.any(axis=0)):
                active = np.flatnonzero(to_probe[:, leaf])
                is_candidate = (
                    self._projected_squares(leaf, points[active])
                    <= sq_radii[active, None]
                )
                rows, *hits = self._verify(
                    leaf, is_candidate, queries[active], min_scores[active]
                )
                matches.append((active[rows], *hits))
            rows, ids, scores = map(np.concatenate, zip(*matches))
            order = np.lexsort((ids, -scores, rows))
            order = order[
                (ids != query_ids[rows])[order] & (scores >= min_scores[rows])[order]
            ]
            ranks = concat_ranges(1, np.bincount(rows[order]))
            min_scores[rows[order[ranks == k]]] = scores[order[ranks == k]]
            top_k = tuple(column[order[ranks <= k]] for column in (rows, ids, scores))
            n_probed = 2 * n_probed + 1

    def _projected_squares(self, leaf: int, points: np.ndarray) -> np.ndarray:
        leaf_points = self._points[slice(*self._leaf_offsets[leaf : leaf + 2])]
        sq_norm_sums = np.square(points).sum(axis=1)[:, None] + np.square(
            leaf_points
        ).sum(axis=1)
        return sq_norm_sums - 2 * points @ leaf_points.T

    def _verify(
        self,
        leaf: int,
        is_candidate: np.ndarray,
        queries: np.ndarray,
        min_scores: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query row, item id and exact score of candidates that may meet ``min_scores``."""
        leaf_slice = slice(*self._leaf_offsets[leaf : leaf + 2])
        vectors = self._vectors[leaf_slice]
        self.n_verified += (n_candidates := np.count_nonzero(is_candidate))
        if n_candidates > _DENSE_FRACTION * is_candidate.size:
            tol = (
                _ROUNDING_TOLERANCE
                * np.linalg.norm(queries, axis=1)
                * self._projection.longest
            )
            is_candidate &= queries @ vectors.T >= (min_scores - tol)[:, None]
        rows, columns = np.nonzero(is_candidate)
        # Sum in a fixed order, so that identical vectors tie exactly wherever they are stored.
        scores = np.cumsum(queries[rows] * vectors[columns], axis=1)[:, -1].copy()
        return rows, self._ids[leaf_slice][columns], scores
