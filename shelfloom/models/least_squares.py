"""Alternating least squares (ALS) that salts hot keys to handle skew without changing the model.

An id's factors solve normal equations that are sums over its pairs. A hot id's pairs are salted
across several tasks, and their partial sums are merged before the equations are solved once.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, expr, isnull, when

from shelfloom.functions.sparse_rows import to_list_array
from shelfloom.operators.graph import PRODUCT, USER, ReviewGraph
from shelfloom.sources.scratch import materialize_with_metric

# An array of ids and a matrix with one row per id.
FactorsById = tuple[pa.Array, np.ndarray]

_CHUNK_ROWS = 2048


@dataclass(frozen=True)
class LeastSquares:
    """Fits ``value`` as the dot product of user and product factors, regularized per pair.

    Setting ``confidence`` enables implicit feedback: unobserved pairs count as 0, and observed
    pairs get that much additional weight (Hu, Koren and Volinsky, 2008).
    """

    rank: int
    iterations: int
    regularization: float
    confidence: float | None = None

    def fit(self, pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Fit and return the ``factors`` of the users and of the products in ``pairs``."""
        if min(self.rank, self.iterations) < 1 or self.regularization <= 0:
            raise ValueError("rank, iterations and regularization must be positive")
        with ReviewGraph.open(pairs) as graph:
            users, gram = self._stored(self._first_factors(graph))
            for _ in range(self.iterations):
                products, gram = self._stored(
                    self._refit(graph, PRODUCT, USER, users, gram)
                )
                users, gram = self._stored(
                    self._refit(graph, USER, PRODUCT, products, gram)
                )
            return users, products

    def _first_factors(self, graph: ReviewGraph) -> DataFrame:
        """Initialize user factors as unit vectors hashed from ids, independent of partitioning."""

        def normalize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            vectors = (
                (batch[0], _to_matrix(batch["draws"]).astype(float))
                for batch in batches
            )
            return _emit_factors_and_gram(
                (ids, v / np.linalg.norm(v, axis=1)[:, None]) for ids, v in vectors
            )

        hashes = expr(
            f"transform(sequence(1, {self.rank:d}), n -> xxhash64({USER}, n))"
        )
        users = graph.edges_by[USER].select(USER).distinct().withColumn("draws", hashes)
        return users.mapInArrow(normalize, f"{USER} string, factors array<double>")

    def _stored(self, solved: DataFrame) -> tuple[DataFrame, np.ndarray]:
        """Materialize the factors and sum the partial Gram matrices held in rows with a null id."""
        is_gram = isnull(solved.columns[0])
        materialized, grams = materialize_with_metric(
            solved, collect_list(when(is_gram, col("factors")))
        )
        return materialized.filter(~is_gram), np.reshape(
            grams, (-1, self.rank, self.rank)
        ).sum(axis=0)

    def _refit(
        self,
        graph: ReviewGraph,
        side: str,
        fixed_side: str,
        fixed_factors: DataFrame,
        gram: np.ndarray,
    ) -> DataFrame:
        def solve(
            terms_fn: Callable, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            return _emit_factors_and_gram(
                (ids, self._solve(sums, gram)) for ids, sums in _sums(batches, terms_fn)
            )

        def pre_aggregate(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for ids, sums in _sums(batches, self._terms):
                yield pa.record_batch([ids, to_list_array(sums)], [side, "sums"])

        def partition_by_id(df: DataFrame, *salt_cols: str) -> DataFrame:
            return df.repartition(side, *salt_cols).sortWithinPartitions(side)

        hot_keys = graph.hot[side]
        schema = f"{side} string, factors array<double>"
        pairs = graph.edges_of(fixed_side, fixed_factors)
        columns = (side, "value", "factors")
        unskewed = (pairs.filter(~hot_keys.is_hot()) if hot_keys else pairs).select(
            *columns
        )
        solved = partition_by_id(unskewed).mapInArrow(
            partial(solve, self._terms), schema
        )
        if not hot_keys:
            return solved
        salted = hot_keys.scatter(pairs.filter(hot_keys.is_hot()), fixed_side).select(
            *columns, "_salt"
        )
        partial_sums = partition_by_id(salted, "_salt").mapInArrow(
            pre_aggregate, f"{side} string, sums array<double>"
        )
        merge_and_solve = partial(solve, lambda batch: _to_matrix(batch["sums"]))
        return solved.union(
            partition_by_id(partial_sums).mapInArrow(merge_and_solve, schema)
        )

    def _terms(self, pairs: pa.RecordBatch) -> np.ndarray:
        """Return each pair's flattened normal equation terms: the matrix, then the right-hand side."""
        factors = _to_matrix(pairs["factors"])
        values = pairs["value"].to_numpy()
        weight, base_weight = (
            (1, 0) if self.confidence is None else (self.confidence, 1)
        )
        weighted = np.column_stack([weight * factors, (weight + base_weight) * values])
        terms = (weighted[:, :, None] * factors[:, None]).reshape(len(pairs), -1)
        terms[:, : self.rank**2 : self.rank + 1] += self.regularization
        return terms

    def _solve(self, sums: np.ndarray, gram: np.ndarray) -> np.ndarray:
        equations = sums.reshape(len(sums), self.rank + 1, self.rank)
        matrices = equations[:, :-1] + (0 if self.confidence is None else gram)
        return np.linalg.solve(matrices, equations[:, -1, :, None])[..., 0]


def _sums(
    batches: Iterator[pa.RecordBatch], terms_fn: Callable[[pa.RecordBatch], np.ndarray]
) -> Iterator[FactorsById]:
    """Sum ``terms_fn`` output per id, in chunks. Rows must be sorted by id, their first column."""
    last_id = last_sum = None
    for chunk in (
        b.slice(offset, _CHUNK_ROWS)
        for b in batches
        for offset in range(0, len(b), _CHUNK_ROWS)
    ):
        runs = pc.run_end_encode(chunk[0])
        ids = runs.values
        starts = np.append(0, runs.run_ends.to_numpy()[:-1])
        sums = np.add.reduceat(terms_fn(chunk), starts)
        if last_id == ids[:1]:
            sums[:1] += last_sum
        elif last_id is not None:
            yield last_id, last_sum
        yield ids[:-1], sums[:-1]
        last_id, last_sum = ids[-1:], sums[-1:]
    if last_id is not None:
        yield last_id, last_sum


def _emit_factors_and_gram(solved: Iterator[FactorsById]) -> Iterator[pa.RecordBatch]:
    """Yield batches of ids and factors, then one null-id row with the task's partial Gram matrix."""
    gram = 0
    for ids, factors in solved:
        gram = gram + factors.T @ factors
        yield pa.record_batch([ids, to_list_array(factors)], ["id", "factors"])
    if np.ndim(gram):
        null_id = pa.nulls(1, pa.string())
        yield pa.record_batch(
            [null_id, to_list_array(gram.reshape(1, -1))], ["id", "factors"]
        )


def _to_matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)
