"""Logistic regression on soft labels, trained in a single Spark job."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from shelfloom.functions.sparse_rows import SparseRows

_ROWS_PER_PARTITION = 10_000
_BATCH_SIZE = 500
_STEPS = 400
_LEARNING_RATE = 1.0
_MOMENTUM = 0.9
_REGULARIZATION = 1e-4


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities in a numerically stable way."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_soft_labels(
    examples_df: DataFrame, n_examples: int, n_features: int, initial_intercept: float
) -> tuple[np.ndarray, float]:
    """Fit weights and an intercept on sparse features (``buckets``, ``weights``) and ``label``.

    The ``draw`` hash column assigns examples to bounded-size partitions and randomizes their order.
    Each partition is fitted independently, and the models are averaged, weighted by row count.
    """

    def fit_partition(table: pa.Table) -> pa.Table:
        weights, intercept = _run_gradient_descent(
            table.sort_by("draw"), n_features, initial_intercept
        )
        return pa.table(
            {"n_rows": [len(table)], "model": [np.append(weights, intercept)]}
        )

    partition_id = pmod(
        xxhash64("draw"), lit(math.ceil(n_examples / _ROWS_PER_PARTITION))
    )
    grouped = examples_df.withColumn("part", partition_id).groupBy("part")
    results = sorted(
        grouped.applyInArrow(
            fit_partition, "n_rows long, model array<double>"
        ).collect()
    )
    if not results:
        return np.zeros(n_features), initial_intercept
    avg_params = np.average(
        [row.model for row in results], axis=0, weights=[row.n_rows for row in results]
    )
    return avg_params[:-1], avg_params[-1]


def _run_gradient_descent(
    table: pa.Table, n_features: int, intercept: float
) -> tuple[np.ndarray, float]:
    """Minimize cross-entropy using mini-batch SGD with momentum and linear learning rate decay."""
    features = SparseRows.of(table)
    labels = table["label"].to_numpy()
    batches = np.array_split(np.arange(len(table)), math.ceil(len(table) / _BATCH_SIZE))
    params = np.append(np.zeros(n_features), intercept)
    velocity = np.zeros(n_features + 1)
    for step in range(_STEPS):
        batch_indices = batches[step % len(batches)]
        batch = features.rows(batch_indices[0], batch_indices[-1] + 1)
        log_odds = batch.row_sums(params[batch.buckets] * batch.weights) + params[-1]
        errors = (sigmoid(log_odds) - labels[batch_indices]) / len(batch_indices)
        gradient = np.bincount(
            batch.buckets, errors[batch.row_of_entry] * batch.weights, n_features
        )
        velocity *= _MOMENTUM
        velocity += np.append(gradient + _REGULARIZATION * params[:-1], errors.sum())
        params -= _LEARNING_RATE * (1 - step / _STEPS) * velocity
    return params[:-1], params[-1]
