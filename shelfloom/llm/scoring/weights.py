"""Fit the initial mixer weights, used at the start of every text, with Newton's method."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfloom.llm.arrays import Texts
from shelfloom.llm.scoring.lookup import SharedTables, with_contexts
from shelfloom.llm.scoring.mixer import ContextMixer
from shelfloom.sources.scratch import cached

# L2 regularization that keeps rarely used gates close to their previous weights.
_PRIOR_STRENGTH = 10.0
# Stop when the next step's predicted improvement is below this fraction of the loss.
_TOLERANCE = 1e-3


def fit_weights(texts: DataFrame, mixer: ContextMixer) -> np.ndarray:
    """Fit weights to minimize coding loss. ``texts`` must be held out from the mixer's counts."""
    contexts_df, tables = with_contexts(texts, mixer)
    weights = mixer.weights
    step = np.zeros(mixer.weights.shape)
    best_loss = math.inf
    with cached(contexts_df):
        while True:
            candidate = (weights + step).astype(np.float32)
            loss, neg_gradients, hessians = _sum_derivatives(
                contexts_df, tables, candidate
            )
            loss += _PRIOR_STRENGTH / 2 * np.square(candidate - mixer.weights).sum()
            if loss > best_loss * (1 + _TOLERANCE):
                step /= 2
                continue
            neg_gradients -= _PRIOR_STRENGTH * (candidate - mixer.weights)
            hessians += _PRIOR_STRENGTH * np.eye(candidate.shape[1])
            weights, best_loss = candidate, min(best_loss, loss)
            step = np.linalg.solve(hessians, neg_gradients[..., None])[..., 0]
            if (step * neg_gradients).sum() / 2 <= _TOLERANCE * loss:
                break
    tables.frequent.destroy()
    return (weights + step).astype(np.float32)


def _sum_derivatives(
    contexts_df: DataFrame, tables: SharedTables, weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Sum ``ContextMixer.derivatives`` across all partitions."""

    def compute_derivatives(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, predictors in tables.runs(batches):
            derivatives = tables.mixer(weights).derivatives(
                Texts.of(batch["text"]), predictors
            )
            sums = np.concatenate(derivatives, axis=None)
            yield pa.record_batch({"place": np.arange(len(sums)), "value": sums})

    n_gates, n_inputs = weights.shape
    partial_df = contexts_df.mapInArrow(compute_derivatives, "place long, value double")
    indices, totals = partial_df.groupBy("place").sum("value").toArrow()
    sums = np.zeros(1 + weights.size * (1 + n_inputs))
    sums[indices.to_numpy()] = totals.to_numpy()
    (loss,), neg_gradients, hessians = np.split(sums, [1, 1 + weights.size])
    return (
        loss,
        neg_gradients.reshape(weights.shape),
        hessians.reshape(n_gates, n_inputs, n_inputs),
    )
