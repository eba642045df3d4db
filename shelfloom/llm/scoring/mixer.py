"""Online logistic mixing of bit predictors, after Mahoney, "Adaptive weighing of context models
for lossless data compression" (2005).

Each predictor outputs log-odds for the next bit. The mixer computes their weighted sum, with a gate
selecting the weight set based on which predictors have evidence, and an adaptive map refines the
result. The weights and the map are updated after every block of bytes and reset for every text.
A bit's probability therefore depends only on the corpus and the preceding bytes, and scores are
independent of how texts are batched.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from shelfloom.llm.arrays import Texts, chunks, find_run_starts, concat_ranges
from shelfloom.llm.scoring.contexts import N_TABLES, DecisionTrees, Sequences
from shelfloom.llm.scoring.pages import Pages
from shelfloom.llm.scoring.predictors import Predictors
from shelfloom.llm.scoring.tables import LOG_ODDS_UNIT, MAX_LOG_ODDS, Tables

# A gate is a bitmask: long order is confident, word is confident, match model recalled a byte.
_N_GATES = 8
_RECALL_GATE = 4
# Prior weights for the short-order, long-order, word and match (recall) models: the count-based
# models are averaged, and the match model's bit is assumed to be correct 99% of the time.
PRIOR_WEIGHTS = np.tile(
    np.float32([*[1 / N_TABLES] * N_TABLES, np.log(99)]), (_N_GATES, 1)
)
_N_LEVELS = 2 * MAX_LOG_ODDS + 1
# Initial values of the squared-gradient accumulators. Each update is gradient / accumulator.
_MIXER_INERTIA = 120.0
_MAP_INERTIA = 200.0
_INITIAL_BLOCK_BYTES = 64
_MAX_BLOCK_BYTES = 1024
_CHUNK_BYTES = 1 << 15


class _Block(NamedTuple):
    """A mini-batch of ``bits``, split at ``bounds`` into one segment per weight set in ``sets``.

    Segments are sorted by gate, and ``inputs`` has one row per table. ``recall`` is the match model
    input for the trailing bits only; it is implicitly 0 for the rest.
    """

    sets: np.ndarray
    bounds: np.ndarray
    inputs: np.ndarray
    recall: np.ndarray
    bits: np.ndarray


class _Learner:
    """Weights and adaptive maps for a batch of texts, with one weight set per text and gate."""

    def __init__(self, initial_weights: np.ndarray, n_texts: int) -> None:
        self._weights = np.tile(initial_weights.T, n_texts)
        self._mixer_inertia = np.full(n_texts * _N_GATES, _MIXER_INERTIA)
        self._corrections = np.zeros(n_texts * _N_LEVELS, np.float32)
        self._map_inertia = np.full(n_texts * _N_LEVELS, _MAP_INERTIA, np.float32)

    def predict_and_learn(self, block: _Block) -> np.ndarray:
        """Update the model on a block and return the pre-update loss in nats per weight set."""
        set_ids, bounds, inputs, match_inputs, bits = block
        starts = bounds[:-1]
        sizes = bounds[1:] - bounds[:-1]
        match_start = len(bits) - len(match_inputs)
        weights = self._weights.take(set_ids, axis=1)
        n_unmatched = starts.searchsorted(match_start)
        weighted = weights[:-1].repeat(sizes, axis=1)
        weighted *= inputs
        logits = _sum_rows(
            weighted,
            weights[-1, n_unmatched:].repeat(sizes[n_unmatched:]) * match_inputs,
        )
        logits.clip(-MAX_LOG_ODDS, MAX_LOG_ODDS, out=logits)
        levels = (logits + (MAX_LOG_ODDS + 0.5)).astype(np.int32)
        levels += (set_ids // _N_GATES * _N_LEVELS).astype(np.int32).repeat(sizes)
        levels = levels.astype(np.intp)
        logits += self._corrections.take(levels, mode="wrap")
        signs = (2 * bits - 1).astype(np.float32)
        logits *= signs
        odds = np.exp(logits, out=logits)
        errors = np.divide(signs, 1 + odds, out=signs)

        gradients = np.multiply(inputs, errors, out=weighted)
        match_gradients = match_inputs * errors[match_start:]
        gradient_sums = np.zeros_like(weights)
        gradient_sums[:-1] = np.add.reduceat(gradients, starts, axis=1)
        gradient_sums[-1, n_unmatched:] = np.add.reduceat(
            match_gradients, starts[n_unmatched:] - match_start
        )
        squared_norms = _sum_rows(
            np.square(gradients, out=gradients), np.square(match_gradients)
        )
        self._mixer_inertia[set_ids] += np.add.reduceat(squared_norms, starts)
        self._weights[:, set_ids] = (
            weights + gradient_sums / self._mixer_inertia[set_ids]
        )
        map_gradients = np.zeros_like(self._corrections)
        np.add.at(map_gradients, levels, errors)
        np.add.at(self._map_inertia, levels, np.square(errors))
        self._corrections += map_gradients / self._map_inertia
        return np.add.reduceat(np.log(1 + 1 / odds), starts)


def _sum_rows(rows: np.ndarray, tail_row: np.ndarray) -> np.ndarray:
    """Return the element-wise sum of ``rows`` and a shorter, right-aligned ``tail_row``."""
    total = rows[0] + rows[1]
    for row in (*rows[2:], tail_row):
        total[len(total) - len(row) :] += row
    return total


@dataclass(frozen=True)
class ContextMixer:
    """A context-mixing model built from a corpus's decision trees and context counts.

    ``tables`` holds the frequent contexts. ``pages`` holds the counts of the rare ones, or is None
    if there are none. ``weights`` holds the initial weights for every text, one row per gate.
    """

    trees: DecisionTrees
    tables: Tables
    weights: np.ndarray
    pages: Pages | None = None

    @property
    def rare(self) -> DataFrame | None:
        """Each ``context`` not in ``tables`` with its ``followers``, or None if there are none."""
        return self.pages and self.pages.rare_contexts()

    def bits(self, texts: Texts, predictors: Predictors | None = None) -> np.ndarray:
        """Return each text's code length in bits, including the end-of-text symbol.

        If the model has rare contexts, ``predictors`` must include those used by ``texts``.
        """
        learner = _Learner(self.weights, len(texts))
        nats = np.zeros(len(texts) * _N_GATES)
        for block in self._decisions(texts, predictors):
            nats[block.sets] += learner.predict_and_learn(block)
        return nats.reshape(-1, _N_GATES).sum(axis=1) / np.log(2)

    def derivatives(
        self, texts: Texts, predictors: Predictors | None = None
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the non-adaptive loss in nats, and its negative gradient and Hessian per gate."""
        loss = 0.0
        neg_gradients = np.zeros(self.weights.shape)
        hessians = np.zeros((*neg_gradients.shape, neg_gradients.shape[1]))
        for set_ids, offsets, table_inputs, match_inputs, bits in self._decisions(
            texts, predictors
        ):
            inputs = np.vstack(
                [table_inputs, np.pad(match_inputs, (len(bits) - len(match_inputs), 0))]
            )
            bounds = offsets[
                np.searchsorted(set_ids % _N_GATES, np.arange(_N_GATES + 1))
            ]
            for gate in np.flatnonzero(np.diff(bounds)):
                gate_slice = slice(bounds[gate], bounds[gate + 1])
                signed_inputs = inputs[:, gate_slice] * (2.0 * bits[gate_slice] - 1)
                bit_losses = np.logaddexp(0, -(self.weights[gate] @ signed_inputs))
                errors = -np.expm1(-bit_losses)
                loss += bit_losses.sum()
                neg_gradients[gate] += signed_inputs @ errors
                hessians[gate] += (
                    signed_inputs * (errors * (1 - errors)) @ signed_inputs.T
                )
        return loss, neg_gradients, hessians

    def _decisions(
        self, texts: Texts, predictors: Predictors | None
    ) -> Iterator[_Block]:
        if predictors is None and self.pages is not None:
            raise ValueError("the rare contexts of the texts must be joined first")
        sequences = Sequences(texts)
        predictions = (predictors or Predictors(self.trees, self.tables)).predict(
            sequences
        )
        match_predictions = sequences.recalled()
        all_gates = predictions.confident + (match_predictions >= 0) * np.uint8(
            _RECALL_GATE
        )
        for text_ids, positions in _iter_blocks(sequences.offsets):
            gates = all_gates.take(positions)
            # Make bytes that share a weight set contiguous so they can be summed as slices.
            order = np.argsort(gates, kind="stable")
            set_ids = (text_ids * _N_GATES + gates).take(order)
            positions = positions.take(order)
            offsets, inputs, bits = predictions.steps(positions)

            match_positions = positions[np.count_nonzero(gates < _RECALL_GATE) :]
            expected = match_predictions.take(match_positions)
            actual = sequences.transitions.take(match_positions)
            match_inputs = self.trees.directions(expected, actual).astype(np.float32)
            set_starts = find_run_starts(set_ids)
            bounds = offsets.take(np.append(set_starts, len(set_ids)))
            yield _Block(set_ids.take(set_starts), bounds, inputs, match_inputs, bits)


def _iter_blocks(offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text index and position of every symbol, block by block, a few texts at a time."""
    lengths, n_processed = np.diff(offsets), 0
    while len(unfinished := np.flatnonzero(lengths > n_processed)):
        block_size = min(max(n_processed, _INITIAL_BLOCK_BYTES), _MAX_BLOCK_BYTES)
        sizes = np.minimum(lengths[unfinished] - n_processed, block_size)
        for chunk in chunks(sizes, _CHUNK_BYTES):
            text_ids = unfinished[chunk]
            yield np.repeat(text_ids, sizes[chunk]), concat_ranges(
                offsets[text_ids] + n_processed, sizes[chunk]
            )
        n_processed += block_size
