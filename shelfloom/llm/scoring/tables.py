"""Prediction tables indexed by context key, so that no two contexts share counts."""

from typing import NamedTuple

import numpy as np

from shelfloom.llm.arrays import chunks, find_run_starts, lengths_to_offsets
from shelfloom.llm.scoring.contexts import (
    SYMBOL_BITS,
    SYMBOL_MASK,
    DecisionTrees,
    events_to_transitions,
)

LOG_ODDS_UNIT = 1024
MAX_LOG_ODDS = 12

_PSEUDO_COUNT = 0.4
_CONFIDENT_COUNT = 48
_SLOT_CHUNK_SIZE = 1 << 16


class Tables(NamedTuple):
    """Sorted keys in ``contexts``, each mapped to a slice of ``entries`` by ``offsets``.

    A context has one entry per tree node up to the last one visited, followed by a 0 sentinel for
    all later nodes.
    """

    contexts: np.ndarray
    offsets: np.ndarray
    entries: np.ndarray

    @classmethod
    def of(
        cls, trees: DecisionTrees, events: np.ndarray, counts: np.ndarray
    ) -> "Tables":
        """Build tables from sorted distinct events and their counts."""
        bounds = np.append(find_run_starts(events >> SYMBOL_BITS), len(events))
        keys = events[bounds[:-1]] & ~SYMBOL_MASK
        n_followers = np.diff(bounds)
        transitions = events_to_transitions(events)
        sizes = slots_needed(trees, transitions, bounds[:-1])
        offsets = lengths_to_offsets(sizes)
        entries = np.zeros(offsets[-1], np.int16)
        for chunk in chunks(sizes, _SLOT_CHUNK_SIZE):
            event_slice = slice(bounds[chunk.start], bounds[chunk.stop])
            start = offsets[chunk.start]
            stop = offsets[chunk.stop]
            steps, event_indices, _ = trees.walk(transitions[event_slice])
            bins = (
                np.repeat(2 * (offsets[chunk] - start), n_followers[chunk])[
                    event_indices
                ]
                + steps
            )
            step_counts = counts[event_slice][event_indices]
            entries[start:stop] = _counts_to_entries(
                np.bincount(bins, step_counts, 2 * (stop - start))
            )
        return cls(keys, offsets, entries)

    def at(
        self, context_indices: np.ndarray, event_indices: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Look up each node's entry in its event's context. A context index of -1 returns 0."""
        if not len(self.contexts):
            return np.zeros(len(nodes), np.int16)
        # For index -1 the last slot is also -1, which holds the final context's 0 sentinel.
        last_slots = self.offsets.take(context_indices + 1) - 1
        slots = self.offsets.take(context_indices).take(event_indices)
        slots += nodes
        return self.entries.take(
            np.minimum(slots, last_slots.take(event_indices), out=slots)
        )


def slots_needed(
    trees: DecisionTrees, transitions: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Return the number of entries per context, given each one's start index in ``transitions``."""
    return (
        np.maximum.reduceat(trees.last_nodes.take(transitions), starts).astype(np.int64)
        + 2
    )


def _counts_to_entries(counts: np.ndarray) -> np.ndarray:
    """Convert interleaved zero and one counts to fixed-point log-odds with a confidence bit."""
    zeros, ones = counts[::2], counts[1::2]
    log_odds = np.log((ones + _PSEUDO_COUNT) / (zeros + _PSEUDO_COUNT))
    scaled = (log_odds.clip(-MAX_LOG_ODDS, MAX_LOG_ODDS) * LOG_ODDS_UNIT).astype(
        np.int16
    )
    return scaled & ~1 | (zeros + ones >= _CONFIDENT_COUNT)
