"""Per-bit predictions from the count-based context models.

In any language, most events (a symbol in a context) repeat a recent one. The inputs for an event's
bits are therefore read from the large tables once and cached contiguously for reuse. The cache is
bounded, and evicted events are reloaded on demand.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from shelfloom.llm.arrays import lengths_to_offsets
from shelfloom.llm.scoring.contexts import (
    SYMBOL_MASK,
    DecisionTrees,
    Sequences,
    order_events,
    hash_to_slots,
    events_to_transitions,
)
from shelfloom.llm.scoring.index import Index
from shelfloom.llm.scoring.tables import LOG_ODDS_UNIT, Tables

_SLOT_BITS = 20
_KEPT_BYTES = 1 << 24
_SYMBOLS_AT_ONCE = 1 << 16
_BOTH_HALVES_MULTIPLIER = (1 << 32) + 1
_RECORD_DTYPE = np.dtype(
    [("event", "i8"), ("start", "u4"), ("length", "u1"), ("confident", "u1")],
    align=True,
)

# Per-step values for a batch of events, each event's offset into them, and its confidence bit.
_LookupResult = tuple[np.ndarray, np.ndarray, np.ndarray]


class Predictions(NamedTuple):
    """Packed table entries for each symbol's decision tree steps.

    Symbol ``i`` has ``lengths[i]`` steps, and ``starts[i]`` holds its offsets into ``orders`` and
    ``words``. From the most significant bit, an ``orders`` value packs the long-order entry (15
    bits), the short-order entry (15 bits) and the coded bit (2 bits). ``words`` holds the word
    entry. ``confident`` is a bitmask of the long-order and word confidence flags.
    """

    lengths: np.ndarray
    starts: np.ndarray
    confident: np.ndarray
    orders: np.ndarray
    words: np.ndarray

    def steps(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return step offsets, per-table log-odds and coded bits for symbols at ``positions``."""
        lengths = self.lengths.take(positions).astype(np.intp)
        offsets = lengths_to_offsets(lengths)
        # Treat a symbol's two 32-bit offsets as one int64 to repeat and increment both at once.
        starts = (
            self.starts.view("<i8").take(positions)
            - offsets[:-1] * _BOTH_HALVES_MULTIPLIER
        )
        packed_indices = np.repeat(starts, lengths)
        packed_indices += np.arange(
            0, len(packed_indices) * _BOTH_HALVES_MULTIPLIER, _BOTH_HALVES_MULTIPLIER
        )
        words = self.words.take(packed_indices >> 32, mode="wrap")
        packed_indices &= 0xFFFFFFFF
        orders = self.orders.take(packed_indices, mode="wrap")
        inputs = np.empty((3, len(packed_indices)), np.float32)
        inputs[0], inputs[1], inputs[2] = orders << 15 >> 17, orders >> 17, words
        inputs *= 1 / LOG_ODDS_UNIT
        return offsets, inputs, orders & 1


class _EventCache:
    """Direct-mapped cache of per-step ``values`` by event. A collision evicts the older event."""

    def __init__(self, dtype: type) -> None:
        self.values = np.empty(0, dtype)
        self._records = np.empty(1 << _SLOT_BITS, _RECORD_DTYPE)
        self._forget()

    def _forget(self) -> None:
        self._records["event"], self._n_steps = -1, 0

    def make_room(self) -> None:
        """Clear the cache if it exceeds its memory limit, invalidating all returned records."""
        if self.values[: self._n_steps].nbytes > _KEPT_BYTES:
            self._forget()

    def records(
        self, events: np.ndarray, load_fn: Callable[[np.ndarray], _LookupResult]
    ) -> np.ndarray:
        """Return the record for each event, loading cache misses with ``load_fn``."""
        slots = hash_to_slots(events, _SLOT_BITS)
        records = self._records.take(slots, mode="wrap")
        cache_misses = np.flatnonzero(records["event"] != events)
        if len(cache_misses):
            new_records = np.empty(len(cache_misses), _RECORD_DTYPE)
            new_records["event"] = events = events.take(cache_misses)
            values, offsets, new_records["confident"] = load_fn(events)
            new_records["start"], new_records["length"] = self._n_steps + offsets[
                :-1
            ], np.diff(offsets)
            self._keep(values)
            records.put(cache_misses, new_records)
            self._records.put(slots.take(cache_misses), new_records)
        return records

    def _keep(self, values: np.ndarray) -> None:
        start, self._n_steps = self._n_steps, self._n_steps + len(values)
        if self._n_steps > len(self.values):
            existing = self.values[:start]
            self.values = np.empty(2 * self._n_steps, existing.dtype)
            self.values[:start] = existing
        self.values[start : self._n_steps] = values


class Predictors:
    """Task-local predictors backed by all frequent contexts and the currently loaded rare ones."""

    def __init__(self, trees: DecisionTrees, frequent: Tables) -> None:
        self._trees = trees
        self._sources = [(frequent, Index(frequent.contexts))]
        self._orders = _EventCache(np.int32)
        self._words = _EventCache(np.int16)

    def join(self, rare: Tables) -> None:
        """Replace the loaded rare contexts with ``rare``, which must fully cover the next texts."""
        self._sources[1:] = [(rare, Index(rare.contexts))]

    def predict(self, sequences: Sequences) -> Predictions:
        """Return predictions for all symbols. The result is only valid until the next call."""
        self._orders.make_room()
        self._words.make_room()
        lengths, confident = np.empty((2, len(sequences.symbols)), np.uint8)
        starts = np.empty((len(lengths), 2), "<u4")
        word_keys = sequences.word_keys()
        for chunk in sequences.parts(_SYMBOLS_AT_ONCE):
            orders = self._orders.records(sequences.grams(chunk), self._read_orders)
            words = self._words.records(
                word_keys[chunk] | sequences.symbols[chunk], self._read_words
            )
            starts[chunk, 0], starts[chunk, 1] = orders["start"], words["start"]
            lengths[chunk] = orders["length"]
            confident[chunk] = orders["confident"] + 2 * words["confident"]
        return Predictions(
            lengths, starts, confident, self._orders.values, self._words.values
        )

    def _read_orders(self, ngrams: np.ndarray) -> _LookupResult:
        events_by_order = order_events(0, ngrams), order_events(1, ngrams)
        steps, event_indices, offsets = self._trees.walk(
            events_to_transitions(events_by_order[0])
        )
        short, long = (
            self._entries(events, steps, event_indices).astype(np.int32)
            for events in events_by_order
        )
        values = long << 17 | (short & 0x7FFF) << 2 | steps & 1
        return values, offsets, long.take(offsets[:-1]) & 1

    def _read_words(self, events: np.ndarray) -> _LookupResult:
        steps, event_indices, offsets = self._trees.walk(events_to_transitions(events))
        values = self._entries(events, steps, event_indices)
        return values, offsets, values.take(offsets[:-1]) & 1

    def _entries(
        self, events: np.ndarray, steps: np.ndarray, event_indices: np.ndarray
    ) -> np.ndarray:
        """Look up each step's entry. At most one source has its context; the others return 0."""
        keys = events & ~SYMBOL_MASK
        nodes = (steps >> 1).astype(np.intp)
        (frequent, index), *rare_sources = self._sources
        context_indices = index.find(keys)
        entries = frequent.at(context_indices, event_indices, nodes)
        is_missing = context_indices < 0
        for rare, index in rare_sources:
            missing = np.flatnonzero(is_missing)
            missing_steps = np.flatnonzero(is_missing.take(event_indices))
            ranks = np.empty(len(keys), np.intp)
            ranks[missing] = np.arange(len(missing))
            context_indices = index.find(keys.take(missing))
            entries[missing_steps] = rare.at(
                context_indices,
                ranks.take(event_indices.take(missing_steps)),
                nodes.take(missing_steps),
            )
        return entries
