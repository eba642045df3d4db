"""Encode texts as sequences of binary decisions and compute the contexts used to count them."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np

from shelfloom.llm.arrays import (
    Texts,
    chunks,
    sliding_uint64_view,
    lengths_to_offsets,
    lengths_to_segment_ids,
    mix_hashes,
)

END = 256
N_SYMBOLS = END + 1
# A transition is a symbol and its preceding byte, encoded as ``byte * N_SYMBOLS + symbol``.
N_TRANSITIONS = 256 * N_SYMBOLS
# An event is a symbol in a context, packed into 64 bits. From high to low: context (45 bits),
# table (2), the context's last byte (8) and symbol (9). With symbol 0, it is the context key.
SYMBOL_BITS = 9
SYMBOL_MASK = (1 << SYMBOL_BITS) - 1
_TABLE_SHIFT = SYMBOL_BITS + 8
_CONTEXT_SHIFT = _TABLE_SHIFT + 2

# Contexts counted over the corpus: one per order (length in bytes), plus the current word prefix.
ORDERS = (2, 4)
N_TABLES = len(ORDERS) + 1
# Context length of the match model, which predicts from earlier bytes of the same text.
_RECALL_ORDER = 12
_MIN_FREQUENCY = 2**-14
_PRIOR_COUNT = 16
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MAX_SLOT_BITS = 22
# Hashing takes many passes, which are fast if the arrays fit in the CPU cache.
_HASH_CHUNK_SIZE = 1 << 14


@dataclass(frozen=True)
class DecisionTrees:
    """One Huffman tree per byte over the next symbol, leaving about 3 bits to predict instead of 8.

    A transition's path is ``lengths[transition]`` entries of ``steps`` from ``starts[transition]``.
    A step is encoded as ``2 * node + bit``. The most frequently visited nodes have the lowest ids,
    and each path ends at its highest node id, which is stored in ``last_nodes``.
    """

    starts: np.ndarray
    lengths: np.ndarray
    steps: np.ndarray
    last_nodes: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray) -> "DecisionTrees":
        """Build the trees from transition counts. Unseen transitions also get a path."""
        by_byte = counts.reshape(256, N_SYMBOLS)
        prior = (by_byte.sum(axis=0) + 1) / (counts.sum() + N_SYMBOLS)
        paths = [
            path
            for row in by_byte
            for path in _huffman_paths(row + _PRIOR_COUNT * prior)
        ]
        lengths = np.array(list(map(len, paths)))
        offsets = lengths_to_offsets(lengths)
        steps = np.fromiter(chain(*paths), np.int16)
        return cls(offsets[:-1], lengths, steps, steps[offsets[1:] - 1] >> 1)

    def walk(
        self, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return concatenated steps, each step's index into ``transitions``, and path offsets."""
        lengths = self.lengths.take(transitions)
        offsets = lengths_to_offsets(lengths)
        segment_ids = lengths_to_segment_ids(lengths)
        indices = (self.starts.take(transitions) - offsets[:-1]).take(
            segment_ids, mode="wrap"
        )
        indices += np.arange(len(segment_ids))
        return self.steps.take(indices, mode="wrap"), segment_ids, offsets

    def directions(self, expected: np.ndarray, actual: np.ndarray) -> np.ndarray:
        """Return the ``expected`` transition's bit as 1 or -1 at each step of the ``actual`` paths.

        The value is 0 at nodes that are not on the expected path.
        """
        actual_steps, segment_ids, offsets = self.walk(actual)
        starts = self.starts.take(expected)
        last_indices = (starts + self.lengths.take(expected) - 1).take(segment_ids)
        indices = (starts - offsets[:-1]).take(segment_ids) + np.arange(
            len(segment_ids)
        )
        expected_steps = self.steps.take(np.minimum(indices, last_indices))
        return (expected_steps >> 1 == actual_steps >> 1) * (
            2 * (expected_steps & 1) - 1
        )


def _huffman_paths(counts: np.ndarray) -> list[list[int]]:
    weights = counts / counts.sum() + _MIN_FREQUENCY
    heap = sorted((weight, [symbol]) for symbol, weight in enumerate(weights.tolist()))
    paths = [[] for _ in heap]
    for node in reversed(range(N_SYMBOLS - 1)):
        (left_weight, left), (right_weight, right) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        for bit, symbols in enumerate((left, right)):
            for symbol in symbols:
                paths[symbol].insert(0, 2 * node + bit)
        heapq.heappush(heap, (left_weight + right_weight, left + right))
    return paths


def events_to_transitions(events: np.ndarray) -> np.ndarray:
    """Extract the transition from each packed event."""
    return (events >> SYMBOL_BITS & 255) * N_SYMBOLS + (events & SYMBOL_MASK)


def _keys(table: int, contexts: np.ndarray, last_bytes: np.ndarray) -> np.ndarray:
    keys = contexts * (_MULTIPLIER << np.uint64(_CONTEXT_SHIFT))
    keys |= last_bytes << SYMBOL_BITS | table << _TABLE_SHIFT
    return keys.view(np.int64)


def _order_keys(table: int, last_eight: np.ndarray) -> np.ndarray:
    return _keys(table, last_eight >> 64 - 8 * ORDERS[table], last_eight >> 56)


def order_events(table: int, grams: np.ndarray) -> np.ndarray:
    """Convert n-grams from ``Sequences.grams`` to events in the given fixed-order ``table``."""
    return _order_keys(table, grams.view(np.uint64)) | grams & SYMBOL_MASK


def hash_to_slots(values: np.ndarray, n_bits: int) -> np.ndarray:
    """Hash each 64-bit value to ``n_bits`` bits."""
    hashes = values.view(np.uint64) * _MULTIPLIER
    hashes >>= 64 - n_bits
    return hashes.view(np.int64)


class Sequences:
    """A batch of texts encoded as ``symbols``, with each text terminated by ``END``."""

    def __init__(self, texts: Texts) -> None:
        self.symbols = np.insert(texts.data.astype(np.int16), texts.offsets[1:], END)
        self.offsets = texts.offsets + np.arange(len(texts) + 1)
        self._padded = np.append(
            np.zeros(8, np.uint8), self.symbols[:-1].astype(np.uint8)
        )
        self.transitions = self._padded[7:] * np.int32(N_SYMBOLS) + self.symbols

    def contexts(self) -> np.ndarray:
        """Return each symbol's context key per table: exact for fixed orders, hashed for words."""
        order_keys = [
            _order_keys(table, self._last_eight) for table in range(len(ORDERS))
        ]
        return np.stack([*order_keys, self.word_keys()])

    def histories(self, chunk: slice) -> np.ndarray:
        """Return the ``max(ORDERS)`` bytes before each symbol in the high bits of an integer."""
        return self._last_eight[chunk].view(np.int64) & -(256 ** (8 - max(ORDERS)))

    def grams(self, chunk: slice) -> np.ndarray:
        """Pack each history and symbol into an n-gram that determines its events for all orders."""
        return self.histories(chunk) | self.symbols[chunk]

    def word_keys(self) -> np.ndarray:
        """Return the context key of the word prefix or whitespace byte preceding each symbol."""
        last_bytes = self._padded[7:]
        word_pos = np.arange(len(self.symbols), dtype=np.uint32)
        word_pos -= np.maximum.accumulate(
            word_pos * (last_bytes <= ord(" ")), dtype=np.uint32
        )
        prefix = np.empty_like(self._last_eight)
        for chunk in self.parts():
            np.right_shift(
                self._last_eight[chunk],
                64 - 8 * word_pos[chunk].clip(1, 8),
                prefix[chunk],
            )
        # Each pass doubles the number of bytes hashed for prefixes that are not yet fully covered.
        stride, pending = 8, np.flatnonzero(word_pos > 8)
        while len(pending):
            prefix[pending] = mix_hashes(
                mix_hashes(prefix[pending - stride]) * _MULTIPLIER + prefix[pending]
            )
            stride *= 2
            pending = pending[word_pos[pending] > stride]
        keys = prefix.view(np.int64)
        for chunk in self.parts():
            hashes = mix_hashes(mix_hashes(prefix[chunk]) + word_pos[chunk])
            keys[chunk] = _keys(
                N_TABLES - 1, hashes, last_bytes[chunk].astype(np.uint32)
            )
        return keys

    def recalled(self) -> np.ndarray:
        """Return the transition that last followed each match context in the same text, or -1."""
        n_extra_bytes = _RECALL_ORDER - 8
        keys = np.roll(self._last_eight, n_extra_bytes)
        keys[np.concatenate(list(map(self._places, range(n_extra_bytes))))] = 0
        for chunk in self.parts():
            keys[chunk] = (
                mix_hashes(keys[chunk] * _MULTIPLIER + self._last_eight[chunk]) >> 32
            )
        predictions = np.full(len(keys), -1, np.int32)
        lengths = np.diff(self.offsets)
        for text_range in chunks(lengths, _HASH_CHUNK_SIZE):
            chunk = slice(self.offsets[text_range.start], self.offsets[text_range.stop])
            prev_indices, next_indices = _find_repeated_hashes(
                keys[chunk], lengths[text_range]
            )
            predictions[chunk][next_indices] = self.transitions[chunk][prev_indices]
        return predictions

    def parts(self, size: int = _HASH_CHUNK_SIZE) -> Iterator[slice]:
        """Yield slices covering all symbols in chunks of at most ``size``."""
        for start in range(0, len(self.symbols), size):
            yield slice(start, min(start + size, len(self.symbols)))

    @cached_property
    def _last_eight(self) -> np.ndarray:
        last_eight = sliding_uint64_view(self._padded).copy()
        # Contexts must not cross text boundaries.
        for position in range(8):
            last_eight[self._places(position)] &= np.uint64(
                2**64 - 256 ** (8 - position)
            )
        return last_eight

    def _places(self, position: int) -> np.ndarray:
        """Return the batch index of the symbol at ``position`` in each text that is long enough."""
        return (self.offsets[:-1] + position)[np.diff(self.offsets) > position]


def _find_repeated_hashes(
    hashes: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of repeated 32-bit hashes and their next occurrences in the same text."""
    n_bits = len(hashes).bit_length()
    keys = np.repeat(np.arange(len(lengths), dtype=np.uint64) << 32, lengths) | hashes
    # Most keys have no slot collision, so they cannot be duplicates and need not be sorted.
    slot_bits = min(n_bits + 3, _MAX_SLOT_BITS)
    slots = hash_to_slots(keys, slot_bits)
    indices = np.arange(len(keys), dtype=np.min_scalar_type(len(keys)))
    hash_table = np.empty(1 << slot_bits, indices.dtype)
    hash_table[slots] = indices
    stored_indices = hash_table.take(slots, mode="wrap")
    has_collision = stored_indices != indices
    has_collision[stored_indices[has_collision]] = True
    candidates = np.flatnonzero(has_collision)
    sorted_keys = np.sort(keys.take(candidates) << n_bits | candidates.view(np.uint64))
    matches = np.flatnonzero((sorted_keys[1:] ^ sorted_keys[:-1]) < 2**n_bits)
    indices = sorted_keys.view(np.int64) & (2**n_bits - 1)
    return indices.take(matches), indices.take(matches + 1)
