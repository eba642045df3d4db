"""Compress blocks of token ids with an adaptive context-mixing model and a range coder.

Each block starts with a fresh model, so it can be decoded independently. Blocks are processed in
lockstep: the arrays below have one entry per block, or *lane*. Within a block, ids are mapped to
*symbols*, numbered from 1 in order of first appearance. The block layout (little-endian) is:

    magic "TKB1" | crc32 of the ids as uint32 | n_ids uint16 | n_distinct uint16 | id_bytes uint8
    distinct ids, id_bytes each | range coder output as 16-bit digits
"""

import struct
import zlib
from collections.abc import Sequence

import numpy as np

from shelfloom.llm.arrays import lengths_to_offsets

BLOCK_IDS = 2048

_MAGIC = b"TKB1"
_HEADER_FORMAT = "<4sIHHB"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_DIGIT_BITS = 16
_TOTAL_FREQUENCY = 1 << _DIGIT_BITS
_MIN_RANGE = _TOTAL_FREQUENCY**2
_FULL_RANGE = _TOTAL_FREQUENCY**3
# Frequency budget for the mixer. The remainder keeps every symbol's frequency above zero.
_MIXTURE_FREQUENCY = _TOTAL_FREQUENCY - BLOCK_IDS - 1
# An order-2 entry packs a symbol (low bits) and a tag (high bits) that detects most collisions.
_PAIR_SLOTS = 1024
_SYMBOL_LIMIT = 2 * BLOCK_IDS
_MAX_TABLE_ID = 1 << 18
_STEPS_PER_REWEIGHTING = 32
_RECOUNT_STEPS = (0, 64, 256, 640, 1280, BLOCK_IDS)
# Per-symbol state: running count, most recent successor, and the order-0 count and exclusive
# cumulative count as of the last recount.
_ENTRY_DTYPE = np.dtype(
    [(name, np.uint16) for name in ("tally", "successor", "count", "below")]
)


class CorruptBlockError(ValueError):
    """Raised when a block is malformed or fails checksum validation."""


class _Model:
    """Models each lane's next-symbol distribution as a weighted mixture of four predictors.

    The predictors are the latest successor of the previous two symbols (order 2), the latest
    successor of the previous symbol (order 1), an unseen symbol, and the symbol counts (order 0).
    In that order, each takes a share of the remaining weight based on its hit rate so far.
    """

    def __init__(self, history: np.ndarray) -> None:
        n_lanes = history.shape[1]
        self._history, self._step = history, 0
        self._lanes = np.arange(n_lanes, dtype=np.int32)
        # A symbol's fields are read together, so store them contiguously for cache locality.
        self._entries = np.zeros((BLOCK_IDS + 1) * n_lanes, _ENTRY_DTYPE)
        self._tallies, self._after_one = (
            self._entries["tally"],
            self._entries["successor"],
        )
        self._after_two = np.zeros(_PAIR_SLOTS * n_lanes, np.uint16)
        self._last = self._before_last = np.zeros(n_lanes, np.int32)
        self._slot_one = self._place(self._last)
        self._unseen = np.ones(n_lanes, np.int32)
        self._hits = np.ones((3, n_lanes), np.int32)
        self._trials = np.full((3, n_lanes), 3)
        self._recent_hits, self._recent_trials = np.zeros(
            (2, _STEPS_PER_REWEIGHTING, 3, n_lanes), bool
        )

    def predict(self) -> None:
        """Look up contexts and compute the mixture. Call before ``interval`` or ``symbol_at``."""
        if self._step % _STEPS_PER_REWEIGHTING == 0:
            self._reweigh()
            if self._step in _RECOUNT_STEPS:
                self._recount()
        context_hash = self._last * 40503 + self._before_last * 9973
        self._slot_two = self._place(context_hash & _PAIR_SLOTS - 1)
        self._tag = (context_hash & _TOTAL_FREQUENCY - _SYMBOL_LIMIT).astype(np.uint16)
        self._one = self._after_one[self._slot_one].astype(np.int32)
        self._two = (self._after_two.take(self._slot_two) ^ self._tag).astype(np.int32)
        self._two *= self._two < _SYMBOL_LIMIT

        trials = self._recent_trials[self._step % _STEPS_PER_REWEIGHTING]
        self._weight_two = self._full_weight_two * np.greater(
            self._two, 0, out=trials[0]
        )
        remaining = _MIXTURE_FREQUENCY - self._weight_two
        self._weight_one = (remaining * self._rates[1] >> 15) * np.greater(
            self._one, 0, out=trials[1]
        )
        remaining -= self._weight_one
        order0_weight = remaining - (remaining * self._rates[2] >> 15) + BLOCK_IDS
        self._scale = (
            _floor_divide(order0_weight, self._n_counted)
            if self._step
            else order0_weight
        )

    def interval(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each symbol's interval as (exclusive cumulative frequency, frequency)."""
        self._own_slot = self._place(symbols)
        self._own = self._entries.take(self._own_slot)
        low = self._own["below"] * self._scale
        low += self._weight_one * (symbols > self._one) + self._weight_two * (
            symbols > self._two
        )
        hits = self._recent_hits[self._step % _STEPS_PER_REWEIGHTING]
        freq = self._own["count"] * self._scale
        freq += self._weight_two * np.equal(symbols, self._two, out=hits[0])
        freq += self._weight_one * np.equal(symbols, self._one, out=hits[1])
        freq += (_TOTAL_FREQUENCY - low - freq) * np.equal(
            symbols, self._unseen, out=hits[2]
        )
        return low, freq

    def symbol_at(self, targets: np.ndarray) -> np.ndarray:
        """Map ``targets`` to symbols: subtract the order-1 and order-2 weights, then use order 0."""
        if self._by_count is None:
            self._by_count = self._counted_in_order()
            self._lane_starts = self._lanes * self._by_count.shape[1]
        is_order2_first = self._two < self._one
        order1_offset = (
            targets - self._entries.take(self._place(self._one))["below"] * self._scale
        )
        order1_offset -= self._weight_two * is_order2_first
        order2_offset = (
            targets - self._entries.take(self._place(self._two))["below"] * self._scale
        )
        order2_offset -= self._weight_one * ~is_order2_first
        order0_targets = targets - np.minimum(
            np.maximum(order1_offset, 0), self._weight_one
        )
        order0_targets -= np.minimum(np.maximum(order2_offset, 0), self._weight_two)
        rank = np.minimum(_floor_divide(order0_targets, self._scale), self._n_counted)
        return self._by_count.take(self._lane_starts + rank).astype(np.int32)

    def update(self, symbols: np.ndarray) -> None:
        """Update the model with the symbols most recently passed to ``interval``."""
        self._history[self._step] = symbols
        self._tallies[self._own_slot] = self._own["tally"] + 1
        self._after_one[self._slot_one] = self._history[self._step]
        self._after_two[self._slot_two] = self._history[self._step] | self._tag
        is_new = self._recent_hits[self._step % _STEPS_PER_REWEIGHTING, 2].astype(
            np.int32
        )
        self._unseen += is_new
        self._n_counted += is_new
        self._before_last, self._last, self._slot_one = (
            self._last,
            symbols,
            self._own_slot,
        )
        self._step += 1

    def _place(self, rows: np.ndarray) -> np.ndarray:
        return (rows * len(self._lanes) + self._lanes).astype(np.intp)

    def _reweigh(self) -> None:
        """Update hit rates. A trial counts if the predictor was available and no earlier one hit."""
        hits = self._recent_hits
        trials = self._recent_trials
        trials[:, 1] &= ~hits[:, 0]
        trials[:, 2] = ~(hits[:, 0] | hits[:, 1]) & (self._step > 0)
        self._hits += (hits & trials).sum(axis=0, dtype=np.uint8)
        self._trials += trials.sum(axis=0, dtype=np.uint8)
        self._rates = ((self._hits << 15) // self._trials).astype(np.int32)
        self._full_weight_two = _MIXTURE_FREQUENCY * self._rates[0] >> 15

    def _recount(self) -> None:
        """Rebuild the order-0 table. Symbols first seen before the next recount get a count of 1."""
        n_lanes = len(self._lanes)
        n_rows = int(self._unseen.max()) + self._steps_to_recount()
        table = self._entries[: n_rows * n_lanes].reshape(n_rows, n_lanes)[1:]
        table["count"] = counts = np.maximum(table["tally"].copy(), 1)
        total = np.zeros(n_lanes, np.uint16)
        for cum_count, count in zip(table["below"], counts):
            cum_count[:] = total
            total += count
        self._n_counted, self._by_count = np.full(n_lanes, self._step, np.int32), None

    def _counted_in_order(self) -> np.ndarray:
        """Return each lane's sorted symbols, repeated by count. Call right after a recount."""
        unseen = self._unseen[:, None] + np.arange(
            self._steps_to_recount(), dtype=np.int32
        )
        seen = _blocked_transpose(self._history[: self._step])
        for lanes in np.array_split(seen, len(seen) // 32 + 1):
            lanes[:] = np.sort(lanes.astype(np.int32))
        return np.hstack([seen, unseen.astype(np.uint16)])

    def _steps_to_recount(self) -> int:
        return _RECOUNT_STEPS[_RECOUNT_STEPS.index(self._step) + 1] - self._step


def _floor_divide(dividends: np.ndarray, divisors: np.ndarray) -> np.ndarray:
    """Floor-divide in float32: exact for 16-bit values and much faster than integer division."""
    return (dividends.astype(np.float32) / divisors.astype(np.float32)).astype(np.int32)


def _blocked_transpose(matrix: np.ndarray) -> np.ndarray:
    """Return a transposed copy, built in chunks that fit in the CPU cache."""
    result = np.empty(matrix.shape[::-1], matrix.dtype)
    for start in range(0, len(matrix), 32):
        result[:, start : start + 32] = matrix[start : start + 32].T
    return result


def encode_blocks(blocks: Sequence[np.ndarray]) -> list[bytes]:
    """Compress each block of 1 to ``BLOCK_IDS`` token ids independently of the others."""
    if not blocks:
        return []
    lengths = np.array(list(map(len, blocks)))
    if not 0 < lengths.min() <= lengths.max() <= BLOCK_IDS:
        raise ValueError(f"a block holds 1 to {BLOCK_IDS} ids")
    symbols = np.ones((len(blocks), lengths.max()), np.uint16)
    prefixes = []
    for row, ids in zip(symbols, blocks):
        row[: len(ids)], alphabet = _ids_to_symbols(ids)
        id_bytes = 2 if alphabet.max() < 1 << 16 else 4
        header = struct.pack(
            _HEADER_FORMAT, _MAGIC, _checksum(ids), len(ids), len(alphabet), id_bytes
        )
        prefixes.append(header + alphabet.astype(f"<u{id_bytes}").tobytes())
    streams = _encode_symbols(_blocked_transpose(symbols), lengths)
    return [prefix + digits.tobytes() for prefix, digits in zip(prefixes, streams)]


def decode_blocks(blocks: Sequence[bytes]) -> list[np.ndarray]:
    """Decode each block's token ids. Raise ``CorruptBlockError`` on a bad header or checksum."""
    if not blocks:
        return []
    checksums, lengths, alphabets, streams = zip(*map(_unpack, blocks))
    symbols = _blocked_transpose(_decode_symbols(streams, max(lengths)))
    decoded = [
        alphabet.take(row[:length] - 1, mode="clip")
        for row, length, alphabet in zip(symbols, lengths, alphabets)
    ]
    if tuple(map(_checksum, decoded)) != checksums:
        raise CorruptBlockError("a block of token ids fails its checksum")
    return decoded


def _ids_to_symbols(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode a block, returning its symbols and its distinct ids in first-seen order."""
    fits_table = ids.max() < _MAX_TABLE_ID
    keys = ids.astype(np.intp) if fits_table else np.unique(ids, return_inverse=True)[1]
    table = np.empty(_MAX_TABLE_ID, np.uint16)
    positions = np.arange(len(ids), dtype=np.uint16)
    table[keys] = BLOCK_IDS
    np.minimum.at(table, keys, positions)
    first_positions = np.flatnonzero(table.take(keys) == positions)
    table[keys.take(first_positions)] = positions[: len(first_positions)] + 1
    return table.take(keys), ids.take(first_positions)


def _checksum(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4"))


def _unpack(block: bytes) -> tuple[int, int, np.ndarray, np.ndarray]:
    try:
        magic, checksum, n_ids, n_distinct, id_bytes = struct.unpack_from(
            _HEADER_FORMAT, block
        )
        if (
            magic != _MAGIC
            or id_bytes not in (2, 4)
            or not 0 < n_distinct <= n_ids <= BLOCK_IDS
        ):
            raise ValueError("bad header")
        alphabet = np.frombuffer(block, f"<u{id_bytes}", n_distinct, _HEADER_BYTES)
        digits = np.frombuffer(block, "<u2", offset=_HEADER_BYTES + alphabet.nbytes)
    except (struct.error, ValueError) as error:
        raise CorruptBlockError(f"not a block of token ids: {error}") from error
    return checksum, n_ids, alphabet.astype(np.uint32), digits


def _encode_symbols(symbols: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    """Range-encode each lane into 16-bit digits, deferring carry propagation until the end."""
    n_steps, n_lanes = symbols.shape
    model = _Model(symbols)
    low = np.zeros(n_lanes, np.int64)
    span = np.full(n_lanes, _FULL_RANGE)
    digits = np.empty((n_steps + 3, n_lanes), np.int32)
    emit_mask = np.ones(digits.shape, bool)
    end_steps = {0, *lengths.tolist()}
    for step in range(n_steps):
        current = symbols[step].astype(np.int32)
        model.predict()
        cum_freq, freq = model.interval(current)
        model.update(current)
        if step in end_steps:
            finished_lanes = np.flatnonzero(lengths <= step)
        cum_freq[finished_lanes], freq[finished_lanes] = 0, _TOTAL_FREQUENCY

        span >>= _DIGIT_BITS
        low += span * cum_freq
        span *= freq
        shifts = np.less(span, _MIN_RANGE, out=emit_mask[step]) * _DIGIT_BITS
        digits[step] = emitted = (low >> 2 * _DIGIT_BITS) * emit_mask[step]
        low -= emitted << 2 * _DIGIT_BITS
        low <<= shifts
        span <<= shifts
    digits[n_steps:] = (
        low >> 2 * _DIGIT_BITS,
        low >> _DIGIT_BITS & _TOTAL_FREQUENCY - 1,
        low & _TOTAL_FREQUENCY - 1,
    )

    flat_digits = np.compress(
        _blocked_transpose(emit_mask).ravel(), _blocked_transpose(digits)
    )
    while len(carry_indices := np.flatnonzero(flat_digits >= _TOTAL_FREQUENCY)):
        flat_digits[carry_indices] -= _TOTAL_FREQUENCY
        flat_digits[carry_indices - 1] += 1
    return np.split(flat_digits.astype("<u2"), np.cumsum(emit_mask.sum(axis=0))[:-1])


def _decode_symbols(streams: Sequence[np.ndarray], n_steps: int) -> np.ndarray:
    """Decode symbols into a (step, lane) array. Values past the end of a lane should be ignored."""
    digits = np.concatenate([*streams, np.zeros(3, np.uint16)])
    cursor = lengths_to_offsets(np.array(list(map(len, streams))))[:-1]
    code = digits[cursor[:, None] + np.arange(3)] @ np.array(
        [_MIN_RANGE, _TOTAL_FREQUENCY, 1]
    )
    cursor += 3
    symbols = np.empty((n_steps, len(streams)), np.uint16)
    model = _Model(symbols)
    span = np.full(len(streams), _FULL_RANGE)
    for _ in range(n_steps):
        span >>= _DIGIT_BITS
        model.predict()
        # Both operands have at most 48 bits, so the floating-point quotient floors exactly.
        current = model.symbol_at(
            (code / span).clip(0, _TOTAL_FREQUENCY - 1).astype(np.int32)
        )
        cum_freq, freq = model.interval(current)
        model.update(current)

        code -= span * cum_freq
        span *= freq
        needs_renorm = span < _MIN_RANGE
        shifts = needs_renorm * _DIGIT_BITS
        code <<= shifts
        code += digits.take(cursor, mode="clip") * needs_renorm
        span <<= shifts
        cursor += needs_renorm
    return symbols
