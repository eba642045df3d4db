"""Split texts into pieces so that equal windows are always assigned to the same suffix array.

A window is a substring of the minimum match length. Its *core* is its minimizer: the substring of
a fixed, shorter length with the smallest hash, so equal windows have equal cores. A *piece* is a
run of adjacent windows sharing one core, stored as the core's digest and the bytes to its ``left``
and ``right``. ``width`` is the number of possible core positions within a window.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_128_digest

from shelfloom.llm.arrays import (
    SpanHashes,
    Texts,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from shelfloom.llm.repeats.suffix_array import repeated_windows

_POSITION_BITS = np.uint64(0xFFFFFFFF)
_SEPARATOR = 256
_PIECES_PER_ARRAY = 64


class Piece(NamedTuple):
    """A piece with its occurrence count and the location of one occurrence's first window."""

    width: int
    core: bytes
    left: bytes
    right: bytes
    copies: int
    key_id: int
    key_hash: int
    start: int


@dataclass(frozen=True)
class Runs:
    """Runs of windows that share a core. Positions are relative to the start of the batch."""

    text: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    core_start: np.ndarray
    core_hash: np.ndarray

    @classmethod
    def of(cls, texts: Texts, length: int, width: int) -> "Runs":
        """Group all windows of ``length`` bytes into runs. ``width`` must be a power of two."""
        n_windows = np.maximum(texts.lengths - length + 1, 0)
        core_length = length - width + 1
        if not n_windows.any():
            return cls(*[np.empty(0, np.int64)] * 5)
        hashes = SpanHashes(texts.data).of(
            slice(-core_length), slice(core_length, None)
        )
        minimizers = hashes & ~_POSITION_BITS | np.arange(len(hashes), dtype=np.uint64)
        for level in range(width.bit_length() - 1):
            minimizers = np.minimum(
                minimizers[: -(1 << level)], minimizers[1 << level :]
            )

        last_stops = texts.offsets[:-1] + n_windows
        bounds = np.union1d(
            np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1, texts.offsets
        )
        text_ids = np.searchsorted(texts.offsets, bounds[:-1], "right") - 1
        start, stop = bounds[:-1], np.minimum(bounds[1:], last_stops[text_ids])
        text_ids, start, stop = (
            column[start < stop] for column in (text_ids, start, stop)
        )
        core_start = (minimizers[start] & _POSITION_BITS).astype(np.int64)
        return cls(text_ids, start, stop, core_start, hashes[core_start].view(np.int64))

    def contents(
        self, texts: Texts, length: int, width: int
    ) -> Iterator[tuple[bytes, ...]]:
        """Yield the core digest, left bytes and right bytes of each run."""
        data = texts.data.tobytes()
        core_length = length - width + 1
        bounds = (
            self.start,
            self.core_start,
            self.core_start + core_length,
            self.stop + length - 1,
        )
        for left, core, right, end in zip(*[bound.tolist() for bound in bounds]):
            yield xxh3_128_digest(data[core:right]), data[left:core], data[right:end]


def find_unique_runs(pieces: Iterator[Piece]) -> Iterator[tuple[int, int, int, int]]:
    """Yield the row key, start and stop of each run of windows that occur only once.

    ``pieces`` must be distinct and grouped by width and core. Groups with more than one piece are
    suffix-sorted in small batches.
    """
    for width, width_group in groupby(pieces, attrgetter("width")):
        pending_groups, n_pending_pieces = [], 0
        for _, (first, *others) in groupby(width_group, attrgetter("core")):
            if others:
                pending_groups.append([first, *others])
                n_pending_pieces += 1 + len(others)
            elif first.copies == 1:
                stop = first.start + len(first.left) + len(first.right) + 2 - width
                yield first.key_id, first.key_hash, first.start, stop
            if n_pending_pieces >= _PIECES_PER_ARRAY:
                yield from _find_unique_runs_in_groups(pending_groups, width)
                pending_groups, n_pending_pieces = [], 0
        if pending_groups:
            yield from _find_unique_runs_in_groups(pending_groups, width)


def _find_unique_runs_in_groups(
    groups: list[list[Piece]], width: int
) -> Iterator[tuple[int, int, int, int]]:
    """Find unique runs with one suffix array. A core is one symbol, so a window spans ``width``."""
    pieces = [piece for group in groups for piece in group]
    n_left = np.array([len(piece.left) for piece in pieces])
    n_symbols = n_left + [len(piece.right) + 2 for piece in pieces]
    offsets = lengths_to_offsets(n_symbols)
    buffer = b"".join(piece.left + b"\0" + piece.right + b"\0" for piece in pieces)
    symbols = np.frombuffer(buffer, np.uint8).astype(np.uint16)
    symbols[offsets[1:] - 1] = _SEPARATOR
    symbols[offsets[:-1] + n_left] = (
        _SEPARATOR + 1 + lengths_to_segment_ids(np.array(list(map(len, groups))))
    )

    starts = concat_ranges(offsets[:-1], n_symbols - width)
    is_unique = np.zeros(len(symbols), bool)
    is_unique[starts] = ~repeated_windows(symbols, starts, width)
    runs = np.flatnonzero(np.diff(is_unique, prepend=False)).reshape(-1, 2)
    piece_ids = np.searchsorted(offsets, runs[:, 0], "right") - 1
    for idx, (start, stop) in zip(
        piece_ids.tolist(), (runs - offsets[piece_ids, None]).tolist()
    ):
        piece = pieces[idx]
        if piece.copies == 1:
            yield piece.key_id, piece.key_hash, piece.start + start, piece.start + stop
