"""Batches of texts and ragged lists as flat NumPy arrays, for the steps that run inside tasks."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Item = TypeVar("Item")

_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs starts, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(lengths)), lengths)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return np.flatnonzero(is_first)


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different ones of ``values``, and the place among them of each value."""
    coded = pa.array(values).dictionary_encode()
    return coded.dictionary.to_numpy(), coded.indices.to_numpy().astype(np.intp)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integer ranges of the given starts and lengths, one after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def chunks(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to at most ``limit``, or that hold a single item."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def batch_by_size(
    items: Iterable[Item], size: Callable[[Item], int], limit: int
) -> Iterator[list[Item]]:
    """Consecutive items in lists, each of which ends once its sizes add up to ``limit``."""
    held, total = [], 0
    for item in items:
        held.append(item)
        if (total := total + size(item)) >= limit:
            yield held
            held, total = [], 0
    if held:
        yield held


def to_binary_array(values: np.ndarray, firsts: np.ndarray) -> pa.BinaryArray:
    """The bytes of the runs of ``values`` that start at ``firsts``, as an Arrow column."""
    runs = Texts(
        values.view(np.uint8), values.itemsize * np.append(firsts, len(values))
    )
    return runs.to_arrow().cast(pa.binary())


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Flat ``values`` as an Arrow list column."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(lists: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """The offsets and flat values of an Arrow list column. A null list is empty."""
    return (
        lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy()),
        lists.flatten(),
    )


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """A view of the eight bytes from each position of ``data``, as little-endian integers."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=1)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Spread the differences between 64-bit values over all their bits."""
    mixed = (hashes ^ (hashes >> np.uint64(32))) * _MIX_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(32))


@dataclass(frozen=True)
class Texts:
    """Byte strings laid end to end: number ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> "Texts":
        """From an Arrow string or binary column. A null is empty."""
        binary = strings.cast(pa.large_binary()).fill_null(b"")
        if not len(binary):
            return cls(np.empty(0, np.uint8), np.zeros(1, np.int64))
        _, offset_buffer, data_buffer = binary.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset
        )
        data = np.frombuffer(data_buffer or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The number of bytes in each text."""
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.LargeBinaryArray:
        """The same memory as an Arrow column."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def lower(self) -> "Texts":
        """Well-formed UTF-8 texts in lower case."""
        return Texts.of(pc.utf8_lower(self.to_arrow().view(pa.large_string())))


class SpanHashes:
    """Polynomial hashes of any spans of a byte array, each in constant time."""

    def __init__(self, data: np.ndarray) -> None:
        terms = np.cumprod(np.full(len(data), _HASH_BASE, np.uint64))
        terms *= data + np.uint16(1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(terms, out=self._sums[1:])
        self._unshift = np.cumprod(
            np.full(len(data) + 1, pow(_HASH_BASE, -1, 2**64), np.uint64)
        )

    def of(self, starts: np.ndarray | slice, stops: np.ndarray | slice) -> np.ndarray:
        """The 64-bit hash of each span; equal bytes hash alike wherever they stand."""
        return mix_hashes(
            (self._sums[stops] - self._sums[starts]) * self._unshift[starts]
        )


@dataclass(frozen=True)
class Words:
    """The words of texts in lower case, without the spaces and punctuation around them.

    Text ``i`` owns the words from ``offsets[i]`` to ``offsets[i + 1]``, as spans of ``data``.
    """

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> "Words":
        """Split at ASCII, Latin-1 and typographic spaces and punctuation."""
        lowered = texts.lower()
        data = np.insert(lowered.data, lowered.offsets, ord(" "))
        inside = _IS_WORD_BYTE.take(data)
        # In UTF-8, U+0080 to U+00BF start with C2, and U+2000 to U+203F with E2 80.
        inside[np.flatnonzero(data == 0xC2)[:, None] + np.arange(2)] = False
        symbols = np.flatnonzero(data == 0xE2)
        inside[symbols[data[symbols + 1] == 0x80][:, None] + np.arange(3)] = False
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        starts = edges[::2].copy()
        stops = edges[1::2].copy()
        text_starts = lowered.offsets + np.arange(len(texts) + 1)
        return cls(data, starts, stops, np.searchsorted(starts, text_starts))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def of_text(self, number: int) -> list[bytes]:
        """The words of one text."""
        own = slice(*self.offsets[number : number + 2])
        view = memoryview(self.data)
        spans = zip(self.starts[own].tolist(), self.stops[own].tolist())
        return [bytes(view[start:stop]) for start, stop in spans]

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The hashes of all runs of ``size`` words, and how many of them each text has."""
        words = SpanHashes(self.data).of(self.starts, self.stops)
        n_runs = max(len(words) - size + 1, 0)
        runs = np.zeros(n_runs, np.uint64)
        for shift in range(size):
            runs *= np.uint64(_HASH_BASE)
            runs += words[shift : shift + n_runs]
        counts = np.maximum(self.counts - size + 1, 0)
        return mix_hashes(runs[concat_ranges(self.offsets[:-1], counts)]), counts
