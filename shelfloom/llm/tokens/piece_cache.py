"""Vectorized token cache that avoids re-tokenizing repeated pieces of text."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from shelfloom.llm.arrays import (
    Texts,
    sliding_uint64_view,
    lengths_to_offsets,
    concat_ranges,
)
from shelfloom.llm.tokens.ids import ID_TYPE

# Each slot holds four uint64 values. The first three are the key: the piece's bytes and length.
# The fourth packs the offset and count of its token ids in the store.
_KEY_BYTES = 24
_KEY_MASKS = (
    (255 * np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8)).view("<u8").T.copy()
)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_STORED_IDS_PER_SLOT = 6


class PieceCache:
    """Fixed-size, direct-mapped cache for ``tokenize``, which packs each piece's ids as bytes.

    A slot collision evicts the existing entry. Pieces that are too long for a key are tokenized
    once per batch. The whole cache is cleared when the token id store is nearly full.
    """

    def __init__(
        self, tokenize: Callable[[list[bytes]], pa.Array], slot_bits: int = 21
    ) -> None:
        self._tokenize = tokenize
        self._slots = np.zeros((1 << slot_bits, 4), np.uint64)
        self._shift = 64 - slot_bits
        self._store = np.empty(_STORED_IDS_PER_SLOT << slot_bits, ID_TYPE)
        self._n_stored = 0

    def encode(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty spans of ``data``, returning flat token ids and per-span offsets."""
        if self._n_stored > 0.9 * len(self._store):
            self._slots[:], self._n_stored = 0, 0
        keys = _keys(data, starts, np.minimum(lengths, _KEY_BYTES))
        hashes = (
            (keys[2] * _MULTIPLIER + keys[1]) * _MULTIPLIER + keys[0]
        ) * _MULTIPLIER
        slots = (hashes >> self._shift).view(np.int64)
        cached = self._slots.take(slots, axis=0).T
        misses = np.flatnonzero(np.any(list(map(np.not_equal, cached, keys)), axis=0))

        entries = cached[-1].astype(np.int64)
        entries[misses] = self._learn(data, starts[misses], lengths[misses])
        inserts = misses[lengths[misses] < _KEY_BYTES]
        self._slots[slots[inserts]] = np.column_stack(
            [*keys[:, inserts], entries[inserts].view(np.uint64)]
        )
        counts = entries & 0xFFFFFFFF
        return self._store.take(
            concat_ranges(entries >> 32, counts)
        ), lengths_to_offsets(counts)

    def _learn(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Tokenize distinct pieces, store their ids and return a packed entry per input piece."""
        pieces = Texts(
            data.take(concat_ranges(starts, lengths)), lengths_to_offsets(lengths)
        )
        encoded = pieces.to_arrow().dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        packed = Texts.of(self._tokenize(distinct))
        offsets = self._n_stored + packed.offsets // ID_TYPE.itemsize
        if offsets[-1] > len(self._store):
            self._store = np.resize(self._store, offsets[-1])
        self._store[offsets[0] : offsets[-1]] = packed.data.view(ID_TYPE)
        self._n_stored = offsets[-1]
        return (offsets[:-1] << 32 | np.diff(offsets)).take(encoded.indices.to_numpy())


def _keys(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    windows = sliding_uint64_view(np.append(data, np.zeros(_KEY_BYTES, np.uint8)))
    keys = np.zeros((len(_KEY_MASKS), len(starts)), np.uint64)
    for part, masks in enumerate(_KEY_MASKS):
        indices = np.flatnonzero(lengths > 8 * part) if part else slice(None)
        keys[part, indices] = windows[starts[indices] + 8 * part] & masks.take(
            lengths[indices]
        )
    keys[-1] = keys[-1] << 8 | lengths.view(np.uint64)
    return keys
