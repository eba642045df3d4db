"""BPE merging: repeatedly merge the lowest-ranked adjacent token pair, leftmost first on ties."""

import heapq

import numpy as np
import pyarrow as pa

from shelfloom.llm.arrays import Texts, lengths_to_offsets
from shelfloom.llm.tokens.ids import ID_TYPE, ids_column

# Length buckets for vectorized merging, one matrix row per piece. Longer pieces merge individually.
_ROW_WIDTHS = (8, 12, 20, 64)
_NO_TOKEN = np.iinfo(ID_TYPE).max


class PairMerger:
    """Applies BPE merges to pieces using ``ranks``, a mapping from token bytes to token id."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._ranks = ranks
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], ID_TYPE
        )
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs, self._merged = np.array([*merges, (2**63 - 1, _NO_TOKEN)]).T.copy()

    def merge(self, pieces: list[bytes]) -> pa.Array:
        """Return each piece's packed ids. A piece already in the vocabulary is never split."""
        packed = np.empty(len(pieces), object)
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        column = pa.array(pieces, pa.binary())
        buckets = np.searchsorted(_ROW_WIDTHS, lengths)
        for bucket, width in enumerate(_ROW_WIDTHS):
            indices = np.flatnonzero(buckets == bucket)
            packed[indices] = self._merge_rows(Texts.of(column.take(indices)), width)
        for i, piece in enumerate(pieces):
            if piece in self._ranks:
                packed[i] = self._ranks[piece].to_bytes(ID_TYPE.itemsize, "little")
            elif len(piece) > _ROW_WIDTHS[-1]:
                packed[i] = np.array(self._merge_long(piece), ID_TYPE).tobytes()
        return pa.array(packed, pa.large_binary())

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[indices] == pairs, self._merged[indices], _NO_TOKEN)

    def _merge_rows(self, pieces: Texts, width: int) -> np.ndarray:
        """Apply one merge per row per pass. Each row is a linked list ending in a sentinel slot."""
        slots = np.tile(np.arange(width + 1, dtype=np.int8), (len(pieces), 1))
        ids = np.full(slots.shape, _NO_TOKEN, ID_TYPE)
        ids[slots < pieces.lengths[:, None]] = self._byte_ids[pieces.data]
        ranks = self._rank_of(ids, np.roll(ids, -1, axis=1))
        prev_slot, next_slot, rows = slots - 1, slots + 1, np.arange(len(pieces))
        while len(rows):
            left = ranks[rows].argmin(axis=1)
            merged = ranks[rows, left]
            rows, left, merged = (
                column[merged != _NO_TOKEN] for column in (rows, left, merged)
            )
            before = prev_slot[rows, left]
            right = next_slot[rows, left]
            after = next_slot[rows, right]
            ids[rows, left], next_slot[rows, left], prev_slot[rows, after] = (
                merged,
                after,
                left,
            )
            ids[rows, right] = ranks[rows, right] = _NO_TOKEN
            ranks[rows, before] = self._rank_of(ids[rows, before], merged)
            ranks[rows, left] = self._rank_of(merged, ids[rows, after])
        is_token = ids != _NO_TOKEN
        packed = ids_column(
            ids[is_token], lengths_to_offsets(is_token.sum(axis=1)), packed=True
        )
        return packed.to_numpy(zero_copy_only=False)

    def _merge_long(self, piece: bytes) -> list[int]:
        """Merge an arbitrarily long piece in O(n log n) using a heap of candidate pairs."""
        size, ranks, heap = len(piece), self._ranks, []
        stops = [*range(1, size + 1), None]
        prev_starts = list(range(-1, size))

        def push_candidate(start: int, stop: int | None) -> None:
            if start >= 0 and stop and piece[start:stop] in ranks:
                heapq.heappush(heap, (ranks[piece[start:stop]], start, stop))

        for start in range(size - 1):
            push_candidate(start, start + 2)
        while heap:
            _, start, stop = heapq.heappop(heap)
            middle = stops[start]
            if middle and stops[middle] == stop:
                stops[start], stops[middle], prev_starts[stop] = stop, None, start
                push_candidate(prev_starts[start], stop)
                push_candidate(start, stops[stop])
        return [ranks[piece[start:stop]] for start, stop in enumerate(stops) if stop]
