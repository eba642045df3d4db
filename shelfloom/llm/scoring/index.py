"""Look up hashed keys in a sorted array in a few probes, regardless of the array's length."""

import numpy as np

# Keys further than this from the start of their bucket fall back to binary search.
_N_PROBES = 2


class Index:
    """Sorted 64-bit ``keys`` bucketed by their high bits. Fastest for a uniform distribution."""

    def __init__(self, keys: np.ndarray) -> None:
        n_bits = (2 * len(keys) + 1).bit_length()
        self._keys, self._shift = keys, 64 - n_bits
        # Each bucket stores the index of its first key, or of the next key if it is empty.
        # Buckets for negative keys come last.
        half = 1 << n_bits - 1
        gaps = np.diff(keys >> self._shift, prepend=-half - 1, append=half - 1)
        self._firsts = np.roll(
            np.repeat(np.arange(len(keys) + 1, dtype=np.int32), gaps), half
        )

    def find(self, query_keys: np.ndarray) -> np.ndarray:
        """Return the index of the first occurrence of each query key, or -1 if it is missing."""
        keys = self._keys
        if not len(keys):
            return np.full(len(query_keys), -1)
        buckets = (query_keys.view(np.uint64) >> self._shift).view(np.int64)
        indices = self._firsts.take(buckets, mode="wrap").astype(np.intp)
        misses = np.flatnonzero(keys.take(indices, mode="clip") != query_keys)
        probes = indices.take(misses)
        query_keys = query_keys.take(misses)
        for _ in range(_N_PROBES):
            probes += keys.take(probes, mode="clip") < query_keys
        unresolved = np.flatnonzero(keys.take(probes, mode="clip") < query_keys)
        probes[unresolved] = np.searchsorted(keys, query_keys.take(unresolved))
        indices[misses] = np.where(
            keys.take(probes, mode="clip") == query_keys, probes, -1
        )
        return indices
