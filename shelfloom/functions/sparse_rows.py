"""NumPy views of the ``buckets`` and ``weights`` lists of an Arrow batch, for use inside tasks."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Dense operations process this many rows at a time to bound task memory.
_CHUNK_ROWS = 1024
_CHUNK_VALUES = 2**23


@dataclass(frozen=True, eq=False)
class SparseRows:
    """A sparse matrix in CSR format: row ``i`` holds the entries ``offsets[i]:offsets[i + 1]``."""

    offsets: np.ndarray
    buckets: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch | pa.Table) -> "SparseRows":
        """Create a view of the ``buckets`` and ``weights`` columns."""
        return cls.of_lists(batch["buckets"], batch["weights"])

    @classmethod
    def of_lists(cls, buckets: pa.Array, weights: pa.Array) -> "SparseRows":
        """Create a view of two list arrays of the same shape."""
        if isinstance(buckets, pa.ChunkedArray):
            buckets = buckets.combine_chunks()
            weights = weights.combine_chunks()
        offsets = buckets.offsets.to_numpy()
        return cls(
            offsets - offsets[0],
            buckets.flatten().to_numpy(),
            weights.flatten().to_numpy(),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def row_of_entry(self) -> np.ndarray:
        """The row index of each entry."""
        return np.repeat(np.arange(len(self)), np.diff(self.offsets))

    @property
    def lengths(self) -> np.ndarray:
        """The L2 norm of each row."""
        return np.sqrt(self.row_sums(self.weights**2))

    def rows(self, start: int, stop: int) -> "SparseRows":
        """Return the rows from ``start`` to ``stop`` (exclusive)."""
        offsets = self.offsets[start : stop + 1]
        entries = slice(offsets[0], offsets[-1])
        return SparseRows(
            offsets - offsets[0], self.buckets[entries], self.weights[entries]
        )

    def chunks(self, n_columns: int = 1) -> Iterator[tuple[slice, "SparseRows"]]:
        """Yield ``(row slice, chunk)`` pairs sized for dense operations on ``n_columns``."""
        step = max(1, min(_CHUNK_ROWS, _CHUNK_VALUES // n_columns))
        for start in range(0, len(self), step):
            yield slice(start, start + step), self.rows(start, start + step)

    def lists(self) -> list[pa.ListArray]:
        """Return the ``buckets`` and ``weights`` columns as Arrow list arrays."""
        offsets = self.offsets.astype(np.int32)
        buckets = self.buckets.astype(np.int32)
        return [
            pa.ListArray.from_arrays(offsets, values)
            for values in (buckets, self.weights)
        ]

    def dense(self, width: int, dtype: type = np.float64) -> np.ndarray:
        """Convert the rows to a dense matrix."""
        matrix = np.zeros((len(self), width), dtype)
        matrix[self.row_of_entry, self.buckets] = self.weights
        return matrix

    def row_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` (one scalar or vector per entry) by row; empty rows sum to 0."""
        sums = np.zeros((len(self), *values.shape[1:]))
        is_nonempty = np.diff(self.offsets) > 0
        sums[is_nonempty] = np.add.reduceat(values, self.offsets[:-1][is_nonempty])
        return sums

    def normalized(self) -> "SparseRows":
        """Return the L2-normalized rows. All-zero rows are unchanged."""
        norms = self.lengths
        norms[norms == 0] = 1
        return SparseRows(
            self.offsets, self.buckets, self.weights / norms[self.row_of_entry]
        )

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix. Identical rows give exactly equal results."""
        product = np.zeros((len(self), matrix.shape[1]))
        for row_slice, chunk in self.chunks():
            product[row_slice] = chunk.row_sums(
                matrix[chunk.buckets] * chunk.weights[:, None]
            )
        return product


def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks small enough for dense operations."""
    for batch in batches:
        for start in range(0, len(batch), _CHUNK_ROWS):
            yield batch.slice(start, _CHUNK_ROWS)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to an Arrow list array."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def top_n_indices(scores: np.ndarray, n: int) -> np.ndarray:
    """Return the column indices of the top ``n`` scores in each row, highest score first."""
    if n == 1:
        return scores.argmax(axis=1, keepdims=True)
    n = min(n, scores.shape[1])
    columns = np.argpartition(scores, -n, axis=1)[:, -n:]
    order = np.argsort(
        -np.take_along_axis(scores, columns, axis=1), axis=1, kind="stable"
    )
    return np.take_along_axis(columns, order, axis=1)
