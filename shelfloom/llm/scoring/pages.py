"""Event counts split into pages: key ranges that Spark stores and shuffles as one row each."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from shelfloom.llm.arrays import find_run_starts, to_binary_array
from shelfloom.llm.scoring.contexts import SYMBOL_BITS, SYMBOL_MASK

# Parallel arrays of sorted distinct events and their counts.
EventCounts = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Pages:
    """A ``table`` of serialized event counts (``data``), with one row per ``page``.

    A key's top ``n_bits`` give its page. Contexts that occurred at most ``rare_count`` times are
    stored only here.
    """

    table: DataFrame
    n_bits: int
    rare_count: int

    def rare_contexts(self) -> DataFrame:
        """Return each rare ``context`` with its ``followers`` as 8-byte (count, symbol) values."""
        rare_count = self.rare_count

        def extract_rare_contexts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for (data,) in iter_rows(batches):
                events, counts = unpack_counts(data)
                if (is_rare := context_counts(events, counts) <= rare_count).any():
                    keys = events[is_rare] & ~SYMBOL_MASK
                    symbol_counts = (counts << SYMBOL_BITS | events & SYMBOL_MASK)[
                        is_rare
                    ]
                    starts = find_run_starts(keys)
                    followers = to_binary_array(symbol_counts.astype("<i8"), starts)
                    yield pa.record_batch(
                        {"context": keys[starts], "followers": followers}
                    )

        return self.table.select("data").mapInArrow(
            extract_rare_contexts, "context long, followers binary"
        )


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Iterate over the rows of ``batches`` as tuples."""
    return (row for batch in batches for row in zip(*batch.to_pydict().values()))


def context_counts(events: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the total count of each event's context. ``events`` must be sorted."""
    starts = find_run_starts(events >> SYMBOL_BITS)
    return np.repeat(
        np.add.reduceat(counts, starts), np.diff(starts, append=len(events))
    )


def packed(events: np.ndarray, counts: np.ndarray) -> bytes:
    """Compress event counts, split into byte planes because a count's high bytes are mostly 0."""
    planes = np.stack([events, counts], axis=1).astype("<i8").view(np.uint8).T
    return zstandard.compress(planes.copy().tobytes(), 1)


def unpack_counts(data: bytes) -> EventCounts:
    """Deserialize event counts written by ``packed``."""
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(16, -1)
    return tuple(planes.T.copy().view("<i8").T)
