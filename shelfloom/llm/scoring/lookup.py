"""Context lookup for scoring: frequent contexts are broadcast and rare contexts are shuffled.

Texts are hashed into buckets (bundles) of bounded size. Each bucket requests its rare contexts from
the pages, and the responses are cogrouped with its texts in the task that scores them. Requests and
responses are packed many to a row and streamed, so a task holds only one page or one bucket's
contexts in memory at a time.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, length, lit, pmod, xxhash64, zeroifnull

from shelfloom.llm.arrays import (
    Texts,
    chunks,
    distinct,
    find_run_starts,
    batch_by_size,
    concat_ranges,
    to_binary_array,
)
from shelfloom.llm.corpus import iter_row_batches
from shelfloom.llm.scoring.contexts import (
    SYMBOL_MASK,
    DecisionTrees,
    Sequences,
    order_events,
    hash_to_slots,
)
from shelfloom.llm.scoring.index import Index
from shelfloom.llm.scoring.mixer import ContextMixer
from shelfloom.llm.scoring.pages import Pages, unpack_counts
from shelfloom.llm.scoring.predictors import Predictors
from shelfloom.llm.scoring.tables import Tables

_MIXING_BATCH_BYTES = 1 << 19
_BUNDLE_BYTES = 1 << 21
_RECORDS_AT_ONCE = 1 << 18
_SYMBOLS_AT_ONCE = 1 << 16
_FOUND_CACHE_BITS = 18
_REQUEST_DTYPE = np.dtype([("context", "<i8"), ("bundle", "<i4")])
_RESPONSE_DTYPE = np.dtype([("event", "<i8"), ("count", "<i8")])
# ``key`` is the destination page or bucket, and ``data`` is the packed payload.
_MESSAGE_SCHEMA = "key int, data binary"

# Parallel arrays of destination keys and records.
KeyedRecords = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SharedTables:
    """Mixer state shared by all tasks. ``is_whole`` is true if the broadcast has every context."""

    trees: DecisionTrees
    frequent: Broadcast
    is_whole: bool

    def mixer(self, weights: np.ndarray) -> ContextMixer:
        """Build a mixer that uses ``weights`` as the initial weights for every text."""
        return ContextMixer(self.trees, Tables(*self.frequent.value), weights)

    def runs(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, Predictors]]:
        """Split a ``with_contexts`` partition into small batches, each with its predictors."""
        predictors = Predictors(self.trees, Tables(*self.frequent.value))
        if self.is_whole:
            yield from (
                (batch, predictors)
                for batch in iter_row_batches(batches, _MIXING_BATCH_BYTES)
            )
            return
        for payload, bucket_batches in _iter_cogroups(batches):
            responses = np.frombuffer(payload, _RESPONSE_DTYPE)
            events, first_indices = np.unique(responses["event"], return_index=True)
            predictors.join(
                Tables.of(self.trees, events, responses["count"][first_indices])
            )
            yield from (
                (batch, predictors)
                for batch in iter_row_batches(bucket_batches, _MIXING_BATCH_BYTES)
            )


def with_contexts(
    texts: DataFrame, mixer: ContextMixer
) -> tuple[DataFrame, SharedTables]:
    """Cogroup rows with the rare contexts of their ``text`` and broadcast the frequent contexts.

    Read the returned DataFrame with the ``runs`` method of the returned ``SharedTables``.
    ``texts`` is recomputed rather than persisted, so it must be deterministic.
    Exact duplicate rows hash to the same bucket, whose task streams them.
    """
    frequent = texts.sparkSession.sparkContext.broadcast(tuple(mixer.tables))
    shared = SharedTables(mixer.trees, frequent, is_whole=mixer.pages is None)
    if shared.is_whole:
        return texts, shared
    (n_symbols,) = texts.agg(zeroifnull(F.sum(length("text") + 1))).first()
    bucket = pmod(xxhash64(*texts.columns), lit(1 + n_symbols // _BUNDLE_BYTES))
    bucketed = texts.withColumn("key", bucket.cast("int"))
    responses = _build_responses(
        _build_requests(bucketed, frequent, mixer.pages.n_bits), mixer.pages
    )
    # Sort by length: mixing is vectorized across a batch and is fastest on similar-length texts.
    return _cogroup_by_key(responses, bucketed, length("text")), shared


class _RareContextFilter:
    """Finds contexts missing from the frequent tables, caching recent hits to skip lookups."""

    def __init__(self, frequent: Tables) -> None:
        self._index = Index(frequent.contexts)
        self._histories, self._words = np.full((2, 1 << _FOUND_CACHE_BITS), -1)

    def of(self, sequences: Sequences) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the positions and context keys of symbols with a rare context, in chunks."""
        word_keys = sequences.word_keys()
        for chunk in sequences.parts(_SYMBOLS_AT_ONCE):
            missing, keys = self._lacking(self._words, word_keys[chunk], np.asarray)
            yield chunk.start + missing, keys
            histories = sequences.histories(chunk)
            missing, keys = self._lacking(
                self._histories, histories, partial(order_events, 1)
            )
            yield chunk.start + missing, keys
            # A suffix of a frequent context is also frequent, so only check the long-order misses.
            keys = order_events(0, histories[missing])
            is_rare = self._index.find(keys) < 0
            yield chunk.start + missing[is_rare], keys[is_rare]

    def _lacking(
        self,
        cache: np.ndarray,
        contexts: np.ndarray,
        key_fn: Callable[[np.ndarray], np.ndarray],
    ) -> tuple[np.ndarray, np.ndarray]:
        slots = hash_to_slots(contexts, _FOUND_CACHE_BITS)
        cache_misses = np.flatnonzero(cache.take(slots, mode="wrap") != contexts)
        keys = key_fn(contexts.take(cache_misses))
        is_rare = self._index.find(keys) < 0
        frequent_indices = cache_misses[~is_rare]
        cache[slots.take(frequent_indices)] = contexts.take(frequent_indices)
        return cache_misses[is_rare], keys[is_rare]


def _build_requests(
    bucketed: DataFrame, frequent: Broadcast, page_bits: int
) -> DataFrame:
    """Build requests, keyed by page, for each bucket's contexts that are not in the broadcast."""

    def iter_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[KeyedRecords]:
        rare_filter = _RareContextFilter(Tables(*frequent.value))
        for batch in iter_row_batches(batches, _MIXING_BATCH_BYTES):
            sequences = Sequences(Texts.of(batch["text"]))
            positions, rare_keys = map(np.concatenate, zip(*rare_filter.of(sequences)))
            keys, codes = distinct(rare_keys)
            text_ids = np.searchsorted(sequences.offsets, positions, "right") - 1
            pairs = np.sort(
                batch["key"].to_numpy().astype(np.int64)[text_ids] << 32 | codes
            )
            buckets, key_ids = np.divmod(pairs[find_run_starts(pairs)], 1 << 32)
            yield keys[key_ids] >> 64 - page_bits, np.rec.fromarrays(
                [keys[key_ids], buckets], _REQUEST_DTYPE
            )

    texts = bucketed.select("key", "text")
    return texts.mapInArrow(
        lambda batches: _pack_messages(iter_requests(batches)), _MESSAGE_SCHEMA
    )


def _build_responses(requests: DataFrame, pages: Pages) -> DataFrame:
    """Build responses, keyed by bucket, with the event counts of every requested context."""

    def iter_responses(batches: Iterator[pa.RecordBatch]) -> Iterator[KeyedRecords]:
        for page_data, request_batches in _iter_cogroups(batches):
            if not page_data:
                continue
            events, counts = map(np.ascontiguousarray, unpack_counts(page_data))
            for batch in request_batches:
                requested = Texts.of(batch["data"]).data.view(_REQUEST_DTYPE)
                starts = np.searchsorted(events, requested["context"])
                sizes = (
                    np.searchsorted(events, requested["context"] | SYMBOL_MASK) - starts
                )
                for chunk in chunks(sizes, _RECORDS_AT_ONCE):
                    indices = concat_ranges(starts[chunk], sizes[chunk])
                    records = np.rec.fromarrays(
                        [events[indices], counts[indices]], _RESPONSE_DTYPE
                    )
                    yield np.repeat(requested["bundle"][chunk], sizes[chunk]), records

    cogrouped = _cogroup_by_key(
        pages.table.select(col("page").alias("key"), "data"), requests
    )
    return cogrouped.mapInArrow(
        lambda batches: _pack_messages(iter_responses(batches)), _MESSAGE_SCHEMA
    )


def _pack_messages(keyed_records: Iterable[KeyedRecords]) -> Iterator[pa.RecordBatch]:
    """Buffer a bounded number of records at a time and pack them into one row per key."""
    for buffered in batch_by_size(
        keyed_records, lambda pair: len(pair[0]), _RECORDS_AT_ONCE
    ):
        keys, records = map(np.concatenate, zip(*buffered))
        if len(keys):
            order = np.argsort(keys, kind="stable")
            keys = keys.take(order).astype(np.int32)
            key_starts = find_run_starts(keys)
            data = to_binary_array(records.take(order), key_starts)
            yield pa.record_batch({"key": keys[key_starts], "data": data})


def _cogroup_by_key(
    messages: DataFrame, df: DataFrame, *sort_cols: Column
) -> DataFrame:
    """Union and partition both inputs by ``key``, with each key's messages just before its rows.

    The ``data`` column of ``messages`` is renamed to ``held``, and the rows of ``df`` are ordered
    by ``sort_cols`` within each key. A join would duplicate the payload for every row.
    """
    combined = messages.withColumnRenamed("data", "held").unionByName(
        df, allowMissingColumns=True
    )
    return combined.repartition("key").sortWithinPartitions(
        "key", isnull("held"), *sort_cols
    )


def _iter_cogroups(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[bytes, Iterator[pa.RecordBatch]]]:
    """Yield the concatenated payload and row batches of each ``_cogroup_by_key`` key with rows."""

    def iter_slices() -> Iterator[tuple[int, bool, pa.RecordBatch]]:
        for batch in batches:
            keys = batch["key"].to_numpy().astype(np.int64)
            is_row = batch["held"].is_null().to_numpy(zero_copy_only=False)
            for start, stop in pairwise(
                [*find_run_starts(2 * keys + is_row), len(batch)]
            ):
                yield keys[start], is_row[start], batch[start:stop]

    for _, key_slices in groupby(iter_slices(), itemgetter(0)):
        payload = b""
        for has_rows, group in groupby(key_slices, itemgetter(1)):
            if has_rows:
                yield payload, map(itemgetter(2), group)
            else:
                payload = b"".join(
                    Texts.of(batch["held"]).data.tobytes() for _, _, batch in group
                )
