"""Train the context mixer by counting symbols per context across all training texts."""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, lit, xxhash64

from shelfloom.llm.arrays import Texts, find_run_starts, to_list_array
from shelfloom.llm.corpus import Columns, arrow_schema, iter_text_batches
from shelfloom.llm.scoring.contexts import (
    N_TABLES,
    N_TRANSITIONS,
    ORDERS,
    SYMBOL_BITS,
    DecisionTrees,
    Sequences,
    order_events,
    hash_to_slots,
    events_to_transitions,
)
from shelfloom.llm.scoring.mixer import PRIOR_WEIGHTS, ContextMixer
from shelfloom.llm.scoring.pages import (
    Pages,
    EventCounts,
    context_counts,
    packed,
    iter_rows,
    unpack_counts,
)
from shelfloom.llm.scoring.tables import Tables, slots_needed
from shelfloom.llm.scoring.weights import fit_weights
from shelfloom.sources.scratch import cached, materialize_as_table

_COUNTING_BATCH_BYTES = 1 << 20
_EVENTS_AT_ONCE = 1 << 20
_GRAM_SLOT_BITS = 19
_NO_GRAM = -1
# A page's event counts and frequency spectrum: the number of contexts and slots per context count.
_CONTEXT_SCHEMA = "page int, data binary, spectrum array<struct<count: long, n_contexts: long, n_slots: long>>"
# Memory overhead of a broadcast context's key and offset, measured in table entries.
_KEY_SLOTS = 8
_TABLE_CHUNK_SCHEMA = "page int, contexts binary, offsets binary, entries binary"
_TABLE_TASKS = 12
_WEIGHT_FOLDS = 32
_FITTING_TASK_BYTES = 1 << 22

# Counts are shuffled as compressed pages (key ranges), whose number grows with the corpus.
# They are pre-aggregated within each group of tasks (``team``), so that on a very large corpus no
# reducer has to fetch a page from every map task.
_PAGE_SCHEMA = "page int, team int, data binary"
_BYTES_PER_PAGE = 1 << 20
_MIN_PAGE_BITS = 10
_BYTES_PER_TEAM = 1 << 37


def train_mixer(texts: DataFrame, max_slot_bits: int) -> ContextMixer:
    """Train a mixer on the binary ``text`` column, keeping separate counts for every context.

    The most frequent contexts are held in memory, within an average of ``2 ** max_slot_bits`` slots
    per table. The rest stay in a Spark table, so the limit does not affect scores.

    The initial weights are fitted on a held-out fold, whose counts are subtracted for that fit to
    avoid leakage. Otherwise a context seen only once would appear to predict perfectly.
    """
    transition_counts = _count_transitions(texts)
    n_symbols = int(transition_counts.sum())
    trees = DecisionTrees.of(transition_counts)
    contexts = materialize_as_table(_count_contexts(texts, trees, n_symbols))

    n_fold_symbols = n_symbols // _WEIGHT_FOLDS
    held_out = texts.select("text").filter(xxhash64("text") % _WEIGHT_FOLDS == 0)
    n_partitions = 1 + n_fold_symbols // _FITTING_TASK_BYTES
    with cached(held_out.repartition(n_partitions)) as fold:
        out_of_fold = _subtract_held_out_counts(
            trees, contexts, _count_contexts(fold, trees, n_symbols)
        )
        with cached(out_of_fold):
            examples = fold.distinct().repartition(n_partitions)
            weights = fit_weights(
                examples, _build_mixer(trees, out_of_fold, PRIOR_WEIGHTS, max_slot_bits)
            )
    return _build_mixer(trees, contexts, weights, max_slot_bits)


def _count_contexts(
    texts: DataFrame, trees: DecisionTrees, n_symbols: int
) -> DataFrame:
    """Count all contexts in ``texts``, with pages sized for a corpus of about ``n_symbols``."""
    page_bits = max((n_symbols // _BYTES_PER_PAGE).bit_length(), _MIN_PAGE_BITS)
    n_task_groups = max(1, math.ceil(n_symbols / _BYTES_PER_TEAM))
    pages = _count_events_by_page(texts, page_bits, n_task_groups)
    if n_task_groups > 1:
        pages = _reduce_pages(
            pages, lambda page, totals: ([page], [0], [packed(*totals)]), _PAGE_SCHEMA
        )
    contexts = _reduce_pages(
        pages,
        lambda page, totals: _build_page_row(trees, page, *totals),
        _CONTEXT_SCHEMA,
    )
    return contexts.withColumn("page_bits", lit(page_bits))


def _subtract_held_out_counts(
    trees: DecisionTrees, contexts: DataFrame, part: DataFrame
) -> DataFrame:
    """Return out-of-fold counts for the contexts that occur in the held-out counts ``part``."""
    schema = f"{_CONTEXT_SCHEMA}, page_bits int"
    batch_schema = arrow_schema(schema)

    def subtract_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for page, page_bits, data, fold_data in iter_rows(batches):
            (events, counts), (fold_events, fold_counts) = unpack_counts(
                data
            ), unpack_counts(fold_data)
            counts[np.searchsorted(events, fold_events)] -= fold_counts
            keys = events >> SYMBOL_BITS
            fold_keys = fold_events >> SYMBOL_BITS
            is_in_fold = (
                fold_keys.take(np.searchsorted(fold_keys, keys), mode="clip") == keys
            )
            if (keep_mask := is_in_fold & (counts > 0)).any():
                row = _build_page_row(trees, page, events[keep_mask], counts[keep_mask])
                yield pa.record_batch([*row, [page_bits]], schema=batch_schema)

    # Force a sort-merge join: the planner cannot estimate page sizes and must not broadcast them.
    fold_pages = part.select("page", col("data").alias("own")).hint("merge")
    joined = contexts.select("page", "page_bits", "data").join(fold_pages, "page")
    return joined.mapInArrow(subtract_counts, schema)


def _build_mixer(
    trees: DecisionTrees, contexts: DataFrame, weights: np.ndarray, max_slot_bits: int
) -> ContextMixer:
    # Safe to collect: there are at most about sqrt(2 * number of events) distinct counts.
    spectrum = (
        contexts.select(inline("spectrum"))
        .groupBy("count")
        .sum("n_contexts", "n_slots")
    )
    spectrum_desc = sorted(spectrum.collect(), reverse=True)
    frequencies, n_contexts, n_slots = (
        np.array(spectrum_desc, np.int64).reshape(-1, 3).T
    )
    in_budget = (
        np.cumsum(n_slots + _KEY_SLOTS * n_contexts) <= N_TABLES << max_slot_bits
    )
    max_rare_count = int(frequencies[~in_budget].max(initial=0))
    with cached(_build_table_chunks(trees, contexts, max_rare_count)) as table_chunks:
        tables = _collect_tables(
            table_chunks, n_contexts[in_budget].sum(), n_slots[in_budget].sum()
        )
    if not max_rare_count:
        return ContextMixer(trees, tables, weights)
    (page_bits,) = contexts.select("page_bits").first()
    pages = Pages(contexts.select("page", "data"), page_bits, max_rare_count)
    return ContextMixer(trees, tables, weights, pages)


def _build_table_chunks(
    trees: DecisionTrees, contexts: DataFrame, max_rare_count: int
) -> DataFrame:
    """Build per-page tables for the contexts that occurred more than ``max_rare_count`` times."""
    schema = arrow_schema(_TABLE_CHUNK_SCHEMA)

    def build_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for page, data in iter_rows(batches):
            events, counts = unpack_counts(data)
            if (is_frequent := context_counts(events, counts) > max_rare_count).any():
                tables = Tables.of(trees, events[is_frequent], counts[is_frequent])
                columns = [[zstandard.compress(array.tobytes(), 1)] for array in tables]
                yield pa.record_batch([[page], *columns], schema=schema)

    return contexts.select("page", "data").mapInArrow(build_chunks, _TABLE_CHUNK_SCHEMA)


def _collect_tables(table_chunks: DataFrame, n_contexts: int, n_slots: int) -> Tables:
    """Stream table chunks to the driver and concatenate them.

    Chunks are built on the executors because building takes many times their final size in memory.
    """
    sorted_chunks = table_chunks.repartitionByRange(
        _TABLE_TASKS, "page"
    ).sortWithinPartitions("page")
    keys = np.empty(n_contexts, np.int64)
    offsets = np.zeros(n_contexts + 1, np.int64)
    entries, stop = np.empty(n_slots, np.int16), 0
    for row in sorted_chunks.toLocalIterator(prefetchPartitions=True):
        buffers = map(zstandard.decompress, row[1:])
        chunk = Tables(
            *map(np.frombuffer, buffers, (keys.dtype, offsets.dtype, entries.dtype))
        )
        start, stop = stop, stop + len(chunk.contexts)
        keys[start:stop] = chunk.contexts
        offsets[start : stop + 1] = offsets[start] + chunk.offsets
        entries[offsets[start] : offsets[stop]] = chunk.entries
    return Tables(keys, offsets, entries)


def _count_transitions(texts: DataFrame) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(N_TRANSITIONS, np.int64)
        for text_batch in _iter_counting_batches(batches):
            counts += np.bincount(
                Sequences(text_batch).transitions, minlength=N_TRANSITIONS
            )
        yield pa.record_batch(
            {"transition": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "transition long, count long"
    )
    transitions, totals = partial_counts.groupBy("transition").sum("count").toArrow()
    return np.bincount(transitions.to_numpy(), totals.to_numpy(), N_TRANSITIONS)


def _iter_counting_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Texts]:
    return (
        texts
        for batch in batches
        for texts in iter_text_batches(batch["text"], _COUNTING_BATCH_BYTES)
    )


def _count_events_by_page(
    texts: DataFrame, page_bits: int, n_task_groups: int
) -> DataFrame:
    schema = arrow_schema(_PAGE_SCHEMA)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The count arrays are large, so first release memory left by earlier tasks in this worker.
        pa.default_memory_pool().release_unused()
        task_group = TaskContext.get().partitionId() % n_task_groups
        for events, counts in _sums(
            _tallies(_iter_counting_batches(batches)), _EVENTS_AT_ONCE
        ):
            pages = events >> 64 - page_bits
            starts = find_run_starts(pages)
            data = list(
                map(packed, np.split(events, starts[1:]), np.split(counts, starts[1:]))
            )
            yield pa.record_batch(
                [pages[starts], [task_group] * len(data), data], schema=schema
            )

    return texts.select("text").mapInArrow(count_partition, _PAGE_SCHEMA)


class _GramCounter:
    """Hash-based n-gram counter that avoids sorting. The first n-gram in a slot keeps it."""

    def __init__(self) -> None:
        # N-grams and counts are interleaved. The last slot is a dummy that absorbs collisions.
        self._slots = np.zeros(2 * (1 + (1 << _GRAM_SLOT_BITS)), np.int64)
        self._slots[::2] = _NO_GRAM

    def add(self, ngrams: np.ndarray) -> np.ndarray:
        """Count ``ngrams`` and return those left uncounted because of a hash collision."""
        indices = 2 * hash_to_slots(ngrams, _GRAM_SLOT_BITS)
        misses = np.flatnonzero(self._slots.take(indices, mode="wrap") != ngrams)
        to_insert = misses[self._slots[indices[misses]] == _NO_GRAM]
        self._slots[indices[to_insert]] = ngrams[to_insert]
        misses = misses[self._slots[indices[misses]] != ngrams[misses]]
        indices[misses] = len(self._slots) - 2
        np.add.at(self._slots[1:], indices, 1)
        return ngrams[misses]

    def counted(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the stored n-grams and their counts."""
        occupied = 2 * np.flatnonzero(self._slots[::2] != _NO_GRAM)
        return self._slots[occupied], self._slots[occupied + 1]


def _tallies(text_batches: Iterable[Texts]) -> Iterator[EventCounts]:
    """Yield partial counts that together cover every event in ``text_batches``."""
    counter = _GramCounter()
    for sequences in map(Sequences, text_batches):
        yield np.unique(sequences.word_keys() | sequences.symbols, return_counts=True)
        collisions = [
            counter.add(sequences.grams(chunk)) for chunk in sequences.parts()
        ]
        yield from _iter_order_counts(
            *np.unique(np.concatenate(collisions), return_counts=True)
        )
    yield from _iter_order_counts(*counter.counted())


def _iter_order_counts(ngrams: np.ndarray, counts: np.ndarray) -> Iterator[EventCounts]:
    if len(ngrams):
        for table in range(len(ORDERS)):
            yield _merged([(order_events(table, ngrams), counts)], "quicksort")


def _reduce_pages(
    pages: DataFrame, finalize_fn: Callable[[int, EventCounts], Columns], schema: str
) -> DataFrame:
    """Sum counts by page and task group, then build each output row with ``finalize_fn``.

    A task holds only one page's running total at a time.
    """
    batch_schema = arrow_schema(schema)

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (page, _), rows in groupby(iter_rows(batches), itemgetter(0, 1)):
            (totals,) = _sums(unpack_counts(data) for _, _, data in rows)
            yield pa.record_batch(list(finalize_fn(page, totals)), schema=batch_schema)

    partitioned = pages.repartition("page", "team").sortWithinPartitions("page", "team")
    return partitioned.mapInArrow(reduce_partition, schema)


def _build_page_row(
    trees: DecisionTrees, page: int, events: np.ndarray, counts: np.ndarray
) -> Columns:
    starts = find_run_starts(events >> SYMBOL_BITS)
    frequencies, bins = np.unique(np.add.reduceat(counts, starts), return_inverse=True)
    n_slots = np.bincount(
        bins, slots_needed(trees, events_to_transitions(events), starts)
    )
    fields = [frequencies, np.bincount(bins), n_slots.astype(np.int64)]
    spectrum = pa.StructArray.from_arrays(fields, ["count", "n_contexts", "n_slots"])
    return (
        [page],
        [packed(events, counts)],
        to_list_array([0, len(frequencies)], spectrum),
    )


def _sums(
    partial_counts: Iterable[EventCounts], max_events: float = math.inf
) -> Iterator[EventCounts]:
    """Merge partial counts incrementally, flushing the total whenever it exceeds ``max_events``."""
    buffered, n_added = [], 0
    for event_counts in partial_counts:
        buffered.append(event_counts)
        if (n_added := n_added + len(event_counts[0])) > _EVENTS_AT_ONCE:
            buffered, n_added = [_merged(buffered)], 0
            if len(buffered[0][0]) > max_events:
                yield buffered.pop()
    if buffered:
        yield _merged(buffered)


def _merged(partial_counts: list[EventCounts], kind: str = "stable") -> EventCounts:
    """Sum partial counts by event. The stable sort ``kind`` is fastest on presorted inputs."""
    events, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(events, kind=kind)
    events = events[order]
    starts = find_run_starts(events)
    return events[starts], np.add.reduceat(counts[order], starts)
