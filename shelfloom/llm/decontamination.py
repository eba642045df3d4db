"""Detect benchmark items in documents using size-partitioned MinHash containment search.

A short item and a long document have almost no Jaccard similarity even if one contains the other.
Items are therefore partitioned by shingle count, and for each partition a document is sketched in
windows sized to that partition's items. If the document contains a fraction ``t`` of an item's
``q`` shingles, each of the item's MinHash values matches that of some window of ``w`` shingles
with a probability of about ``t q / (q + w)`` or more, regardless of shingle position. This sets
the minimum number of collisions for a candidate in each partition. Candidates are verified by
comparing their exact word shingles against the whole document.

The benchmark is the query set. It is broadcast in blocks of bounded size and the corpus is scanned
once per block, so no document text is shuffled and frequent passages cannot cause task skew.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, inline

from shelfloom.llm.arrays import (
    Texts,
    Words,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from shelfloom.llm.corpus import doc_id, cache_per_worker, iter_text_batches, valid_text
from shelfloom.sources.scratch import materialize_as_table

_ITEM_OVERHEAD_BYTES = 100
_FILTER_SLOTS_PER_KEY = 32
_MAX_FILTER_BITS = 26


@dataclass(frozen=True)
class ContainmentRule:
    """Match criteria and sizing parameters for the containment search.

    ``threshold`` is the fraction of an item's distinct shingles that a document must contain. Case
    and punctuation are ignored. ``miss_rate`` is the acceptable false negative rate for a pair
    right at the threshold. ``block_bytes`` limits how much item text is indexed at a time.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_hashes: int = 64
    miss_rate: float = 1e-6
    block_bytes: int = 16 << 20

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.n_hashes) < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "sizes must be positive, and the threshold above 0 and at most 1"
            )

    def required_collisions(self, min_item_size: int, window_size: int) -> int:
        """Return a partition's highest collision threshold within ``miss_rate``, but at least 1."""
        p = self.threshold * min_item_size / (min_item_size + window_size)
        n = self.n_hashes
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return max(
            1, sum(probability <= self.miss_rate for probability in binomial_cdf)
        )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContainmentRule = ContainmentRule(),
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and exact ``containment`` for each item found in a document.

    ``benchmark`` has ``item_id`` and ``text`` and is deduplicated on both. Texts that are null or
    shorter than a shingle never match, and long texts are searched in full. Ids may be null or
    duplicated, and each duplicate document is reported separately. Other columns are ignored. If
    either table is empty, so is the result.
    """
    block_matches = [
        documents.select(doc_id(), inline(search_udf(valid_text())))
        for search_udf in _iter_block_searches(benchmark, rule)
    ]
    return reduce(DataFrame.union, block_matches)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContainmentRule = ContainmentRule(),
) -> DataFrame:
    """Drop the documents that ``find_contamination`` would report, preserving all columns."""
    for block_idx, search_udf in enumerate(_iter_block_searches(benchmark, rule)):
        if block_idx:
            # Materialize, or Spark would fuse the filters and workers would hold all blocks at once.
            documents = materialize_as_table(documents)
        documents = documents.filter(F.size(search_udf(valid_text())) == 0)
    return documents


def _iter_block_searches(
    benchmark: DataFrame, rule: ContainmentRule
) -> Iterator[Callable[[Column], Column]]:
    """Yield one UDF per block of benchmark items, mapping each text to the items it contains."""
    spark = benchmark.sparkSession
    block = []
    n_bytes = 0
    items = benchmark.select(col("item_id").cast("long"), valid_text()).distinct()
    for item_id, text in materialize_as_table(items).toLocalIterator():
        item_bytes = len(text.encode()) + _ITEM_OVERHEAD_BYTES
        if block and n_bytes + item_bytes > rule.block_bytes:
            yield _build_search_function(
                cache_per_worker(spark, partial(ItemIndex, rule), block)
            )
            block, n_bytes = [], 0
        block.append((item_id, text))
        n_bytes += item_bytes
    yield _build_search_function(
        cache_per_worker(spark, partial(ItemIndex, rule), block)
    )


def _build_search_function(
    get_index: Callable[[], "ItemIndex"],
) -> Callable[[Column], Column]:
    result_type = pa.list_(
        pa.struct({"item_id": pa.int64(), "containment": pa.float64()})
    )

    @arrow_udf("array<struct<item_id: long, containment: double>>")
    def find_contained_items(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in iter_text_batches(batch):
                yield pa.array(get_index().search(texts), result_type)

    return find_contained_items


def _shingle_set(words: list[bytes], size: int) -> set[tuple[bytes, ...]]:
    return set(zip(*[words[shift:] for shift in range(size)]))


class _MinHashPartition:
    """A MinHash index over items with up to ``window_size`` distinct shingles."""

    def __init__(
        self,
        rule: ContainmentRule,
        window_size: int,
        items: np.ndarray,
        shingles: list[np.ndarray],
    ) -> None:
        sizes = np.array([len(shingles[item]) for item in items])
        self._window = window_size
        self._required = rule.required_collisions(int(sizes.min()), window_size)
        self._multipliers = (
            np.random.default_rng(0).integers(2**31, size=rule.n_hashes) * 2 + 1
        )
        sketches, _ = self._sketch(
            np.concatenate([shingles[item] for item in items]), sizes
        )
        keys = (np.arange(rule.n_hashes)[:, None] << 32 | sketches).ravel()
        order = np.argsort(keys)
        self._keys = keys[order]
        self._items = items[order % len(items)].astype(np.int32)
        # Prefilter on the low hash bits so that nearly all windows skip the binary search.
        n_bits = min((_FILTER_SLOTS_PER_KEY * len(keys)).bit_length(), _MAX_FILTER_BITS)
        self._is_indexed = np.zeros(1 << n_bits, bool)
        self._is_indexed[keys & len(self._is_indexed) - 1] = True

    def _sketch(
        self, shingles: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the MinHash matrix (hash function by window) and each window's text index."""
        n_windows = -(-counts // self._window)
        offsets = lengths_to_offsets(counts)
        text_ids = lengths_to_segment_ids(n_windows)
        starts = offsets[text_ids] + concat_ranges(0, n_windows) * self._window
        indices = np.minimum(
            starts + np.arange(self._window)[:, None], offsets[text_ids + 1] - 1
        )
        windows = shingles.astype(np.uint32)[indices]
        multipliers = self._multipliers.astype(np.uint32)
        return (
            np.stack([(windows * factor).min(axis=0) for factor in multipliers]),
            text_ids,
        )

    def candidates(
        self, shingles: np.ndarray, counts: np.ndarray
    ) -> list[tuple[int, int]]:
        """Return the (text index, item index) pairs that meet the collision threshold."""
        sketches, text_ids = self._sketch(shingles, counts)
        prefiltered = np.flatnonzero(
            self._is_indexed.take(sketches & len(self._is_indexed) - 1)
        )
        hash_idx, window_idx = np.divmod(prefiltered, max(len(text_ids), 1))
        keys = hash_idx << 32 | sketches[hash_idx, window_idx]
        left = np.searchsorted(self._keys, keys)
        is_hit = self._keys.take(left, mode="clip") == keys
        hit_texts, left = np.divmod(
            np.unique(text_ids[window_idx[is_hit]] << 32 | left[is_hit]), 1 << 32
        )
        n_items = np.searchsorted(self._keys, self._keys[left], "right") - left
        pairs = []
        # Process one text at a time, because boilerplate can collide with very many items.
        for text_idx, start, size in zip(
            *np.unique(hit_texts, return_index=True, return_counts=True)
        ):
            hit_slice = slice(start, start + size)
            collisions = np.bincount(
                self._items[concat_ranges(left[hit_slice], n_items[hit_slice])]
            )
            pairs += [
                (text_idx, item)
                for item in np.flatnonzero(collisions >= self._required)
            ]
        return pairs


class ItemIndex:
    """An index over one block of benchmark items, partitioned by shingle count in powers of two."""

    def __init__(
        self, rule: ContainmentRule, items: list[tuple[int | None, str]]
    ) -> None:
        self._rule = rule
        self._ids = [item_id for item_id, _ in items]
        self._texts, shingles = [], []
        for texts in iter_text_batches(
            pa.array([text for _, text in items], pa.large_string())
        ):
            words = Words.of(texts)
            hashes, counts = words.shingles(rule.shingle_words)
            shingles += map(np.unique, np.split(hashes, np.cumsum(counts)[:-1]))
            self._texts += [b" ".join(words.of_text(i)) for i in range(len(counts))]
        window_sizes = np.array(
            [len(s) and 1 << (len(s) - 1).bit_length() for s in shingles]
        )
        self._partitions = [
            _MinHashPartition(
                rule, int(size), np.flatnonzero(window_sizes == size), shingles
            )
            for size in np.unique(window_sizes[window_sizes > 0])
        ]

    def search(self, texts: Texts) -> list[list[tuple[int | None, float]]]:
        """Return the id and exact containment of the items found in each text."""
        size = self._rule.shingle_words
        words = Words.of(texts)
        shingles, counts = words.shingles(size)
        pairs = [
            pair
            for part in self._partitions
            for pair in part.candidates(shingles, counts)
        ]
        matches = [[] for _ in range(len(texts))]
        for text_idx, text_pairs in groupby(sorted(pairs), itemgetter(0)):
            text_shingles = _shingle_set(words.of_text(text_idx), size)
            for _, item in text_pairs:
                item_shingles = _shingle_set(self._texts[item].split(b" "), size)
                containment = len(item_shingles & text_shingles) / len(item_shingles)
                if containment >= self._rule.threshold:
                    matches[text_idx].append((self._ids[item], containment))
        return matches
