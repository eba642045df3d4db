"""Exact unigram model, used as the baseline for the context-mixing scores.

The vocabulary grows with the corpus, so it is stored as a table. The most frequent words would be
hot keys in a join, so they are looked up map-side; all other words are joined.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    length,
    log10,
    monotonically_increasing_id,
    size,
    zeroifnull,
)

from shelfloom.llm.arrays import (
    Texts,
    from_list_array,
    sliding_uint64_view,
    lengths_to_segment_ids,
    mix_hashes,
    to_list_array,
)
from shelfloom.llm.corpus import Columns, map_texts
from shelfloom.llm.scoring.index import Index
from shelfloom.sources.scratch import materialize_as_table

SMOOTHING = 0.1
# Use large batches, because each batch emits one partial count per distinct word.
WORD_BATCH_BYTES = 1 << 22
# ``gain`` sums the frequent words' log10 likelihood ratios relative to an unseen word.
LOOKUP_COLUMNS = "n_words long, gain double, rare_words array<binary>"

_MAX_FREQUENT_BYTES = 128
# Words up to this length hash without collisions, so they need no byte comparison.
_EXACT_BYTES = 7


@dataclass(frozen=True)
class Unigrams:
    """Unigram model: per-word ``counts``, their ``frequent`` subset, and corpus totals."""

    counts: DataFrame
    frequent: pa.Table
    n_words: int
    n_distinct: int
    n_texts: int

    @classmethod
    def fit(cls, texts: DataFrame, max_frequent: int) -> "Unigrams":
        """Count the words in ``text``, splitting on ASCII whitespace and lowercasing only A-Z."""

        def count_words(batch: Texts, _: pa.RecordBatch) -> Columns:
            return _words(batch)[1].value_counts().flatten()

        partial_df = map_texts(
            texts, count_words, "word binary, count long", WORD_BATCH_BYTES
        )
        counts = materialize_as_table(
            partial_df.groupBy("word").agg(F.sum("count").alias("count"))
        )
        # Safe to collect: there are at most about sqrt(2 * n_words) distinct counts.
        histogram = sorted(
            counts.groupBy(col("count").alias("each")).count().collect()
        )[::-1]
        freqs, n_per_freq = np.array(histogram, np.int64).reshape(-1, 2).T
        threshold = freqs[np.cumsum(n_per_freq) > max_frequent].max(initial=0)
        is_frequent = (col("count") > int(threshold)) & (
            length("word") <= _MAX_FREQUENT_BYTES
        )
        frequent = counts.filter(is_frequent).toArrow()
        return cls(
            counts,
            frequent,
            int(freqs @ n_per_freq),
            int(n_per_freq.sum()),
            texts.count(),
        )

    @property
    def n_tokens(self) -> int:
        """Number of training tokens: all words plus one end-of-text token per text."""
        return self.n_words + self.n_texts

    def complete(self, lookup_df: DataFrame) -> DataFrame:
        """Replace the ``LOOKUP_COLUMNS`` with ``n_tokens``, ``n_known`` and ``base_score``."""
        df = materialize_as_table(
            lookup_df.withColumn("number", monotonically_increasing_id())
        )
        rare_df = (
            df.select("number", explode("rare_words").alias("word"))
            .join(self.counts, "word")
            .groupBy("number")
            .agg(count("*"), F.sum(log10(1 + col("count") / SMOOTHING)))
            .toDF("number", "n_rare_known", "rare_gain")
        )
        has_end_token = int(self.n_texts > 0)
        smoothed_total = self.n_tokens + SMOOTHING * (
            self.n_distinct + has_end_token + 1
        )
        n_tokens = col("n_words") + 1
        n_frequent = col("n_words") - size("rare_words")
        gain = (
            col("gain")
            + zeroifnull("rare_gain")
            + math.log10(1 + self.n_texts / SMOOTHING)
        )
        scored_df = df.join(rare_df, "number", "left").withColumns(
            {
                "n_tokens": n_tokens,
                "n_known": n_frequent + zeroifnull("n_rare_known") + has_end_token,
                "base_score": gain + n_tokens * math.log10(SMOOTHING / smoothed_total),
            }
        )
        return scored_df.drop("n_words", "gain", "rare_words", *rare_df.columns)


class FrequentWords:
    """Hash index over ``Unigrams.frequent``, built once and reused for all batches of a task."""

    def __init__(self, frequent: pa.Table) -> None:
        words = frequent["word"].cast(pa.binary()).combine_chunks()
        hashes = _hashes(words)
        order = np.argsort(hashes)
        self._index = Index(hashes.take(order))
        self._words = words.take(order)
        self._gains = np.append(
            np.log10(1 + frequent["count"].to_numpy()[order] / SMOOTHING), 0
        )

    def look_up(self, texts: Texts) -> Columns:
        """Compute ``LOOKUP_COLUMNS`` for a batch, treating hash collisions as rare words."""
        offsets, words = _words(texts)
        indices = self._index.find(_hashes(words))
        long_idx = np.flatnonzero(
            (indices >= 0) & (pc.binary_length(words).to_numpy() > _EXACT_BYTES)
        )
        is_collision = pc.not_equal(
            self._words.take(indices[long_idx]), words.take(long_idx)
        )
        indices[long_idx[is_collision.to_numpy(zero_copy_only=False)]] = -1
        rare_idx = np.flatnonzero(indices < 0)
        n_words = np.diff(offsets)
        gain = np.bincount(
            lengths_to_segment_ids(n_words), self._gains.take(indices), len(texts)
        ).astype(float)
        return (
            n_words,
            gain,
            to_list_array(np.searchsorted(rare_idx, offsets), words.take(rare_idx)),
        )


def _hashes(words: pa.BinaryArray) -> np.ndarray:
    """Hash a prefix of each word that covers any frequent word. Short words never collide."""
    spans = Texts.of(words)
    windows = sliding_uint64_view(np.append(spans.data, np.zeros(8, np.uint8)))
    starts = spans.offsets[:-1]
    lengths = spans.lengths.view(np.uint64)
    hashes = windows[starts] << 64 - 8 * np.minimum(lengths, _EXACT_BYTES)
    active = np.flatnonzero(lengths > _EXACT_BYTES)
    for offset in range(_EXACT_BYTES, _MAX_FREQUENT_BYTES, 8):
        active = active[lengths[active] > offset]
        chunk = windows[starts[active] + offset] << 64 - 8 * np.minimum(
            lengths[active] - offset, 8
        )
        hashes[active] = mix_hashes(mix_hashes(hashes[active]) + chunk) << 8
    # The low byte is reserved for the length. Mixing is bijective, so it adds no collisions.
    return mix_hashes(hashes | np.minimum(lengths, 255)).view(np.int64)


def _words(texts: Texts) -> tuple[np.ndarray, pa.BinaryArray]:
    lowercased = pc.ascii_lower(texts.to_arrow().cast(pa.binary()).view(pa.string()))
    offsets, pieces = from_list_array(pc.ascii_split_whitespace(lowercased))
    # Drop the empty strings produced by leading or trailing whitespace.
    is_word = pc.binary_length(pieces).to_numpy() > 0
    n_empty_before = np.searchsorted(np.flatnonzero(~is_word), offsets)
    return offsets - n_empty_before, pieces.view(pa.binary()).filter(is_word)
