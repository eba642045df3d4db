"""Mine lexicons from labeled texts to cover languages and slang the built-in lexicons miss."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, log, when, xxhash64

from shelfloom.llm.arrays import (
    Texts,
    Words,
    lengths_to_offsets,
    lengths_to_segment_ids,
)
from shelfloom.llm.corpus import Columns, map_texts
from shelfloom.llm.toxicity.voters import (
    TERM_LENGTHS,
    WHOLE_WORD,
    Terms,
    max_window_hits,
    meets_toxicity_threshold,
)
from shelfloom.sources.scratch import materialize_as_table

# Minimum lift (rate in toxic vs. clean texts) and log-likelihood ratio for selecting a term.
_MIN_LIFT = 30
_MIN_EVIDENCE = 6
_SHINGLE_SIZE = 3
_COUNTING_BATCH_BYTES = 1 << 21


def mine_lexicons(labeled_df: DataFrame, max_terms: int) -> dict[int, np.ndarray]:
    """Return hashes of the terms in ``text`` that predict ``toxic``, keyed by term length.

    Keeps the top ``max_terms`` terms by log-likelihood ratio across all lengths.
    """
    deduped_df = materialize_as_table(_drop_near_duplicates(labeled_df))
    n_toxic, n_texts = deduped_df.agg(count_if("toxic"), count("*")).first()
    top_terms = []
    if 0 < n_toxic < n_texts:
        toxic_rate = n_toxic / n_texts
        toxic_count = col("toxic")
        clean_count = col("clean")
        llr = _log_likelihood_term(
            toxic_count, (toxic_count + clean_count) * toxic_rate
        )
        llr += _log_likelihood_term(
            clean_count, (toxic_count + clean_count) * (1 - toxic_rate)
        )
        meets_min_lift = toxic_count / toxic_rate >= _MIN_LIFT * clean_count / (
            1 - toxic_rate
        )
        candidates_df = _document_frequencies(deduped_df).filter(
            meets_min_lift & (llr >= _MIN_EVIDENCE)
        )
        top_terms = candidates_df.orderBy(llr.desc(), "length", "term").take(max_terms)
    return {
        length: np.array(
            [row.term for row in top_terms if row.length == length], np.int64
        )
        for length in TERM_LENGTHS
    }


def _log_likelihood_term(observed: Column, expected: Column) -> Column:
    return when(observed > 0, observed * log(observed / expected)).otherwise(0.0)


def _drop_near_duplicates(labeled_df: DataFrame) -> DataFrame:
    """Deduplicate by label and MinHash signature so reposted texts do not inflate term counts."""

    def compute_signatures(texts: Texts, batch: pa.RecordBatch) -> Columns:
        shingles, counts = Words.of(texts).shingles(_SHINGLE_SIZE)
        signatures = batch["signature"].to_numpy().copy()
        min_hashes = np.minimum.reduceat(
            shingles, lengths_to_offsets(counts)[:-1][counts > 0]
        )
        signatures[counts > 0] = min_hashes.view(np.int64)
        return batch["text"], batch["toxic"], signatures

    hashed_df = labeled_df.select("text", "toxic", xxhash64("text").alias("signature"))
    signatures_df = map_texts(
        hashed_df, compute_signatures, "text string, toxic boolean, signature long"
    )
    return (
        signatures_df.groupBy("signature", "toxic")
        .agg(F.min("text").alias("text"))
        .drop("signature")
    )


def _document_frequencies(labeled_df: DataFrame) -> DataFrame:
    """Compute ``toxic`` and ``clean`` document frequencies per ``length`` and ``term``.

    Benign words can share a stem with abusive ones, so stems must meet the toxicity threshold.
    """

    def count_terms(texts: Texts, batch: pa.RecordBatch) -> Columns:
        terms = Terms.of(texts)
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        counts_by_length = []
        for length, hashes in terms.hashes.items():
            encoded = pa.array(hashes).dictionary_encode()
            pairs = terms.owners << 32 | encoded.indices.to_numpy()
            positions = np.argsort(pairs, kind="stable")
            pairs, pair_counts = np.unique(pairs, return_counts=True)
            hits = max_window_hits(
                lengths_to_segment_ids(pair_counts),
                positions,
                terms.counts[pairs >> 32],
            )
            is_counted = meets_toxicity_threshold(hits, terms.counts[pairs >> 32]) | (
                length == WHOLE_WORD
            )
            text_indices, codes = np.divmod(pairs[is_counted], 1 << 32)
            n_texts = np.bincount(codes)
            n_toxic = np.bincount(codes[is_toxic[text_indices]], minlength=len(n_texts))
            observed = np.flatnonzero(n_texts)
            key_columns = (
                np.full(len(observed), length),
                encoded.dictionary.to_numpy()[observed],
            )
            counts_by_length.append(
                (*key_columns, n_toxic[observed], (n_texts - n_toxic)[observed])
            )
        return [np.concatenate(column) for column in zip(*counts_by_length)]

    schema = "length long, term long, toxic long, clean long"
    grouped = map_texts(labeled_df, count_terms, schema, _COUNTING_BATCH_BYTES).groupBy(
        "length", "term"
    )
    return grouped.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
