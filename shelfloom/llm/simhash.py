"""Near-duplicate detection using SimHash fingerprints and a meet-in-the-middle Hamming search.

Two fingerprints are within Hamming distance ``r`` only if some value is within ``ceil(r / 2)`` of
both. Each distinct fingerprint therefore emits all variants within that radius, and fingerprints
that share a variant are verified and linked. Fingerprints are deduplicated first, so the number
per variant is bounded by the size of the Hamming ball (65 for ``r = 2``), regardless of data skew.
"""

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    explode,
    first,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from shelfloom.functions.vectors import array_literal
from shelfloom.llm.arrays import Texts
from shelfloom.llm.corpus import (
    ROW_KEY,
    Columns,
    doc_id,
    map_texts,
    row_key,
    text_bytes,
    with_row_key,
)
from shelfloom.operators.grouping import find_component_roots
from shelfloom.operators.ranking import first_per_group
from shelfloom.sizing import get_shuffle_partitions
from shelfloom.skew import HotKeys, salted_join
from shelfloom.sources.scratch import materialize_as_table

_SEED = 42
_MAX_RADIUS = 6


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``.

    A group is a connected component of fingerprints linked within Hamming distance
    ``max_distance``, labeled with its smallest id (null if all its ids are null). Texts are never
    truncated. Null, empty and blank texts have fingerprint 0 and are linked like any other.
    Duplicate rows are preserved, other columns are ignored, and empty input gives empty output.
    """
    fingerprints_df = materialize_as_table(fingerprints(documents, shingle_words))
    members_df = materialize_as_table(
        _assign_components(fingerprints_df, F.min("doc_id"), max_distance)
    )
    labels_df = members_df.groupBy("root").agg(F.min("first").alias("component_id"))
    labeled_df = salted_join(members_df, labels_df, ["root"], ["fingerprint"])
    result_df = HotKeys.of(fingerprints_df, "fingerprint").look_up(
        fingerprints_df, labeled_df
    )
    return result_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each of the ``near_duplicate_groups``.

    The row with the smallest id is kept, with nulls ordered last. Ties on id are broken by hash,
    and identical rows are deduplicated.
    """
    fingerprints_df = materialize_as_table(fingerprints(documents, shingle_words))
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), *ROW_KEY)
    groups = _assign_components(fingerprints_df, F.min(sort_key), max_distance).groupBy(
        "root"
    )
    retained_keys_df = groups.agg(F.min("first").alias("first")).select("first.*")
    tie_breaker = xxhash64(col("row").cast("string"))
    deduplicated_df = first_per_group(with_row_key(documents), ROW_KEY, [tie_breaker])
    return deduplicated_df.join(retained_keys_df, ROW_KEY, "left_semi").select("row.*")


def fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id``, the row key and the ``fingerprint`` (bitwise majority of shingle XXH64s).

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    def hash_batch(_: Texts, batch: pa.RecordBatch) -> Columns:
        buffer = b"".join(
            _fingerprint(text, shingle_words) for text in batch["text"].to_pylist()
        )
        return *batch.columns[:-1], np.frombuffer(buffer, np.int64)

    df = documents.select(doc_id(), *row_key(), text_bytes())
    return map_texts(
        df, hash_batch, "doc_id long, key_id long, key_hash long, fingerprint long"
    )


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = [words[shift:] for shift in range(min(shingle_words, len(words)))]
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def find_hamming_links(distinct_df: DataFrame, max_distance: int) -> DataFrame:
    """Return verified edges (``fingerprint``, ``hub``) connecting all fingerprints in range.

    Fingerprints that share a variant link only to the hub, the one nearest to that variant. This
    preserves connectivity: at the midpoint of a pair within ``max_distance``, the hub is within
    ``max_distance`` of both endpoints.
    """
    if not 0 <= max_distance <= _MAX_RADIUS:
        raise ValueError(f"max_distance must be between 0 and {_MAX_RADIUS}")
    flips = explode(
        array_literal(_flip_masks((max_distance + 1) // 2), "bigint")
    ).alias("flips")
    # Each row explodes into a full Hamming ball, so don't derive the partitioning from input size.
    n_partitions = get_shuffle_partitions(distinct_df.sparkSession)
    repartitioned_df = distinct_df.select("fingerprint").repartition(
        n_partitions, "fingerprint"
    )
    variants_df = repartitioned_df.select("fingerprint", flips).select(
        col("fingerprint").bitwiseXOR(col("flips")).alias("variant"), "flips"
    )
    distance_window = Window.partitionBy("variant").orderBy(bit_count("flips"), "flips")
    fingerprint = col("variant").bitwiseXOR(col("flips"))
    hub = first(fingerprint).over(
        distance_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    distance = bit_count(col("fingerprint").bitwiseXOR(col("hub")))
    pairs_df = variants_df.select(fingerprint.alias("fingerprint"), hub.alias("hub"))
    return pairs_df.filter(distance.between(1, max_distance)).distinct()


def _flip_masks(radius: int) -> list[int]:
    bit_sets = (
        bits for size in range(radius + 1) for bits in combinations(range(64), size)
    )
    masks = np.array([sum(1 << bit for bit in bits) for bits in bit_sets], np.uint64)
    return masks.view(np.int64).tolist()


def _assign_components(df: DataFrame, agg_expr: Column, max_distance: int) -> DataFrame:
    """Return each distinct ``fingerprint``, ``agg_expr`` as ``first``, and its component root."""
    distinct_df = df.groupBy("fingerprint").agg(agg_expr.alias("first"))
    roots_df = find_component_roots(
        find_hamming_links(distinct_df, max_distance), "fingerprint", "hub"
    )
    members_df = distinct_df.join(
        roots_df.toDF("fingerprint", "root"), "fingerprint", "left"
    )
    return members_df.withColumn("root", coalesce("root", "fingerprint"))
