"""Deterministic, size-limited sampling."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from shelfloom.operators.ranking import first_per_group
from shelfloom.settings import SAMPLE_FRACTION, SAMPLE_SEED, SAMPLE_SIZE

_HASH_RANGE = 2**53
_COPIES_PER_TASK = 1_000_000
# Sampled rows are broadcast as 8-byte hashes.
_MAX_BROADCAST_ROWS = 2_000_000


def sample_rows(
    df: DataFrame,
    fraction: float = SAMPLE_FRACTION,
    max_rows: int = SAMPLE_SIZE,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Sample each row with probability ``fraction``, without replacement, up to ``max_rows``.

    Each row is scored by hashing the seed, its content and its index among its duplicates. The
    sample is therefore independent of storage and partitioning, and duplicates are sampled
    individually. Keeping the lowest scores avoids positional bias. Only hashes are shuffled.
    """
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns)).alias("_content")
    groups = df.groupBy(row_hash).count()
    count = col("count")
    step = lit(_COPIES_PER_TASK)
    chunks = groups.withColumn("first", explode(sequence(lit(0), count - 1, step)))
    chunks = chunks.filter("first = 0").union(
        chunks.filter("first > 0").repartition("_content", "first")
    )
    index = explode(sequence("first", least(col("first") + step, count) - 1)).alias(
        "copy"
    )
    score = (
        pmod(xxhash64(lit(seed), "_content", "copy"), lit(_HASH_RANGE)) / _HASH_RANGE
    )
    sampled = (
        chunks.select("_content", index)
        .filter(score < fraction)
        .orderBy(score)
        .limit(max_rows)
    )

    sampled_hashes = sampled.groupBy("_content").agg(
        collect_list("copy").alias("_copies")
    )
    matched = df.select("*", row_hash).join(
        (
            broadcast(sampled_hashes)
            if max_rows <= _MAX_BROADCAST_ROWS
            else sampled_hashes
        ),
        "_content",
    )
    deduplicated = first_per_group(matched, ["_content"], ["_content"])
    return deduplicated.select(*df.columns, explode("_copies").alias("_copy")).drop(
        "_copy"
    )
