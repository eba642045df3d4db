"""Streaming queries that append reviews to a Parquet dataset."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import sha2, struct, to_json, unhex
from pyspark.sql.streaming import StreamingQuery

from shelfloom.operators.cleaning import clean_reviews
from shelfloom.operators.parsing import load_reviews
from shelfloom.schemas import REVIEWS
from shelfloom.settings import DEFAULTS, Settings
from shelfloom.streaming.sinks import append_to_dataset


def ingest_review_lines(
    lines: DataFrame,
    output_dir: str,
    settings: Settings = DEFAULTS,
    interval: str | None = None,
) -> StreamingQuery:
    """Parse and clean JSON lines as the batch job does, and append to ``output_dir/reviews``."""
    reviews = clean_reviews(load_reviews(lines), settings)
    return append_to_dataset(reviews, f"{output_dir}/reviews", interval)


def append_deduplicated_reviews(
    reviews: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Append cleaned reviews, dropping duplicates no matter how late they arrive.

    The state store holds a SHA-256 digest per review, not its text. Streaming deduplication has no
    map-side combine, so each Arrow batch is deduplicated before the shuffle to limit skew.
    """
    digest = unhex(sha2(to_json(struct(*REVIEWS.names)), 256))
    hashed = reviews.withColumn("digest", digest)
    pre_deduped = hashed.mapInArrow(_deduplicate_by_digest, hashed.schema)
    return append_to_dataset(
        pre_deduped.dropDuplicates(["digest"]).drop("digest"), path, interval
    )


def _deduplicate_by_digest(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = batch["digest"]
        yield batch.take(pc.index_in(digests.unique(), digests))
