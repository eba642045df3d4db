"""Spark helpers shared by all corpus operators: input handling, row keys and task setup."""

import os
from collections.abc import Callable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfloom.llm.arrays import Texts, chunks
from shelfloom.sizing import repartition_small_scan
from shelfloom.sources.datasets import get_table_path

Data = TypeVar("Data")
Built = TypeVar("Built")
Columns = Sequence[pa.Array | np.ndarray | list]

# The names of the two columns returned by ``row_key``.
ROW_KEY = ["key_id", "key_hash"]

# Vectorized code needs dozens of bytes of working memory per byte of text.
BATCH_BYTES = 1 << 18
_MAX_BROADCAST_ROWS = 100_000


def read_corpus_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read Parquet table ``name`` from ``directory``, repartitioning a single file across cores."""
    return repartition_small_scan(spark.read.parquet(get_table_path(directory, name)))


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def doc_id() -> Column:
    """Return ``doc_id`` cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary").alias("text")


def valid_text() -> Column:
    """Return ``text`` with invalid UTF-8 replaced by U+FFFD, treating null as empty."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def row_key() -> list[Column]:
    """Return two non-null key columns that identify documents even with null or duplicate ids."""
    key_cols = coalesce(doc_id(), lit(0)), xxhash64(doc_id(), text_bytes())
    return [column.alias(name) for column, name in zip(key_cols, ROW_KEY)]


def with_row_key(documents: DataFrame, *columns: Column) -> DataFrame:
    """Select the row key and ``columns``, nesting the input in ``row`` to avoid name collisions."""
    return documents.select(*row_key(), *columns, struct("*").alias("row"))


def is_held_out(n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the first of ``n_folds`` folds. False for null ids."""
    return coalesce(
        crc32(doc_id().cast("string").cast("binary")) % n_folds == 0, lit(False)
    )


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to avoid a shuffle if ``n_rows`` is small. Assumes fixed-width rows."""
    return broadcast(df) if n_rows <= _MAX_BROADCAST_ROWS else df


def cache_per_worker(
    spark: SparkSession, build: Callable[[Data], Built], data: Data
) -> Callable[[], Built]:
    """Return a getter for use in tasks that computes ``build(data)`` once per Python worker.

    ``data`` is broadcast, so it must be of bounded size and consist of built-in and NumPy types.
    """
    broadcast_var = spark.sparkContext.broadcast({"data": data})

    def get_or_build() -> Built:
        cache = broadcast_var.value
        if "built" not in cache:
            cache["built"] = build(cache["data"])
        return cache["built"]

    return get_or_build


def iter_text_batches(
    strings: pa.Array, batch_bytes: int = BATCH_BYTES
) -> Iterator[Texts]:
    """Yield ``strings`` in batches of about ``batch_bytes``, without splitting any text."""
    return (
        Texts.of(strings[chunk])
        for chunk in chunks(Texts.of(strings).lengths, batch_bytes)
    )


def iter_row_batches(
    batches: Iterator[pa.RecordBatch], batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into record batches with about ``batch_bytes`` of ``text`` each."""
    for batch in batches:
        yield from (
            batch[chunk]
            for chunk in chunks(Texts.of(batch["text"]).lengths, batch_bytes)
        )


def arrow_schema(schema: str | StructType) -> pa.Schema:
    """Convert a Spark ``schema`` to the Arrow schema that a task's output batches must have."""
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def map_texts(
    df: DataFrame,
    map_fn: Callable[[Texts, pa.RecordBatch], Columns],
    schema: str | StructType,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``map_fn`` to batches of rows with about ``batch_bytes`` of ``text`` each.

    ``map_fn`` takes the texts and the record batch, and returns the columns of ``schema`` in order.
    """
    batch_schema = arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(Texts.of(batch["text"]).lengths, batch_bytes):
                sub_batch = batch[chunk]
                columns = map_fn(Texts.of(sub_batch["text"]), sub_batch)
                yield pa.record_batch(list(columns), schema=batch_schema)

    return df.mapInArrow(map_batches, schema)
