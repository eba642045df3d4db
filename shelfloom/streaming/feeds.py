"""Streaming file sources. Micro-batch size is bounded regardless of the backlog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfloom.schemas import TABLES
from shelfloom.sources.datasets import get_table_path
from shelfloom.sources.json_lines import LINE_BREAK

BYTES_PER_CORE = 256 * 2**20


def _resolve_batch_bytes(spark: SparkSession, batch_bytes: int | None) -> int:
    return batch_bytes or BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, batch_bytes: int | None = None
) -> DataFrame:
    """Stream rows from Parquet files in a directory or matching a glob pattern."""
    reader = spark.readStream.option(
        "maxBytesPerTrigger", _resolve_batch_bytes(spark, batch_bytes)
    )
    return reader.schema(schema).parquet(path)


def read_table_stream(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read an export table in place as a stream."""
    # Braces turn the path into a glob, the only way a streaming source accepts a single file.
    return read_parquet_stream(
        spark, get_table_path(directory, f"{{{name}}}"), TABLES[name]
    )


def read_lines_stream(
    spark: SparkSession, path: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream raw lines from JSON Lines files in a directory or matching a glob pattern."""
    reader = spark.readStream.option(
        "maxBytesPerTrigger", _resolve_batch_bytes(spark, batch_bytes)
    )
    return reader.text(path, lineSep=LINE_BREAK)
