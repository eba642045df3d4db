"""Helpers for choosing partition counts based on data size and cluster parallelism."""

import math

from pyspark.sql import DataFrame, SparkSession

_MEGABYTE = 2**20
_ROW_GROUP_MEGABYTES = 128


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes, as shown by ``explain("cost")``."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_num_partitions(spark: SparkSession, n_rows: int, min_rows: int) -> int:
    """Return ``ceil(n_rows / min_rows)``, clamped between 1 and the shuffle partition count."""
    return max(1, min(get_shuffle_partitions(spark), math.ceil(n_rows / min_rows)))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files to parallelize expensive per-row processing.

    A Parquet row group is read by a single task. The input is returned unchanged if it is large
    enough to have a row group per core, or too small to justify a shuffle.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    size_mb = estimated_bytes(df) // _MEGABYTE
    n_partitions = min(n_cores, size_mb)
    if (
        size_mb < n_cores * _ROW_GROUP_MEGABYTES
        and 0 < len(df.inputFiles()) <= n_partitions / 2
    ):
        return df.repartition(n_partitions)
    return df
