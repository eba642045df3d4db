"""Store intermediate results in the shared checkpoint directory, so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from shelfloom.session import configured
from shelfloom.sources.files import resolve_hadoop_path

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, registered for checkpoints.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    context = spark.sparkContext
    registered = context.getCheckpointDir()
    root = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or registered
    if not root:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="shelfloom-")
    if not registered or urlsplit(root).path.strip("./") not in registered:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{ensure_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage with a reliable checkpoint."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Checkpoint ``rows`` and compute the aggregate ``metric`` in the same pass."""
    observation = Observation()
    materialized = materialize(rows.observe(observation, metric.alias("metric")))
    return materialized, observation.get["metric"]


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet, so the planner has accurate size statistics.

    A checkpoint inherits the size estimate of its plan. In an iterative self-join, that estimate
    is squared on every iteration until computing it stalls the planner.
    The upstream shuffle files are never read again, so shuffle cleanup is enabled for the write.
    The table itself is deleted when the application exits.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    with configured(spark, {_SHUFFLE_CLEANUP_KEY: "true"}):
        rows.write.parquet(path)
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.deleteOnExit(hadoop_path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_as_table_with_metric(
    rows: DataFrame, metric: Column
) -> tuple[DataFrame, Any]:
    """Materialize ``rows`` as Parquet and compute the aggregate ``metric`` in the same pass."""
    observation = Observation()
    materialized = materialize_as_table(
        rows.observe(observation, metric.alias("metric"))
    )
    return materialized, observation.get["metric"]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
