"""Collect Spark input and shuffle metrics for tests that check the cost of a job."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class ExecutionMetrics:
    rows_read: int = 0
    rows_shuffled: int = 0
    bytes_shuffled: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Sum metrics over all stages run in a ``with`` block. Totals are populated on exit."""
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = ExecutionMetrics()

    def get_next_stage_id() -> int:
        return jvm_context.dagScheduler().nextStageId()

    first_stage_id = get_next_stage_id()
    yield metrics
    jvm_context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, get_next_stage_id()):
        if jvm_context.statusTracker().getStageInfo(stage_id).isDefined():
            stage = jvm_context.statusStore().lastStageAttempt(stage_id)
            metrics.rows_read += stage.inputRecords()
            metrics.rows_shuffled += stage.shuffleWriteRecords()
            metrics.bytes_shuffled += stage.shuffleWriteBytes()
