"""Exactly-once sinks. A job restarted on the same path resumes from its checkpoint.

No job sets a watermark, because reviews can arrive months late and must never be dropped.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelfloom.session import configured
from shelfloom.sources.versioned import VersionedTable

# State never expires and would outgrow the heap, so use RocksDB unless the session overrides it.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, path: str, interval: str | None
) -> StreamingQuery:
    """Start a query with its checkpoint inside the output, so both are kept or deleted together."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    state_conf = {
        key: spark.conf.get(key, value) for key, value in _STATE_DEFAULTS.items()
    }
    with configured(spark, state_conf):
        return (
            writer.option("checkpointLocation", f"{path}/_checkpoint")
            .trigger(**trigger)
            .start()
        )


def append_to_dataset(
    stream: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Append a stream to a Parquet dataset every ``interval``, or with ``availableNow`` if unset."""
    writer = stream.writeStream.format("parquet").option("path", path)
    return _start_query(stream.sparkSession, writer, path, interval)


class LiveTable(ABC):
    """A keyed table maintained by a streaming query. Micro-batch N is committed as version N."""

    keys: ClassVar[Sequence[str]]
    # Whether micro-batches look up existing rows in the table instead of Spark's state store.
    is_looked_up: ClassVar[bool] = False

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = VersionedTable(spark, path, self.keys, clustered=self.is_looked_up)

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""

    def changed_rows(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows to upsert for a micro-batch."""
        return batch

    def read(self) -> DataFrame:
        """Read the current result."""
        return self.table.read()

    def follow(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Upsert from a cleaned stream every ``interval``, or with ``availableNow`` if unset."""
        writer = (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._apply)
        )
        return _start_query(stream.sparkSession, writer, self.table.path, interval)

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.follow(stream).awaitTermination()
        return self.read()

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        version = self.table.version
        if version == batch_id:
            # Already committed before a restart. The batch must still run to advance Spark's state.
            batch.write.format("noop").mode("append").save()
            return
        if batch_id != (0 if version is None else version + 1):
            raise RuntimeError(
                f"{self.table.path} is at version {version}, not before {batch_id}"
            )
        self.table.upsert(self.changed_rows(batch, batch_id), batch_id)
