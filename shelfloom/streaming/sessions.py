"""Streaming sessionization of each user's reviews by inactivity gap."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    col,
    count_distinct,
    explode,
    lit,
    sequence,
    when,
)

from shelfloom.functions import measures
from shelfloom.operators.changes import prune_to_changed_keys
from shelfloom.operators.review_stats import USER_PRODUCT_KEY
from shelfloom.skew import salted_join
from shelfloom.sources.scratch import materialize
from shelfloom.sources.versioned import DELETED, VersionedTable
from shelfloom.streaming.sinks import LiveTable

_USER_SLOT_KEYS = ("user_id", "slot")


class LiveSessions(LiveTable):
    """Review sessions split on gaps longer than ``gap_minutes``, including open sessions.

    Timestamps are bucketed into slots as long as the gap. A user's reviews in one slot always share
    a session, so they are pre-aggregated, and the sessionization window sees at most one new row
    per slot, even for very active users. A late review can extend a session or merge two.

    Distinct counts are not additive, so each slot's products are stored in an auxiliary table and
    recounted for the sessions that changed.
    """

    keys = ("user_id", "first_timestamp")
    is_looked_up = True

    def __init__(self, spark: SparkSession, path: str, gap_minutes: int = 30) -> None:
        super().__init__(spark, path)
        self.gap = gap_minutes * 60_000
        visit_keys = (*_USER_SLOT_KEYS, "parent_asin")
        self.visits = VersionedTable(
            spark, f"{path}/visits", visit_keys, clustered=True
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(col("timestamp") > 0).select(
            *USER_PRODUCT_KEY, "rating", "timestamp"
        )

    def changed_rows(self, batch: DataFrame, batch_id: int) -> DataFrame:
        visits = batch.groupBy(
            *USER_PRODUCT_KEY, self._slot("timestamp").alias("slot")
        ).agg(
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
            *measures.rating_totals(),
        )
        visits = materialize(visits)
        if self.visits.version != batch_id:
            self.visits.upsert(visits.select(*self.visits.keys), batch_id)

        spans = (
            visits.groupBy(*_USER_SLOT_KEYS)
            .agg(*_session_merge_aggregates())
            .drop("slot")
        )
        spans = spans.withColumn("is_new", lit(True))
        if batch_id:
            spans, stored = prune_to_changed_keys(spans, self.table, ["user_id"])
            spans = spans.unionByName(
                stored.drop("n_products").withColumn("is_new", lit(False))
            )
        sessionized = materialize(self._chain(spans))

        sessions = (
            sessionized.groupBy("user_id", "session")
            .agg(*_session_merge_aggregates(), bool_or("is_new").alias("is_new"))
            .filter("is_new")
            .drop("session", "is_new")
        )
        slot_range = sequence(
            self._slot("first_timestamp"), self._slot("last_timestamp")
        )
        slots = sessions.withColumn("slot", explode(slot_range))
        if batch_id:
            slots, visits = prune_to_changed_keys(slots, self.visits, _USER_SLOT_KEYS)
        upserts = (
            salted_join(
                visits.select(*USER_PRODUCT_KEY, "slot"),
                slots,
                _USER_SLOT_KEYS,
                ["parent_asin"],
            )
            .groupBy(*sessions.columns)
            .agg(
                count_distinct("parent_asin").alias("n_products"),
                lit(False).alias(DELETED),
            )
        )
        superseded = sessionized.filter(
            ~col("is_new") & (col("first_timestamp") != col("session"))
        )
        return upserts.unionByName(
            superseded.select(*self.keys, lit(True).alias(DELETED)),
            allowMissingColumns=True,
        )

    def read(self) -> DataFrame:
        avg_rating = measures.mean_rating().alias("avg_rating")
        return self.table.read().select(
            *self.keys, "last_timestamp", "review_count", "n_products", avg_rating
        )

    def _slot(self, timestamp_column: str) -> Column:
        return call_function("div", col(timestamp_column), lit(self.gap))

    def _chain(self, spans: DataFrame) -> DataFrame:
        """Add a ``session`` column with the start timestamp of each span's session."""
        start = col("first_timestamp")
        user_window = Window.partitionBy("user_id").orderBy(start, "is_new")
        preceding_window = user_window.rowsBetween(Window.unboundedPreceding, -1)
        running_window = user_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        idle_ms = start - F.max("last_timestamp").over(preceding_window)
        with_starts = spans.withColumn(
            "session", when(idle_ms <= self.gap, None).otherwise(start)
        )
        return with_starts.withColumn("session", F.max("session").over(running_window))


def _session_merge_aggregates() -> list[Column]:
    return [
        F.min("first_timestamp").alias("first_timestamp"),
        F.max("last_timestamp").alias("last_timestamp"),
        *measures.sum_columns(*measures.RATING_TOTALS),
    ]
