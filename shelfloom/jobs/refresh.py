"""Incrementally refresh stored tables from the weekly exports.

A store holds the cleaned reviews or catalog. An aggregate table tracks the last store version it
processed and applies only the rows changed since then. Every step is idempotent, and a run
interrupted between steps is completed by the next run.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit
from pyspark.sql.types import StructType

from shelfloom import schemas
from shelfloom.functions import measures
from shelfloom.operators import changes, cleaning
from shelfloom.operators.tfidf import (
    TextWeights,
    document_frequencies,
    with_term_counts,
)
from shelfloom.settings import DEFAULTS, Settings
from shelfloom.sources.files import require_inputs
from shelfloom.sources.versioned import VersionedTable


class ExportStore:
    """Cleaned records upserted from exports. Merges are idempotent and order-independent."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]) -> None:
        self.table = VersionedTable(spark, path, keys)

    @classmethod
    def of_reviews(cls, spark: SparkSession, path: str) -> "ExportStore":
        """Return a review store keyed by user, product and timestamp."""
        return cls(spark, path, changes.REVIEW_KEY)

    @classmethod
    def of_catalog(cls, spark: SparkSession, path: str) -> "ExportStore":
        """Return a catalog store keyed by product."""
        return _CatalogStore(spark, path, changes.PRODUCT_KEY)

    def initialize(self, records: DataFrame) -> None:
        """Write the initial load unless the table is already initialized."""
        if self.table.version is None:
            seq_no = col("record_no") if "record_no" in records.columns else lit(None)
            seq_cols = {
                "exported_on": lit(None).cast("date"),
                "record_no": seq_no.cast("bigint"),
            }
            self.table.upsert(records.withColumns(seq_cols))

    def merge(self, updates: DataFrame) -> None:
        """Upsert the cleaned rows of one or more exports, keeping the latest record per key."""
        latest = changes.latest_updates(updates, self.table.keys)
        self.table.upsert(
            changes.filter_newer_updates(latest, self.table.read(), self.table.keys)
        )

    def read(self) -> DataFrame:
        """Return the current records; ``exported_on`` is null for rows from the initial load."""
        return self.table.read().drop("record_no")


class _CatalogStore(ExportStore):
    """Retains the initial load's duplicate keys, because TF-IDF weights count every record."""

    def read(self) -> DataFrame:
        return cleaning.latest_products(self.table.read()).drop("record_no")


class AggregateTable(ABC):
    """Additive aggregates over a store, materialized in a separate table."""

    keys: ClassVar[Sequence[str]]
    combine: ClassVar[Mapping[str, Callable[[Column, Column], Column]]] = {}

    def __init__(
        self, store: ExportStore, path: str, settings: Settings = DEFAULTS
    ) -> None:
        self.source = store.table
        self.table = VersionedTable(store.table.spark, path, self.keys)
        self.settings = settings

    @abstractmethod
    def totals(self, records: DataFrame, sign: Column | int) -> DataFrame:
        """Aggregate to one row per key. Records with a ``sign`` of -1 are retracted."""

    def refresh(self) -> None:
        """Apply the store's changes since the last refresh, rewriting only the affected keys."""
        current = self.table.version
        target = self.source.version
        if current is None:
            self.table.upsert(self.totals(self.source.read(target), 1), target)
        elif current < target:
            deltas = self.totals(self.source.changes(current, target), col("sign"))
            self.table.upsert(
                changes.merge_totals(deltas, self.table, self.combine), target
            )


class ProductStats(AggregateTable):
    """Review statistics and popularity of every product in a review store."""

    keys = ("parent_asin",)

    def totals(self, records: DataFrame, sign: Column | int) -> DataFrame:
        return records.groupBy(*self.keys).agg(
            *measures.product_totals(sign, self.settings)
        )

    def read(self) -> DataFrame:
        """Return the statistics as of the last refresh."""
        statistics = measures.product_statistics(self.settings)
        popularity = measures.popularity_from_totals(self.settings)
        return self.table.read().select(*self.keys, *statistics, popularity)


class UserStats(AggregateTable):
    """Per-user review statistics, with the date of the latest export affecting each user."""

    keys = ("user_id",)
    combine = {"refreshed_on": greatest}

    def totals(self, records: DataFrame, sign: Column | int) -> DataFrame:
        refreshed_on = F.max("exported_on").alias("refreshed_on")
        return records.groupBy(*self.keys).agg(
            *measures.rating_totals(sign), refreshed_on
        )

    def read(self) -> DataFrame:
        """Return the statistics as of the last refresh."""
        return self.table.read().select(
            *self.keys, *measures.user_statistics(), "refreshed_on"
        )


class DocumentFrequencies(AggregateTable):
    """Document frequencies for a catalog store. Only updated and inserted records are tokenized."""

    keys = ("bucket",)

    def totals(self, records: DataFrame, sign: Column | int) -> DataFrame:
        return document_frequencies(
            with_term_counts(records, self.settings.num_buckets), sign
        )

    def read(self, version: int | None = None) -> TextWeights:
        """Return the weights at a refreshed ``version`` (default latest), equal to a full refit."""
        return TextWeights.from_frequencies(
            self.table.read(version), self.settings.num_buckets
        )


def refresh_reviews(
    spark: SparkSession,
    initial: str,
    updates: str,
    output: str,
    settings: Settings = DEFAULTS,
) -> ExportStore:
    """Merge the review exports at ``updates`` into the tables under ``output``.

    The tables are ``reviews``, ``product_stats`` and ``user_stats``. The first run initializes them
    from the decoded reviews at ``initial``, which later runs do not read.
    """

    def read_cleaned(path: str, schema: StructType) -> DataFrame:
        require_inputs(spark, path)
        return cleaning.clean_decoded_reviews(
            spark.read.schema(schema).parquet(path), settings
        )

    updates_df = read_cleaned(updates, schemas.REVIEW_UPDATES)
    store = ExportStore.of_reviews(spark, f"{output}/reviews")
    if store.table.version is None:
        store.initialize(read_cleaned(initial, schemas.REVIEWS))
    store.merge(updates_df)
    ProductStats(store, f"{output}/product_stats", settings).refresh()
    UserStats(store, f"{output}/user_stats", settings).refresh()
    return store


def refresh_catalog(
    spark: SparkSession,
    initial: str,
    updates: str,
    output: str,
    settings: Settings = DEFAULTS,
) -> ExportStore:
    """Merge the catalog exports at ``updates`` into the tables under ``output``.

    The tables are ``metadata`` (deduplicated by product on read) and ``document_frequencies``. The
    first run initializes them from the decoded catalog at ``initial``; later runs do not read it.
    """

    def read_cleaned(path: str, schema: StructType) -> DataFrame:
        require_inputs(spark, path)
        return cleaning.clean_decoded_catalog(
            spark.read.schema(schema).parquet(path), settings
        )

    updates_df = read_cleaned(updates, schemas.PRODUCT_UPDATES)
    store = ExportStore.of_catalog(spark, f"{output}/metadata")
    if store.table.version is None:
        store.initialize(read_cleaned(initial, schemas.PRODUCTS))
    store.merge(updates_df)
    DocumentFrequencies(store, f"{output}/document_frequencies", settings).refresh()
    return store
