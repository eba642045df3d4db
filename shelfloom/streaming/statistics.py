"""Streaming statistics over cleaned reviews, independent of batching and arrival order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    date_sub,
    explode,
    sort_array,
    struct,
)

from shelfloom.functions import measures
from shelfloom.operators.categories import category_totals
from shelfloom.operators.changes import merge_totals
from shelfloom.operators.ranking import top_per_group
from shelfloom.operators.review_stats import (
    USER_PRODUCT_KEY,
    product_review_stats,
    rating_totals,
)
from shelfloom.settings import DEFAULTS, Settings
from shelfloom.sources.scratch import materialize_as_table
from shelfloom.sources.versioned import DELETED
from shelfloom.streaming.sinks import LiveTable


class LiveProductStats(LiveTable):
    """Review statistics and popularity per product."""

    keys = ("parent_asin",)

    def __init__(
        self, spark: SparkSession, path: str, settings: Settings = DEFAULTS
    ) -> None:
        super().__init__(spark, path)
        self.settings = settings

    def prepare(self, stream: DataFrame) -> DataFrame:
        statistics = product_review_stats(stream, self.settings)
        return statistics.select("*", measures.popularity(self.settings))


class LiveRatingBursts(LiveTable):
    """Bursts of low ratings per product, over windows of ``days`` days that slide by one day.

    A window is flagged when at least ``min_low`` ratings are at or below ``low_rating`` and they
    make up at least ``min_share`` of its reviews. Late positive reviews can clear the flag.
    """

    keys = ("parent_asin", "window_start")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        days: int = 3,
        low_rating: float = 2.0,
        min_low: int = 5,
        min_share: float = 0.5,
    ) -> None:
        super().__init__(spark, path)
        self.days = days
        self.low_rating = low_rating
        self.min_low = min_low
        self.min_share = min_share

    def prepare(self, stream: DataFrame) -> DataFrame:
        window_starts = array(
            *[date_sub("review_date", offset) for offset in range(self.days)]
        )
        windows = (
            stream.filter(col("timestamp") > 0)
            .withColumn("window_start", explode(window_starts))
            .groupBy(*self.keys)
            .agg(
                count("*").alias("review_count"),
                count_if(col("rating") <= self.low_rating).alias("low_count"),
            )
        )
        # low_count never decreases, so a window below the minimum has no stored row to delete.
        return windows.filter(col("low_count") >= self.min_low).withColumn(
            DELETED, col("low_count") < col("review_count") * self.min_share
        )


class LiveCategoryDaily(LiveTable):
    """Review volume and ratings per day and category. Late reviews update past days.

    Each micro-batch is aggregated by product and day before the catalog join. Joining inside the
    streaming query would send every review of a hot product to one task. The catalog is read once
    and materialized as a product-to-category lookup table.
    """

    keys = ("review_date", "category")
    is_looked_up = True

    def __init__(self, spark: SparkSession, path: str, products: DataFrame) -> None:
        super().__init__(spark, path)
        self.products = materialize_as_table(
            products.select("parent_asin", "main_category")
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            "parent_asin", "review_date", "rating", "verified_purchase"
        )

    def changed_rows(self, batch: DataFrame, batch_id: int) -> DataFrame:
        return merge_totals(
            category_totals(batch, self.products, "review_date"), self.table
        )

    def read(self) -> DataFrame:
        avg_rating = measures.mean_rating().alias("avg_rating")
        return self.table.read().select(
            *self.keys, "review_count", avg_rating, "n_verified"
        )


class LiveUserFeatures(LiveTable):
    """Each user's statistics and ``n_recent`` most recently reviewed products.

    Only those products are stored. An evicted product can re-enter the list only through a newer
    review, whose timestamp is enough to rank it.
    """

    keys = ("user_id",)
    is_looked_up = True

    def __init__(self, spark: SparkSession, path: str, n_recent: int = 10) -> None:
        super().__init__(spark, path)
        self.n_recent = n_recent

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*USER_PRODUCT_KEY, "rating", "timestamp").fillna(
            0, "timestamp"
        )

    def changed_rows(self, batch: DataFrame, batch_id: int) -> DataFrame:
        # Bitwise NOT reverses the sort order of timestamps and, unlike negation, cannot overflow.
        visits = batch.groupBy(*USER_PRODUCT_KEY).agg(
            bitwise_not(F.max("timestamp")).alias("age")
        )
        recent = (
            top_per_group(visits, self.keys, ["age", "parent_asin"], self.n_recent)
            .groupBy(*self.keys)
            .agg(sort_array(collect_list(struct("age", "parent_asin"))).alias("recent"))
        )
        deltas = rating_totals(batch, *self.keys).join(recent, list(self.keys))
        return merge_totals(deltas, self.table, {"recent": self._merge_recent})

    def _merge_recent(self, new: Column, old: Column) -> Column:
        merged = sort_array(coalesce(concat(new, old), new))
        deduplicated = F.filter(
            merged,
            lambda x, i: array_position(merged.parent_asin, x.parent_asin) == i + 1,
        )
        return F.slice(deduplicated, 1, self.n_recent)

    def read(self) -> DataFrame:
        recent = col("recent")
        return self.table.read().select(
            *self.keys,
            *measures.user_statistics(),
            bitwise_not(recent[0].age).alias("last_timestamp"),
            recent.parent_asin.alias("recent_products"),
        )
