"""Incremental processing of weekly exports: deduplication, merging and change detection.

An update is a full record with an ``exported_on`` date and a ``record_no``. Conflicts are resolved
by latest export date, then highest record number, so the result does not depend on arrival order.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, desc, lit, struct, when

from shelfloom.functions import measures
from shelfloom.operators.ranking import first_per_group
from shelfloom.operators.review_stats import with_rating_totals
from shelfloom.settings import POPULARITY_SCALE
from shelfloom.skew import HotKeys
from shelfloom.sources.scratch import materialize_with_metric
from shelfloom.sources.versioned import VersionedTable

PRODUCT_KEY = ("parent_asin",)
REVIEW_KEY = ("user_id", "parent_asin", "timestamp")
EXPORT_POSITION = ("exported_on", "record_no")

# Keys are broadcast as 8-byte hashes.
MAX_BROADCAST_KEYS = 2_000_000

_TRACKED_ATTRIBUTES = ("title", "main_category", "store", "price_clean")


def latest_updates(updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest update for each key."""
    return first_per_group(updates, keys, [desc(name) for name in EXPORT_POSITION])


def prune_to_changed_keys(
    changes: DataFrame, table: VersionedTable, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized ``changes`` and the rows of ``table`` they may affect.

    For small change sets, such as a micro-batch, the keys are broadcast to filter the table at scan
    time. The table is shuffled only above the broadcast limit, and its hot keys skip that shuffle.
    """
    changes, n_changes = materialize_with_metric(changes, count("*"))
    if n_changes > MAX_BROADCAST_KEYS:
        existing = table.read()
        changed_keys = changes.select(*keys).distinct()
        return changes, HotKeys.of(existing, *keys).look_up(
            existing, changed_keys, "left_semi"
        )
    return changes, table.read_touched(changes, keys)


def filter_newer_updates(
    updates: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the ``updates`` whose key has no equal or later update in ``existing``.

    Rows from the initial load have a null ``exported_on`` and are superseded by any update, so the
    scan can skip their files.
    """
    position = struct(*EXPORT_POSITION)
    updated = existing.filter(col("exported_on").isNotNull())
    applied = updated.select(*keys, position.alias("applied"))
    is_newer = col("applied").isNull() | (position > col("applied"))
    return (
        updates.join(applied, list(keys), "left")
        .filter(is_newer)
        .select(*updates.columns)
    )


def _null_safe_add(new: Column, old: Column) -> Column:
    return coalesce(new + old, new, old)


def merge_totals(
    deltas: DataFrame,
    table: VersionedTable,
    combiners: Mapping[str, Callable[[Column, Column], Column]] | None = None,
) -> DataFrame:
    """Combine ``deltas`` with the totals in ``table`` and return the new totals for those keys.

    Columns are summed unless ``combiners`` maps them to a function of the new and stored values.
    The stored value is null for a new key.
    """
    if table.version is None:
        return deltas
    keys = table.keys
    deltas, existing = prune_to_changed_keys(deltas, table, keys)
    value_columns = [name for name in deltas.columns if name not in keys]
    previous = existing.select(*keys, struct(*value_columns).alias("stored"))
    totals = [
        (combiners or {})
        .get(name, _null_safe_add)(col(name), col("stored")[name])
        .alias(name)
        for name in value_columns
    ]
    return deltas.join(previous, list(keys), "left").select(*keys, *totals)


def feature_changes(
    products: DataFrame,
    reviews: DataFrame,
    product_updates: DataFrame,
    review_updates: DataFrame,
) -> DataFrame:
    """Return the new feature values of catalog products that the updates insert or change.

    Only affected products are processed. A review redelivered unchanged has a net delta of zero.
    """
    added = latest_updates(review_updates, REVIEW_KEY)
    replaced = HotKeys.of(reviews, *REVIEW_KEY).look_up(reviews, added, "left_semi")
    signed_ratings = added.select("parent_asin", "rating", lit(1).alias("sign")).union(
        replaced.select("parent_asin", "rating", lit(-1))
    )
    deltas = signed_ratings.groupBy("parent_asin").agg(
        *measures.rating_totals(col("sign"))
    )
    attributes = struct(*_TRACKED_ATTRIBUTES)
    affected = (
        latest_updates(product_updates, PRODUCT_KEY)
        .select("parent_asin", attributes.alias("update"))
        .join(
            deltas.toDF("parent_asin", "count_delta", "sum_delta"),
            "parent_asin",
            "full",
        )
        .fillna(0, ["count_delta", "sum_delta"])
        .join(
            products.select("parent_asin", attributes.alias("old")),
            "parent_asin",
            "left",
        )
        .withColumn("new", coalesce("update", "old"))
    )
    old, new = col("old"), col("new")
    has_changed = (
        ~new.eqNullSafe(old) | (col("count_delta") != 0) | (col("sum_delta") != 0)
    )
    old_sum = col("rating_sum")
    return with_rating_totals(
        affected.filter(new.isNotNull() & has_changed), reviews
    ).select(
        "parent_asin",
        when(old.isNull(), "insert").otherwise("update").alias("change_type"),
        "new.*",
        (col("review_count") + col("count_delta")).alias("review_count"),
        ((old_sum + col("sum_delta")) * POPULARITY_SCALE).alias("popularity_score"),
        when(old.isNotNull(), old_sum * POPULARITY_SCALE).alias("old_popularity_score"),
    )
