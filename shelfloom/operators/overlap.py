"""Item co-occurrence in reviews: item neighbours, frequent itemsets and recommendations.

A user's *basket* is the set of products they reviewed. Counting co-occurrences with a self-join is
quadratic in basket size, so only small baskets are counted that way. The products of the remaining
*heavy* users are hashed into blocks, and each *tile* receives their item lists for two blocks. It
counts all pairs at once, adds the partial counts from small baskets, and emits only the pairs that
can appear in the result. Tiles exist only where a heavy user has products. All counts are exact.
"""

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    inline,
    isnotnull,
    lit,
    pmod,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfloom.functions.overlap_tiles import Tile
from shelfloom.operators.ranking import SCORE_DECIMALS, by_score, top_per_group
from shelfloom.operators.review_stats import USER_PRODUCT_KEY, reviewed_pairs
from shelfloom.sizing import compute_num_partitions
from shelfloom.skew import HotKeys
from shelfloom.sources.scratch import (
    materialize,
    materialize_as_table,
    materialize_with_metric,
)

# Users whose basket exceeds this size are treated as heavy users.
LARGE_BASKET = 256
BLOCK_PRODUCTS = 1500

_MIN_PARTITION_PAIRS = 2000
# An item is a product with its distinct user count. Items sort by ascending frequency.
_ITEM = "struct<audience: bigint, parent_asin: string>"
_TILE_OUTPUT = (
    f"shared array<{_ITEM}>, first {_ITEM}, second {_ITEM}, n_users bigint, "
    f"user_id string, items array<{_ITEM}>"
)
_COUNT_COLUMNS = ["shared", "first", "second", "n_users"]


@dataclass(frozen=True)
class _Baskets:
    """Conditional baskets: each user's remaining items for the itemset prefix in ``shared``.

    ``small`` has a row per user and ``item``, and ``heavy`` one per user and block of ``items``.
    """

    small: DataFrame
    heavy: DataFrame | None
    n_baskets: int
    n_blocks: int
    n_tasks: int

    @classmethod
    def of(cls, reviews: DataFrame, min_users: int) -> "_Baskets":
        """Build baskets from the products that have at least ``min_users`` reviewers.

        ``is_tiled`` flags products reviewed by at least one heavy user.
        """
        pairs, n_pairs = materialize_with_metric(reviewed_pairs(reviews), F.count("*"))
        is_heavy = col("count") > LARGE_BASKET
        basket_sizes, (n_baskets, n_heavy) = materialize_with_metric(
            pairs.groupBy("user_id").count(), struct(F.count("*"), count_if(is_heavy))
        )
        hot_users, hot_products = HotKeys.of_each(pairs, *USER_PRODUCT_KEY)
        if n_heavy:
            pairs = hot_users.look_up(
                pairs, basket_sizes.where(is_heavy), "left"
            ).fillna(0, "count")
        else:
            pairs = pairs.withColumn("count", lit(0))
        products = pairs.groupBy("parent_asin").agg(
            F.count("*").alias("audience"), count_if(is_heavy).alias("n_heavy")
        )
        frequent_products = products.where(col("audience") >= min_users)
        items = hot_products.join(pairs, frequent_products, ["user_id"]).withColumns(
            {
                "shared": array().cast(f"array<{_ITEM}>"),
                "item": struct("audience", "parent_asin"),
                "is_tiled": col("n_heavy") > 0,
            }
        )
        items, n_tiled = materialize_with_metric(
            items, F.sum(when(is_heavy, 1 / col("n_heavy")))
        )
        n_blocks = math.ceil(round(n_tiled or 0) / BLOCK_PRODUCTS)
        blocks = items.where(is_heavy).groupBy(
            "user_id", "shared", _block(col("item"), n_blocks)
        )
        heavy = blocks.agg(collect_list("item").alias("items")) if n_blocks else None
        small = items.where(~is_heavy).select("user_id", "shared", "item", "is_tiled")
        n_tasks = compute_num_partitions(
            reviews.sparkSession, n_pairs, _MIN_PARTITION_PAIRS
        )
        return cls(small, heavy, n_baskets, n_blocks, n_tasks)

    def small_pairs(self) -> DataFrame:
        """Return the item pairs in each small basket, with the less frequent item as ``first``."""
        keys = ["user_id", "shared"]
        # The self-join fans out, so its parallelism must not be based on the input size.
        df = self.small.repartition(self.n_tasks, *keys)
        pairs = df.toDF(*keys, "first", "both").join(
            df.toDF(*keys, "second", "is_tiled"), keys
        )
        ordered = pairs.where(col("first") < col("second"))
        return ordered.withColumn("is_tiled", col("both") & col("is_tiled")).drop(
            "both"
        )

    def count(
        self, tile_fn: Callable[[Tile], Iterable[pa.Table]], both_ways: bool = False
    ) -> tuple[DataFrame, DataFrame]:
        """Return the pair counts unaffected by heavy users and the ``tile_fn`` output of all tiles.

        Unless ``both_ways`` is set, only pairs with the less frequent item first are fully counted.
        """
        pairs = self.small_pairs().groupBy("shared", "first", "second", "is_tiled")
        counts = pairs.agg(F.count("*").alias("n_users"))
        if both_ways:
            mirror_expr = "inline(array(struct(first, second), struct(second AS first, first AS second)))"
            counts = counts.selectExpr("shared", mirror_expr, "is_tiled", "n_users")
        if self.heavy is None:
            return counts.select(_COUNT_COLUMNS), counts.limit(0).to(
                StructType.fromDDL(_TILE_OUTPUT)
            )
        schema = to_arrow_schema(StructType.fromDDL(_TILE_OUTPUT))

        def count_tile(rows: pa.Table) -> pa.Table:
            tables = [schema.remove(0).empty_table(), *tile_fn(Tile(rows))]
            result = pa.concat_tables(tables, promote_options="permissive")
            prefix = rows["shared"].take(pa.repeat(0, len(result)))
            return result.add_column(0, "shared", prefix).cast(schema)

        partial_counts = counts.where("is_tiled").select(
            "shared",
            array("first").alias("left"),
            array("second").alias("right"),
            "n_users",
        )
        blocks = {
            f"{s}_block": _block(col(s)[0], self.n_blocks) for s in ("left", "right")
        }
        keys = ["user_id", "shared"]
        left, right = (
            self.heavy.select(*keys, col("items").alias(s)) for s in ("left", "right")
        )
        tile_input = left.join(right, keys).unionByName(
            partial_counts, allowMissingColumns=True
        )
        partitioned = tile_input.withColumns(blocks).repartition(
            self.n_tasks, "shared", *blocks
        )
        tile_output = partitioned.groupBy("shared", *blocks).applyInArrow(
            count_tile, _TILE_OUTPUT
        )
        return counts.where(~col("is_tiled")).select(_COUNT_COLUMNS), tile_output

    def extending(
        self, frequent_pairs: DataFrame, tile_output: DataFrame
    ) -> "_Baskets":
        """Build the next level's baskets, appending each frequent pair's first item to the prefix.

        Small baskets are matched by hash. A collision can retain an infrequent pair, which is
        harmless because none of its supersets can be frequent.
        """
        prefix = array_append("shared", col("first")).alias("shared")
        digest = xxhash64("shared", "first", "second").alias("digest")
        digests = frequent_pairs.select(digest, "n_users")
        matched_pairs = HotKeys.of_sizes(digests, "n_users", "digest").join(
            self.small_pairs().select("*", digest), digests, ["user_id"], "semi"
        )
        small = matched_pairs.select(
            "user_id", prefix, col("second").alias("item"), "is_tiled"
        )
        heavy = tile_output.where(isnotnull("user_id")).select(
            "user_id", prefix, "items"
        )
        return replace(
            self, small=materialize(small), heavy=heavy if self.n_blocks else None
        )


def _block(item: Column, n_blocks: int) -> Column:
    return pmod(xxhash64(item["parent_asin"]), lit(max(n_blocks, 1)))


def find_item_neighbours(
    reviews: DataFrame, k: int = 10, min_users: int = 2
) -> DataFrame:
    """Return each product's top ``k`` neighbours by cosine ``similarity`` of reviewer sets."""
    untiled, nearest = _Baskets.of(reviews, min_users).count(
        lambda tile: [tile.nearest(k, min_users, SCORE_DECIMALS)], both_ways=True
    )
    first = col("first")
    second = col("second")
    n_users = col("n_users")
    pairs = untiled.where(n_users >= min_users).union(nearest.select(_COUNT_COLUMNS))
    scored = pairs.select(
        first.parent_asin.alias("parent_asin"),
        second.parent_asin.alias("neighbour"),
        n_users.alias("common_users"),
        (n_users / sqrt(first.audience.cast("double") * second.audience)).alias(
            "similarity"
        ),
    )
    top_k = top_per_group(
        scored, ["parent_asin"], [by_score("similarity"), "neighbour"], k
    )
    return top_k.select(
        "parent_asin", "rank", "neighbour", "common_users", "similarity"
    )


def find_frequent_itemsets(
    reviews: DataFrame, min_users: int = 5, max_size: int = 3
) -> DataFrame:
    """Return all itemsets of size 2 to ``max_size`` in at least ``min_users`` baskets, with lift.

    Itemsets grow one product at a time, least frequent first. Only frequent itemsets are extended.
    """
    baskets = _Baskets.of(reviews, min_users)
    levels = []

    def filter_frequent(untiled: DataFrame, tile_output: DataFrame) -> DataFrame:
        return untiled.union(tile_output.select(_COUNT_COLUMNS)).where(
            col("n_users") >= min_users
        )

    for _ in range(2, max_size):
        untiled, tile_output = baskets.count(
            lambda tile: [tile.frequent(min_users), *tile.holdings(min_users)]
        )
        tile_output = materialize_as_table(tile_output)
        levels.append(materialize_as_table(filter_frequent(untiled, tile_output)))
        baskets = baskets.extending(levels[-1], tile_output)
    levels.append(
        filter_frequent(*baskets.count(lambda tile: [tile.frequent(min_users)]))
    )

    items = concat("shared", array("first", "second"))
    n_baskets = baskets.n_baskets
    expected_support = aggregate(
        items, lit(1.0), lambda acc, x: acc * (x.audience / n_baskets)
    )
    lift = col("n_users") / n_baskets / expected_support
    itemset = sort_array(items.parent_asin).alias("bundle")
    return reduce(DataFrame.union, levels).select(
        itemset, "n_users", lift.alias("lift")
    )


def recommend_from_neighbours(
    reviews: DataFrame, neighbours: DataFrame, k: int = 10
) -> DataFrame:
    """Return each user's top ``k`` unreviewed products by total similarity to their basket.

    ``neighbours`` comes from ``find_item_neighbours``, so each product's list is short.
    """
    neighbour_lists = neighbours.groupBy("parent_asin").agg(
        collect_list(struct("neighbour", "similarity")).alias("votes")
    )
    # Each reviewed product also emits itself with a null similarity, so it is filtered out below.
    marker = array(
        struct(
            col("parent_asin").alias("neighbour"),
            lit(None).cast("double").alias("similarity"),
        )
    )
    votes = inline(coalesce(concat("votes", marker), marker)).alias(
        "parent_asin", "similarity"
    )
    candidates = (
        HotKeys.of(reviews, "parent_asin")
        .join(reviewed_pairs(reviews), neighbour_lists, ["user_id"], "left")
        .select("user_id", votes)
        .groupBy(*USER_PRODUCT_KEY)
        .agg(
            F.sum("similarity").alias("score"),
            F.count("similarity").alias("n_sources"),
            bool_or(col("similarity").isNull()).alias("is_reviewed"),
        )
        .where(~col("is_reviewed"))
    )
    top_k = top_per_group(
        candidates, ["user_id"], [by_score("score"), "parent_asin"], k
    )
    return top_k.select("user_id", "rank", "parent_asin", "score", "n_sources")
