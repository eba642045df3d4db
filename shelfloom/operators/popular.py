"""Popularity-based recommendations."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    bit_or,
    bool_or,
    broadcast,
    call_function,
    col,
    count,
    desc,
    explode,
    get,
    getbit,
    least,
    lit,
    posexplode,
    sequence,
    when,
)

from shelfloom.functions.measures import popularity_from_totals
from shelfloom.operators.ranking import number_rows, top_per_group
from shelfloom.operators.review_stats import filter_by_users, reviewed_pairs
from shelfloom.sources.scratch import materialize, materialize_with_metric

# Number of top-ranked products tracked in each user's bitset.
HEAD_SIZE = 256
_WORD_BITS = 64


def recommend_popular_unseen(
    products: DataFrame, reviews: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` unreviewed ``products`` by ``rating_sum`` for each user in ``reviews``.

    The top ``HEAD_SIZE`` products are broadcast, which covers nearly all users. Users who have
    reviewed too many of them fall back to the full ranking, so results are always exact.
    """
    ranking = products.select("parent_asin", "rating_sum").orderBy(
        desc("rating_sum"), "parent_asin"
    )
    head_table = ranking.limit(HEAD_SIZE).toArrow()
    head_table = head_table.append_column(
        "place", pa.array(range(len(head_table)), pa.int32())
    )
    head = broadcast(products.sparkSession.createDataFrame(head_table))

    users = (
        reviews.join(head, "parent_asin", "left")
        .groupBy("user_id")
        .agg(_seen_ranks_bitset())
    )
    depth = aggregate("seen", lit(k), lambda acc, word: acc + bit_count(word))
    needs_fallback = (depth > HEAD_SIZE) & lit(len(head_table) == HEAD_SIZE)
    users, any_needs_fallback = materialize_with_metric(users, bool_or(needs_fallback))

    candidate_ranks = sequence(lit(0), least(depth, lit(HEAD_SIZE)) - 1)
    unseen_ranks = F.slice(F.filter(candidate_ranks, _is_unseen), 1, k)
    recommendations = (
        users.filter(~needs_fallback)
        .select("user_id", posexplode(unseen_ranks).alias("position", "place"))
        .join(head, "place")
        .select(
            "user_id", (col("position") + 1).alias("rank"), "parent_asin", "rating_sum"
        )
    )
    if any_needs_fallback:
        fallback = _recommend_from_full_ranking(
            ranking, reviews, users.filter(needs_fallback), k
        )
        recommendations = recommendations.union(
            fallback.select(*recommendations.columns)
        )
    return recommendations.select(
        "user_id", "rank", "parent_asin", popularity_from_totals()
    )


def _seen_ranks_bitset() -> Column:
    """Aggregate a user's ``place`` values into a fixed-size bitset."""
    place = col("place")
    bit = call_function("shiftleft", lit(1).cast("bigint"), place % _WORD_BITS)
    words = [
        bit_or(when(place.between(offset, offset + _WORD_BITS - 1), bit).otherwise(0))
        for offset in range(0, HEAD_SIZE, _WORD_BITS)
    ]
    return array(*words).alias("seen")


def _is_unseen(place: Column) -> Column:
    return (
        getbit(get("seen", (place / _WORD_BITS).cast("int")), place % _WORD_BITS) == 0
    )


def _recommend_from_full_ranking(
    ranking: DataFrame, reviews: DataFrame, users: DataFrame, k: int
) -> DataFrame:
    """Return each user's top ``k`` unreviewed products from the full ranking.

    For a user who reviewed n products, only the first n + ``k`` ranks need to be checked.
    """
    ranked = number_rows(ranking, "place")
    # Each of these users has hundreds of products, so there are too few of them to skew a join.
    pairs = reviewed_pairs(filter_by_users(reviews, users))
    seen_ranks = materialize(
        pairs.join(ranked, "parent_asin", "left").select("user_id", "place")
    )
    # Generate candidate ranks in blocks to distribute long ranges across tasks.
    start, depth = col("start"), col("depth")
    blocks = (
        seen_ranks.groupBy("user_id")
        .agg((count("place") + k).alias("depth"))
        .withColumn("start", explode(sequence(lit(1), depth, lit(HEAD_SIZE))))
        .repartition("user_id", "start")
    )
    block_ranks = sequence(start, least(start + HEAD_SIZE - 1, depth))
    candidate_ranks = blocks.select("user_id", explode(block_ranks).alias("place"))
    unseen_ranks = candidate_ranks.join(seen_ranks, ["user_id", "place"], "left_anti")
    return top_per_group(unseen_ranks, ["user_id"], ["place"], k).join(ranked, "place")
