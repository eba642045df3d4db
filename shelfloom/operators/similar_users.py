"""An exact set-similarity join over the products that users reviewed.

It uses prefix and position filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection", 2008). With products sorted by ascending frequency, two similar sets must share a
product in their prefixes. Best sellers sort last, which avoids pairing up all of their reviewers.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_xor,
    call_function,
    ceil,
    col,
    count,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    struct,
)

from shelfloom.operators.review_stats import USER_PRODUCT_KEY, reviewed_pairs
from shelfloom.skew import HotKeys
from shelfloom.sources.scratch import materialize

# The self-join is quadratic in the users per prefix product, so the salting threshold is low.
USERS_PER_SALT = 1000
_SIGNATURE_WORDS = 2


def similar_users(
    reviews: DataFrame, threshold: float = 0.5, min_products: int = 5
) -> DataFrame:
    """Find user pairs with at least ``min_products`` each and ``jaccard`` >= ``threshold``."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    pairs = materialize(reviewed_pairs(reviews))
    hot_users, hot_products = HotKeys.of_each(pairs, *USER_PRODUCT_KEY)
    members = _ordered_members(pairs, hot_users, hot_products, min_products)
    candidates = _candidate_pairs(members, threshold, min_products)

    other_pairs = pairs.withColumnRenamed("user_id", "other")
    overlap_counts = (
        hot_users.join(pairs, candidates, ["parent_asin"])
        .join(other_pairs, ["other", "parent_asin"])
        .groupBy("user_id", "other", "total_size")
        .agg(count("*").alias("common_products"))
    )
    jaccard = col("common_products") / (col("total_size") - col("common_products"))
    return overlap_counts.filter(jaccard >= threshold).select(
        least("user_id", "other").alias("user_a"),
        greatest("user_id", "other").alias("user_b"),
        "common_products",
        jaccard.alias("jaccard"),
    )


def _ordered_members(
    pairs: DataFrame, hot_users: HotKeys, hot_products: HotKeys, min_products: int
) -> DataFrame:
    """Return each user's products with the set's ``size``, bitmap ``signature`` and ``left``.

    ``left`` is the suffix length, including the current product. A hot user's products are ranked
    per salt, which overestimates it; this admits extra candidates but causes no false negatives.
    """

    def build_signature_word(seed: int) -> Column:
        bit_index = pmod(F.hash("parent_asin", lit(seed)), lit(64))
        return bit_xor(call_function("shiftleft", lit(1).cast("bigint"), bit_index))

    signature = array(*map(build_signature_word, range(_SIGNATURE_WORDS)))
    sets = pairs.groupBy("user_id").agg(
        count("*").alias("size"), signature.alias("signature")
    )
    product_frequencies = pairs.groupBy("parent_asin").agg(count("*").alias("audience"))
    members = hot_users.join(
        hot_products.join(pairs, product_frequencies, ["user_id"]),
        sets.filter(col("size") >= min_products),
        ["parent_asin"],
    )
    rank_window = Window.partitionBy(*hot_users.salted_keys).orderBy(
        "audience", "parent_asin"
    )
    suffix_length = col("size") - row_number().over(rank_window) + 1
    return hot_users.scatter(members, "parent_asin").select(
        *USER_PRODUCT_KEY, "size", "signature", suffix_length.alias("left")
    )


def _candidate_pairs(
    members: DataFrame, threshold: float, min_products: int
) -> DataFrame:
    """Return the pairs of ``user_id`` (the smaller set) and ``other`` that pass all filters."""

    def min_overlap(total_size: Column) -> Column:
        return ceil(total_size * (threshold / (1 + threshold)) - 1e-6)

    size = col("size")
    suffix_length = col("left")
    other = col("other")
    min_other_size = greatest(size * threshold, lit(min_products))
    prefixes = materialize(
        members.filter(suffix_length >= min_overlap(size + min_other_size))
    )
    smaller_set_prefixes = prefixes.filter(suffix_length >= min_overlap(size * 2))
    larger_set_prefixes = prefixes.select(
        "parent_asin", struct("user_id", "size", "signature", "left").alias("other")
    )
    hot_products = HotKeys.of(prefixes, "parent_asin", rows_per_salt=USERS_PER_SALT)

    total_size = size + other["size"]
    required_overlap = min_overlap(total_size)
    # Each product in the symmetric difference flips at most one bit of a signature word.
    hamming_distances = [
        bit_count(col("signature")[i].bitwiseXOR(other.signature[i]))
        for i in range(_SIGNATURE_WORDS)
    ]
    return (
        hot_products.multiplying_join(
            smaller_set_prefixes, larger_set_prefixes, ["user_id"]
        )
        .filter(struct(size, "user_id") < struct("other.size", "other.user_id"))
        .filter(least(suffix_length, other.left) >= required_overlap)
        .filter(greatest(*hamming_distances) <= total_size - required_overlap * 2)
        .select("user_id", other.user_id.alias("other"), total_size.alias("total_size"))
        .distinct()
    )
