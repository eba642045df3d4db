"""Offline evaluation of recommendations against held-out reviews."""

import math
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    element_at,
    inline,
    least,
    lit,
    log2,
    struct,
    when,
)

from shelfloom.operators.review_stats import (
    USER_PRODUCT_KEY,
    filter_by_users,
    split_by_time,
)
from shelfloom.settings import HOLDOUT_START
from shelfloom.sources.scratch import materialize

CUTOFFS = (5, 10, 20)


def backtest(
    reviews: DataFrame,
    recommend: Callable[[DataFrame, DataFrame, int], DataFrame],
    holdout_start: int = HOLDOUT_START,
    cutoffs: Sequence[int] = CUTOFFS,
) -> DataFrame:
    """Compute ``ranking_metrics`` for a recommender trained on reviews before ``holdout_start``.

    ``recommend`` receives the training reviews, the training user-product pairs of users who also
    appear in the holdout set, and the number of recommendations to generate for each of those users.
    """
    train, holdout = split_by_time(reviews, holdout_start)
    histories = materialize(filter_by_users(train.select(*USER_PRODUCT_KEY), holdout))
    return ranking_metrics(
        recommend(train, histories, max(cutoffs)), histories, holdout, cutoffs
    )


def ranking_metrics(
    recommendations: DataFrame,
    train: DataFrame,
    holdout: DataFrame,
    cutoffs: Sequence[int] = CUTOFFS,
) -> DataFrame:
    """Compute hit rate, precision, recall and NDCG for ``recommendations`` at each cutoff ``k``.

    ``recommendations`` has ``user_id``, ``parent_asin`` and ``rank``. A user's targets are the
    products they reviewed in ``holdout`` but not in ``train``. Metrics are averaged over all users
    with training reviews and targets, including those without recommendations, and are null if no
    user qualifies.
    """
    combined = (
        train.select(*USER_PRODUCT_KEY, lit(True).alias("is_past"))
        .union(holdout.select(*USER_PRODUCT_KEY, lit(False)))
        .unionByName(
            recommendations.select(*USER_PRODUCT_KEY, "rank"), allowMissingColumns=True
        )
    )
    pairs = combined.groupBy(*USER_PRODUCT_KEY).agg(
        F.max("is_past").alias("is_past"), F.min("rank").alias("rank")
    )
    is_target = ~col("is_past")
    rank = col("rank")
    n_targets = col("n_targets")
    discounted_gain = 1 / log2(rank + 1)
    user_stats = pairs.groupBy("user_id").agg(
        F.max("is_past").alias("has_past"),
        count_if(is_target).alias("n_targets"),
        *[count_if(is_target & (rank <= k)).alias(f"hits_{k}") for k in cutoffs],
        *[
            F.sum(when(is_target & (rank <= k), discounted_gain).otherwise(0.0)).alias(
                f"gain_{k}"
            )
            for k in cutoffs
        ],
    )

    def metrics_at_k(k: int) -> Column:
        hits = col(f"hits_{k}")
        ideal_dcgs = list(
            accumulate(1 / math.log2(position + 1) for position in range(1, k + 1))
        )
        ideal_dcg = element_at(lit(ideal_dcgs), least(n_targets, lit(k)).cast("int"))
        return struct(
            lit(k).alias("k"),
            count("*").alias("n_users"),
            avg((hits > 0).cast("double")).alias("hit_rate"),
            avg(hits / k).alias("mean_precision"),
            avg(hits / n_targets).alias("mean_recall"),
            avg(col(f"gain_{k}") / ideal_dcg).alias("ndcg"),
        )

    eligible_users = user_stats.filter(col("has_past") & (n_targets > 0))
    return eligible_users.agg(array(*map(metrics_at_k, cutoffs)).alias("means")).select(
        inline("means")
    )
