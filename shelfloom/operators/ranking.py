"""Rank and number rows without shuffling an entire group or table into a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    floor,
    get,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from shelfloom.functions.vectors import array_literal
from shelfloom.skew import HotKeys
from shelfloom.sources.scratch import materialize

SCORE_DECIMALS = 9


def by_score(score_col: str) -> Column:
    """Return a descending sort key, rounded so that floating-point noise does not break ties."""
    return floor(col(score_col) * 10**SCORE_DECIMALS + 0.5).desc()


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with a 1-based ``rank``.

    Spark also applies the limit before the shuffle, so each task emits at most ``k`` rows per
    group regardless of group size.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, keys, order_by, 1).drop("rank")


def number_rows(df: DataFrame, col_name: str) -> DataFrame:
    """Add consecutive 1-based row numbers, following the order of ``df`` if it is sorted.

    Each partition numbers its own rows; only one summary row per partition is collected to
    compute the offsets. The IDs are checkpointed, so losing an executor cannot change them.
    """
    id_cols = {
        "_partition": spark_partition_id(),
        col_name: monotonically_increasing_id(),
    }
    with_ids = materialize(df.withColumns(id_cols))
    stats = sorted(
        with_ids.groupBy("_partition").agg(F.min(col_name), count("*")).collect()
    )
    starts = accumulate((size for _, _, size in stats), initial=1)
    offsets = [0] * (stats[-1][0] + 1 if stats else 1)
    for (partition, min_id, _), start in zip(stats, starts):
        offsets[partition] = start - min_id
    offset = get(array_literal(offsets, "bigint"), col("_partition"))
    return with_ids.withColumn(col_name, col(col_name) + offset).drop("_partition")


def rank_within_groups(
    df: DataFrame, hot: HotKeys, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based ``rank`` within each group defined by ``hot.keys``.

    Non-skewed groups use a window. Hot keys use a distributed sort followed by row numbering.
    """
    rank = row_number().over(Window.partitionBy(*hot.keys).orderBy(*order_by))
    if not hot:
        return df.withColumn("rank", rank)
    numbered = number_rows(
        df.filter(hot.is_hot()).orderBy(*hot.keys, *order_by), "rank"
    )
    # Safe to broadcast: one row per hot key, and the number of hot keys is bounded.
    starts = broadcast(numbered.groupBy(*hot.keys).agg(F.min("rank").alias("_start")))
    ranked = numbered.join(starts, list(hot.keys)).select(
        *df.columns, (col("rank") - col("_start") + 1).cast("int").alias("rank")
    )
    return df.filter(~hot.is_hot()).withColumn("rank", rank).union(ranked)
