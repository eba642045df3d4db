"""Skew-aware joins for keys that account for a large share of the rows.

Adaptive query execution splits a skewed partition only when both join inputs come directly from a
shuffle, which is not the case when one was just aggregated by the same key. These joins handle
hot keys explicitly, either by salting them or by using a broadcast join for their rows. Salts are
derived from row hashes, so they are deterministic across task retries.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    col,
    count,
    desc,
    explode,
    get,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from shelfloom.functions.vectors import array_literal
from shelfloom.sizing import estimated_bytes, get_shuffle_partitions

# Target number of rows per salt bucket. A key with more rows is considered hot.
ROWS_PER_SALT = 50_000

# Only this many of the most frequent keys are collected; any other has a tiny share of the rows.
_MAX_HOT_KEYS = 1000
_SAMPLED_ROWS_PER_SALT = 100
_MAX_SALTS_PER_PARTITION = 4

# Assumed size of a key value, used to skip sampling when a table would fit in one salt bucket.
BYTES_PER_KEY = 32


@dataclass(frozen=True)
class HotKeys:
    """The most frequent values of a join key, as a mapping from key hash to salt count.

    Hot keys only affect data distribution, so a poor estimate never changes a join's result.
    """

    keys: tuple[str, ...]
    salts: Mapping[int, int] = field(default_factory=dict)

    @classmethod
    def of(
        cls, df: DataFrame, *keys: str, rows_per_salt: int | None = None
    ) -> "HotKeys":
        """Estimate which combinations of ``keys`` are hot from a sample of ``df``."""
        return cls._sampled(df, [keys], rows_per_salt or ROWS_PER_SALT)[0]

    @classmethod
    def of_each(cls, df: DataFrame, *keys: str) -> list["HotKeys"]:
        """Estimate hot keys separately for each column in ``keys``, using a single sample."""
        return cls._sampled(df, [(key,) for key in keys], ROWS_PER_SALT)

    @classmethod
    def of_sizes(
        cls,
        group_sizes: DataFrame,
        size: str,
        *keys: str,
        rows_per_salt: int | None = None,
    ) -> "HotKeys":
        """Find hot keys from the ``size`` column of a DataFrame with one row per key."""
        load = col(size) / (rows_per_salt or ROWS_PER_SALT)
        return cls._heaviest(group_sizes.select(lit(0), xxhash64(*keys), load), [keys])[
            0
        ]

    @classmethod
    def _sampled(
        cls, df: DataFrame, key_sets: Sequence[tuple[str, ...]], rows_per_salt: int
    ) -> list["HotKeys"]:
        keys_df = df.select(*chain(*key_sets))
        if (
            estimated_bytes(keys_df)
            <= rows_per_salt * len(keys_df.columns) * BYTES_PER_KEY
        ):
            return [cls(keys) for keys in key_sets]
        fraction = min(1.0, _SAMPLED_ROWS_PER_SALT / rows_per_salt)
        hashes = posexplode(array(*[xxhash64(*keys) for keys in key_sets]))
        sample = keys_df.sample(fraction, seed=0).select(hashes)
        load = count("*") / (fraction * rows_per_salt)
        return cls._heaviest(sample.groupBy(*sample.columns).agg(load), key_sets)

    @classmethod
    def _heaviest(
        cls, loads: DataFrame, key_sets: Sequence[tuple[str, ...]]
    ) -> list["HotKeys"]:
        """Select the hottest keys from rows of (key set index, key hash, salt buckets needed)."""
        hot_df = loads.toDF("key_set", "hash", "load").filter(col("load") > 1)
        max_salts = _MAX_SALTS_PER_PARTITION * get_shuffle_partitions(
            loads.sparkSession
        )
        salts = [{} for _ in key_sets]
        for key_set, key_hash, load in hot_df.orderBy(desc("load")).take(_MAX_HOT_KEYS):
            salts[key_set][key_hash] = min(math.ceil(load), max_salts)
        return list(map(cls, key_sets, salts))

    def __bool__(self) -> bool:
        return bool(self.salts)

    @property
    def salted_keys(self) -> list[str]:
        """The join keys for the outputs of ``scatter`` and ``replicate``."""
        return [*self.keys, "_salt"] if self else list(self.keys)

    def is_hot(self) -> Column:
        """Return a predicate that matches rows with a hot key."""
        return xxhash64(*self.keys).isin(list(self.salts))

    def salt(self, *salt_by: str) -> Column:
        """Return a salt hashed from the ``salt_by`` columns for hot keys, and 0 otherwise."""
        return pmod(xxhash64(*salt_by), self._n_salts()).cast("int") if self else lit(0)

    def scatter(self, df: DataFrame, *salt_by: str) -> DataFrame:
        """Add a ``_salt`` column if there are any hot keys."""
        return df.withColumn("_salt", self.salt(*salt_by)) if self else df

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each hot-key row once per ``_salt`` value."""
        if not self:
            return df
        return df.withColumn("_salt", explode(sequence(lit(0), self._n_salts() - 1)))

    def join(
        self,
        left: DataFrame,
        right: DataFrame,
        salt_by: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Run ``left.join(right, keys, how)`` as a salted inner, left, semi or anti join.

        The ``salt_by`` columns must vary within a hot key, so aggregate duplicate rows first.
        """
        salted = self.scatter(left, *salt_by)
        return salted.join(self.replicate(right), self.salted_keys, how).drop("_salt")

    def look_up(
        self, df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join a materialized ``df`` to a ``lookup_df`` that has one row per key.

        Only the lookup rows for hot keys are broadcast, which bounds the broadcast size. Hot rows
        are joined without a shuffle, so even exact duplicates stay spread across partitions.
        """
        keys = list(self.keys)
        if not self:
            return df.join(lookup_df, keys, how)
        is_hot = self.is_hot()
        hot_joined = df.filter(is_hot).join(
            broadcast(lookup_df.filter(is_hot)), keys, how
        )
        return df.filter(~is_hot).join(lookup_df, keys, how).union(hot_joined)

    def multiplying_join(
        self,
        left: DataFrame,
        right: DataFrame,
        salt_by: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Run a salted many-to-many join for keys that are hot on both sides.

        Spark sizes tasks by their input, which is a poor predictor of this join's output, so the
        salted rows are repartitioned into a fixed number of partitions.
        """
        salted = self.scatter(left, *salt_by)
        if self:
            n_partitions = get_shuffle_partitions(left.sparkSession)
            salted = salted.repartition(n_partitions, *self.salted_keys)
        return salted.join(self.replicate(right), self.salted_keys, how).drop("_salt")

    def _n_salts(self) -> Column:
        hashes = array_literal(list(self.salts), "bigint")
        position = array_position(hashes, xxhash64(*self.keys)).cast("int")
        counts = array_literal(list(self.salts.values()), "int")
        return when(self.is_hot(), get(counts, position - 1)).otherwise(1)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Detect hot keys in ``left``, which should be cheap to scan, and run a salted join."""
    return HotKeys.of(left, *keys).join(left, right, salt_by, how)
