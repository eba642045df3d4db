"""Arrays and MLlib's sparse vectors in built-in expressions, which never make a vector dense."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    arrays_zip,
    from_json,
    inline,
    lit,
    unwrap_udt,
    zip_with,
)


def stored_indices(vector: str) -> Column:
    """The ascending positions that a sparse vector stores, explicit zeros included."""
    return unwrap_udt(vector)["indices"]


def stored_values(vector: str) -> Column:
    """The values at ``stored_buckets``."""
    return unwrap_udt(vector)["values"]


def nonzero_indices(vector: str) -> Column:
    """The ascending positions at which a sparse vector is not zero."""
    return F.filter(
        stored_indices(vector), lambda _, index: stored_values(vector)[index] != 0
    )


def nonzero_values(vector: str) -> Column:
    """The values at ``nonzero_buckets``."""
    return array_remove(stored_values(vector), 0.0)


def entries(vector: str) -> Column:
    """A generator of one ``(bucket, weight)`` row for every stored position."""
    pairs = arrays_zip(stored_indices(vector), stored_values(vector))
    return inline(pairs).alias("bucket", "weight")


def array_literal(values: list, element_type: str) -> Column:
    """A constant array that reaches the JVM in one call; ``lit`` takes several per element."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def array_sum(values: Column) -> Column:
    """The sum of an array of doubles."""
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def dot(left: Column, right: Column) -> Column:
    """The dot product of two numeric arrays of equal length."""
    return array_sum(zip_with(left, right, lambda a, b: a.cast("double") * b))
