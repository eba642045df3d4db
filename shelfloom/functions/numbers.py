"""Numeric conversions that never raise on invalid input, regardless of ANSI mode."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, when

# Decimal notation only: a plain cast would also accept "NaN", "inf", "5f" and hexadecimal.
_DECIMAL_NOTATION = r"^\s*[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\s*$"


def _to_double(text: Column) -> Column:
    return when(text.rlike(_DECIMAL_NOTATION), text.try_cast("double"))


def to_float(text: Column) -> Column:
    """Parse a decimal string as a 32-bit float; infinite on overflow, null for invalid input."""
    return _to_double(text).cast("float")


def to_finite_float(text: Column) -> Column:
    """Parse like ``to_float``, but return null on overflow."""
    return when(F.abs(text.try_cast("float")) < math.inf, to_float(text))


def to_integer(text: Column, integer_type: str) -> Column:
    """Parse a decimal string and truncate it to an integer; null for invalid input or overflow."""
    number = _to_double(text)
    # The cast alone would clamp 2^63 to the maximum integer.
    truncated = when(F.abs(number) < 2.0**63, number.try_cast(integer_type))
    return coalesce(text.try_cast(integer_type), truncated)


def clip(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` between ``low`` and ``high``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)
