"""Date conversion from epoch milliseconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    convert_timezone,
    date_from_unix_date,
    lit,
    timestamp_add,
    when,
)

_MILLIS_PER_DAY = 86_400_000

# Spark timestamps overflow slightly above this many milliseconds.
_MAX_MILLIS = 9 * 10**15


def review_date(timestamp: Column, time_zone: str = "UTC") -> Column:
    """Return the date of ``timestamp`` in ``time_zone``, or 1970-01-01 if null or not positive.

    Values beyond the supported date range return null.
    """
    if time_zone == "UTC":
        days = call_function("div", timestamp, lit(_MILLIS_PER_DAY))
        date = date_from_unix_date(days.try_cast("int"))
    else:
        epoch = lit("1970-01-01 00:00:00").cast("timestamp_ntz")
        utc_ts = timestamp_add(
            "MILLISECOND", when(timestamp < _MAX_MILLIS, timestamp), epoch
        )
        date = convert_timezone(lit("UTC"), lit(time_zone), utc_ts).cast("date")
    return when(timestamp > 0, date).otherwise(date_from_unix_date(lit(0)))
