"""Parse JSON values as text while preserving their JSON type.

Spark's variant parser rejects documents with duplicate keys at any depth, and its string parser
does not record whether ``12.5`` was quoted. Raw exports do contain duplicate keys, and quoting
determines whether a record is valid, so every string is prefixed with a marker before parsing.
The resulting *marked value* is SQL null for a missing key, the marker followed by the unescaped
content for a string, and JSON text for anything else.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    element_at,
    from_json,
    lit,
    map_keys,
    map_values,
    regexp_replace,
    replace,
    reverse,
    substr,
    transform,
    when,
)

JSON_TYPES = ("null", "string", "number", "boolean", "array", "object")

# A space is safe after any quote: content after an opening quote, ignored after a closing one.
_STRING_MARKER = " "
_MARKED_STRING = rf'"{_STRING_MARKER}((?:[^"\\]++|\\.)*+)"'


def is_blank(line: Column) -> Column:
    """Return whether a line is empty or contains only whitespace."""
    return ~line.rlike(r"\S")


def mark_strings(json: Column) -> Column:
    """Prefix every key and string in the JSON text with the marker.

    Escaped backslashes and quotes first become Unicode escapes, so only delimiting quotes remain.
    """
    for old, new in (
        (r"\\", r"\u005c"),
        (r"\"", r"\u0022"),
        ('"', f'"{_STRING_MARKER}'),
    ):
        json = replace(json, lit(old), lit(new))
    return json


def extract_last_values(members: Column, names: Sequence[str]) -> Column:
    """Return the last marked value for each key in ``names`` from a parsed JSON object."""

    def last_value(key: Column) -> Column:
        from_end = array_position(reverse(map_keys(members)), key).cast("int")
        return when(
            from_end > 0, restore_json_null(element_at(map_values(members), -from_end))
        )

    return transform(lit([_STRING_MARKER + name for name in names]), last_value)


def restore_json_null(parsed: Column) -> Column:
    """Restore JSON null, which the parser converts to SQL null, for a key known to be present."""
    return coalesce(parsed, lit("null"))


def json_type(value: Column) -> Column:
    """Return the type of a marked value as one of ``JSON_TYPES``."""
    return (
        when(is_string(value), "string")
        .when(value == "null", "null")
        .when(value.isin("true", "false"), "boolean")
        .when(value.startswith("["), "array")
        .when(value.startswith("{"), "object")
        .when(value.isNotNull(), "number")
    )


def is_string(value: Column) -> Column:
    """Return whether a marked value is a JSON string."""
    return value.startswith(_STRING_MARKER)


def as_text(value: Column) -> Column:
    """Return a string's content or another value's JSON text; null if JSON null or missing."""
    return when(is_string(value), substr(value, lit(2))).when(
        value != "null", regexp_replace(value, _MARKED_STRING, '"$1"')
    )


def as_list(value: Column) -> Column:
    """Return the elements of a JSON array as text, or null for any other value."""
    return transform(
        from_json(when(value.startswith("["), value), "array<string>"), as_text
    )
