"""Parse raw JSON lines into typed reviews and catalog records.

The ``parse_*`` operators keep every line and flag parse errors, for use in audits and quarantine
tables. The ``load_*`` operators return only the records. All of them accept batch or streaming
input with a ``value`` column, run entirely in the JVM and require no shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    get,
    lit,
    size,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StringType

from shelfloom.functions import json_values as json
from shelfloom.functions.catalog import join_text_parts
from shelfloom.functions.numbers import to_finite_float, to_float, to_integer
from shelfloom.schemas import REVIEW_JSON, REVIEWS
from shelfloom.settings import UNKNOWN_CATEGORY, UNKNOWN_STORE, UNKNOWN_TITLE

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_CATALOG_NUMBERS = ("average_rating", "rating_number", "price")


def _with_pushdown_barrier(expr: Column) -> Column:
    """Block predicate pushdown, which would copy an expensive expression into each later filter."""
    return explode(array(expr))


def _with_json_object(lines: DataFrame, text: Column, schema: DataType) -> DataFrame:
    """Add an ``object`` column, which is null unless ``text`` is exactly one JSON object.

    Spark ignores trailing content after the first value of a document. Parsing the text as the
    first of two array elements turns that content into a syntax error. The second element is a
    sentinel containing the line's hash, so a line cannot bypass the check by closing the array.
    """
    line_hash = xxhash64("value").cast("string")
    wrapped = concat(lit("["), text, lit(',{"asin":"'), line_hash, lit('"}]'))
    items = col("object")
    is_single_object = (size(items) == 2) & (get(items, 1)["asin"] == line_hash)
    return lines.withColumn(
        "object",
        _with_pushdown_barrier(from_json(wrapped, ArrayType(schema), _STRICT_JSON)),
    ).withColumn("object", when(is_single_object, get(items, 0)))


def with_type_tagged_object(lines: DataFrame) -> DataFrame:
    """Add ``object``, a map of each line's type-tagged top-level fields (see ``json_values``)."""
    schema = MapType(StringType(), StringType())
    return _with_json_object(lines, json.mark_strings(col("value")), schema)


def _syntax_error_reason() -> Column:
    reason = when(json.is_blank(col("value")), "blank").otherwise("malformed")
    return when(col("object").isNull(), reason)


def parse_review_lines(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse each line into the ``keep`` columns, ``fault``, ``raw_rating`` and the review fields.

    ``fault`` is 'blank', 'malformed' or null. Defaults are applied to missing and null fields
    before casting, so a value that fails to cast becomes null rather than the default.
    """

    def get_field(name: str, default: str) -> Column:
        return coalesce(col("object")[name], lit(default))

    return _with_json_object(lines, col("value"), REVIEW_JSON).select(
        *keep,
        _syntax_error_reason().alias("fault"),
        col("object.rating").alias("raw_rating"),
        to_finite_float(get_field("rating", "0")).alias("rating"),
        get_field("title", "").alias("title"),
        get_field("text", "").alias("text"),
        "object.asin",
        "object.parent_asin",
        "object.user_id",
        to_integer(get_field("timestamp", "0"), "bigint").alias("timestamp"),
        get_field("verified_purchase", "false")
        .try_cast("boolean")
        .alias("verified_purchase"),
        to_integer(get_field("helpful_vote", "0"), "int").alias("helpful_vote"),
    )


def is_loaded_review() -> Column:
    """Return a predicate for parsed review lines that count as loaded (all non-blank lines)."""
    return ~col("fault").eqNullSafe("blank")


def load_reviews(lines: DataFrame) -> DataFrame:
    """Load typed, unvalidated reviews. Blank lines are skipped; malformed lines yield defaults."""
    return parse_review_lines(lines).filter(is_loaded_review()).select(*REVIEWS.names)


def parse_catalog_lines(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse each line into the ``keep`` columns, the catalog fields and ``fault``.

    ``fault`` is 'blank', 'malformed', 'bad_<field>' for the first invalid numeric field, or null.
    Missing numbers default to 0. Category, title and store use their defaults only if the key is
    absent, so explicit nulls are preserved.
    """
    scalar_fields = [
        "main_category",
        "title",
        "store",
        "parent_asin",
        *_CATALOG_NUMBERS,
    ]
    field_names = [*scalar_fields, "features", "description"]
    raw = {name: col("raw")[position] for position, name in enumerate(field_names)}
    texts = transform(F.slice("raw", 1, len(scalar_fields)), json.as_text)
    text = {name: col("texts")[position] for position, name in enumerate(scalar_fields)}

    def get_field(name: str, default: str) -> Column:
        return when(raw[name].isNull(), default).otherwise(text[name])

    rating, count, price = (coalesce(text[name], lit("0")) for name in _CATALOG_NUMBERS)
    quoted_count = when(json.is_string(raw["rating_number"]), count.try_cast("int"))
    numbers = struct(
        to_float(rating).alias("average_rating"),
        quoted_count.otherwise(to_integer(count, "int")).alias("rating_number"),
        to_float(price).alias("price"),
    )
    errors = [
        when(col("numbers")[name].isNull(), f"bad_{name}") for name in _CATALOG_NUMBERS
    ]
    return (
        with_type_tagged_object(lines)
        .withColumn("fault", _syntax_error_reason())
        .withColumn("raw", json.extract_last_values(col("object"), field_names))
        .withColumn("texts", _with_pushdown_barrier(texts))
        .withColumn("numbers", _with_pushdown_barrier(numbers))
        .select(
            *keep,
            get_field("main_category", UNKNOWN_CATEGORY).alias("main_category"),
            get_field("title", UNKNOWN_TITLE).alias("title"),
            "numbers.*",
            get_field("store", UNKNOWN_STORE).alias("store"),
            text["parent_asin"].alias("parent_asin"),
            join_text_parts(json.as_list(raw["features"])).alias("features_text"),
            join_text_parts(json.as_list(raw["description"])).alias("description_text"),
            coalesce("fault", *errors).alias("fault"),
        )
    )


def load_catalog(lines: DataFrame) -> DataFrame:
    """Load typed catalog records, keeping null keys and dropping lines that fail to parse."""
    return parse_catalog_lines(lines).filter(col("fault").isNull()).drop("fault")
