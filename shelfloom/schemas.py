"""Explicit schemas, so jobs skip schema inference and types do not depend on file contents."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


_REVIEW_FIELDS = _fields(
    rating=FloatType(),
    title=StringType(),
    text=StringType(),
    asin=StringType(),
    parent_asin=StringType(),
    user_id=StringType(),
    timestamp=LongType(),
    verified_purchase=BooleanType(),
    helpful_vote=IntegerType(),
)
_PRODUCT_FIELDS = _fields(
    main_category=StringType(),
    title=StringType(),
    average_rating=FloatType(),
    rating_number=IntegerType(),
    price=FloatType(),
    store=StringType(),
    parent_asin=StringType(),
    features=ArrayType(StringType()),
    description=ArrayType(StringType()),
)
_EXPORT_POSITION_FIELDS = _fields(record_no=LongType(), exported_on=DateType())

REVIEWS = StructType(_REVIEW_FIELDS)
CLEAN_REVIEWS = StructType(_REVIEW_FIELDS + _fields(review_date=DateType()))
PRODUCTS = StructType(_fields(record_no=LongType()) + _PRODUCT_FIELDS)
REVIEW_UPDATES = StructType(_EXPORT_POSITION_FIELDS + _REVIEW_FIELDS)
PRODUCT_UPDATES = StructType(_EXPORT_POSITION_FIELDS + _PRODUCT_FIELDS)
LINES = StructType(_fields(line_no=LongType(), value=StringType()))

# Read review JSON fields as strings and cast them later: a typed read would lose quoted numbers.
REVIEW_JSON = StructType(
    [StructField(field.name, StringType()) for field in _REVIEW_FIELDS]
)

TABLES = {
    "reviews": REVIEWS,
    "products": PRODUCTS,
    "review_updates": REVIEW_UPDATES,
    "product_updates": PRODUCT_UPDATES,
    "review_lines": LINES,
    "catalog_lines": LINES,
}
