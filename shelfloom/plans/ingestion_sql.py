"""DuckDB reference SQL for the queries in ``ingestion``."""

from shelfloom.plans.common_sql import (
    CATALOG_COLUMNS,
    PRICE_CLEAN,
    REVIEW_COLUMNS,
    REVIEW_DATE,
    review_features,
    tfidf,
    with_ctes,
)


def json_members(table: str) -> str:
    """Build the CTEs ``<table>_members`` (the last value per JSON key) and ``<table>_objects``."""
    return rf"""
    {table}_checked AS (
        SELECT *, CASE
            WHEN regexp_full_match(value, '[\s\x0B]*') THEN 'blank'
            WHEN NOT json_valid(value) THEN 'malformed'
            WHEN json_type(value) <> 'OBJECT' THEN 'malformed' END AS fault
        FROM {table}),
    {table}_members AS (
        SELECT line_no, m.key, m.value, m.type
        FROM {table}_checked l, json_each(CASE WHEN fault IS NULL THEN l.value ELSE '{{}}' END) m
        QUALIFY m.id = max(m.id) OVER (PARTITION BY line_no, m.key)),
    {table}_objects AS (
        SELECT * FROM {table}_checked LEFT JOIN (
            SELECT line_no, json_group_object(key, value) AS o
            FROM {table}_members GROUP BY line_no)
        USING (line_no))"""


def _number_field(key: str) -> str:
    return f"TRY_CAST(coalesce(o ->> '{key}', '0') AS DOUBLE)"


def _string_field(key: str, default: str) -> str:
    return f"CASE WHEN json_exists(o, '{key}') THEN o ->> '{key}' ELSE '{default}' END AS {key}"


def _array_text_field(key: str) -> str:
    return f"""coalesce(CASE WHEN json_type(o, '{key}') = 'ARRAY'
        THEN array_to_string(o ->> '$.{key}[*]', ' ') END, '') AS {key}_text"""


PARSED_REVIEWS = f"""{json_members("review_lines")},
    parsed_reviews AS (
        SELECT line_no, value, {_number_field("rating")}::FLOAT AS rating,
            coalesce(o ->> 'title', '') AS title, coalesce(o ->> 'text', '') AS text,
            o ->> 'asin' AS asin, o ->> 'parent_asin' AS parent_asin, o ->> 'user_id' AS user_id,
            TRY_CAST(trunc({_number_field("timestamp")}) AS BIGINT) AS timestamp,
            TRY_CAST(coalesce(o ->> 'verified_purchase', 'false') AS BOOLEAN) AS verified_purchase,
            TRY_CAST(trunc({_number_field("helpful_vote")}) AS INTEGER) AS helpful_vote,
            coalesce(fault, CASE
                WHEN user_id IS NULL THEN 'missing_user'
                WHEN parent_asin IS NULL THEN 'missing_product'
                WHEN (o ->> 'rating') IS NULL THEN 'missing_rating'
                WHEN rating IS NULL THEN 'bad_rating'
                WHEN rating NOT BETWEEN 1 AND 5 THEN 'rating_out_of_range' END) AS reason
        FROM review_lines_objects)"""

PARSED_CATALOG = rf"""{json_members("catalog_lines")},
    parsed_catalog AS (
        SELECT line_no, value, {_string_field("main_category", "Unknown")},
            {_string_field("title", "Unknown Product")}, {_string_field("store", "Unknown Store")},
            {_number_field("average_rating")}::FLOAT AS average_rating,
            CASE WHEN json_type(o, 'rating_number') IS DISTINCT FROM 'VARCHAR'
                    OR regexp_full_match(o ->> 'rating_number', '\s*[+-]?\d+\s*')
                THEN TRY_CAST(trunc({_number_field("rating_number")}) AS INTEGER) END AS rating_number,
            {_number_field("price")}::FLOAT AS price, o ->> 'parent_asin' AS parent_asin,
            {_array_text_field("features")}, {_array_text_field("description")},
            coalesce(fault, CASE
                WHEN average_rating IS NULL THEN 'bad_average_rating'
                WHEN rating_number IS NULL THEN 'bad_rating_number'
                WHEN price IS NULL THEN 'bad_price'
                WHEN parent_asin IS NULL THEN 'missing_key' END) AS reason
        FROM catalog_lines_objects)"""

LOADED_REVIEWS = with_ctes(
    PARSED_REVIEWS,
    select=f"SELECT {REVIEW_COLUMNS} FROM parsed_reviews WHERE reason IS DISTINCT FROM 'blank'",
)

INGESTED_REVIEWS = with_ctes(
    PARSED_REVIEWS,
    select=f"SELECT {REVIEW_COLUMNS}, {REVIEW_DATE} FROM parsed_reviews WHERE reason IS NULL",
)

LOADED_CATALOG = with_ctes(
    PARSED_CATALOG,
    select=f"""
    SELECT {CATALOG_COLUMNS} FROM parsed_catalog WHERE reason IS NULL OR reason = 'missing_key'""",
)

INGESTED_CATALOG = with_ctes(
    PARSED_CATALOG,
    select=f"SELECT {CATALOG_COLUMNS}, {PRICE_CLEAN} FROM parsed_catalog WHERE reason IS NULL",
)

FEATURES_FROM_RAW_FILES = with_ctes(
    PARSED_REVIEWS,
    PARSED_CATALOG,
    "kept_reviews AS (SELECT * FROM parsed_reviews WHERE reason IS NULL)",
    f"""kept AS (
        SELECT line_no AS record_no, *, {PRICE_CLEAN} FROM parsed_catalog WHERE reason IS NULL)""",
    review_features("kept", "kept_reviews"),
    tfidf("kept"),
    select="""
    SELECT parent_asin, title, main_category, store, average_rating, rating_number, price_clean,
        avg_user_rating, review_count, avg_helpful_votes, recency_score, tfidf_buckets,
        tfidf_weights, popularity_score
    FROM features JOIN kept_vectors USING (record_no)""",
)
