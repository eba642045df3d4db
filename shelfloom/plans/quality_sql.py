"""DuckDB statements for the queries in ``quality``."""

from string import ascii_lowercase, ascii_uppercase

from shelfloom.plans.common_sql import (
    CURRENT_PRODUCTS,
    RECORDS,
    VALID_REVIEWS,
    review_features,
    with_ctes,
)
from shelfloom.plans.ingestion_sql import PARSED_CATALOG, PARSED_REVIEWS, json_members

CLEANING_AUDIT = with_ctes(
    PARSED_REVIEWS,
    PARSED_CATALOG,
    """outcomes AS (
        SELECT 'reviews' AS dataset, reason, reason IS DISTINCT FROM 'blank' AS loaded
        FROM parsed_reviews
        UNION ALL
        SELECT 'metadata', reason, coalesce(reason = 'missing_key', true) FROM parsed_catalog)""",
    select="""
    SELECT dataset, count(loaded) AS n_lines, count(*) FILTER (NOT loaded) AS n_skipped,
        count(*) FILTER (loaded) AS n_loaded, count(reason) FILTER (loaded) AS n_removed,
        count(loaded) - count(reason) AS n_kept
    FROM (VALUES ('reviews'), ('metadata')) names(dataset) LEFT JOIN outcomes USING (dataset)
    GROUP BY ALL""",
)


def _field_counts(dataset: str, lines_table: str) -> str:
    return f"""
    SELECT '{dataset}' AS dataset, key AS field,
        (SELECT count(*) FROM {lines_table}_checked WHERE fault IS NULL) - count(*) AS n_absent,
        count(*) FILTER (type = 'NULL') AS n_null, count(*) FILTER (type = 'VARCHAR') AS n_string,
        count(*) FILTER (type IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS n_number,
        count(*) FILTER (type = 'BOOLEAN') AS n_boolean,
        count(*) FILTER (type = 'ARRAY') AS n_array, count(*) FILTER (type = 'OBJECT') AS n_object
    FROM {lines_table}_members GROUP BY key"""


JSON_FIELD_PROFILE = with_ctes(
    json_members("review_lines"),
    json_members("catalog_lines"),
    select=f"""{_field_counts("reviews", "review_lines")}
    UNION ALL {_field_counts("metadata", "catalog_lines")}""",
)

REVIEW_REJECTS = with_ctes(
    PARSED_REVIEWS,
    select="SELECT line_no, value, reason FROM parsed_reviews WHERE reason IS NOT NULL",
)

CATALOG_REJECTS = with_ctes(
    PARSED_CATALOG,
    select="SELECT line_no, value, reason FROM parsed_catalog WHERE reason IS NOT NULL",
)

UNCATALOGUED_PRODUCTS = with_ctes(
    VALID_REVIEWS,
    select="""
    SELECT parent_asin, count(*) AS review_count, count(DISTINCT user_id) AS n_users,
        avg(rating) AS avg_user_rating, max(review_date) AS last_review_date
    FROM valid ANTI JOIN products USING (parent_asin) GROUP BY ALL""",
)

MISSPELT_PRODUCT_IDS = with_ctes(
    VALID_REVIEWS,
    f"""spelt AS (
        SELECT parent_asin,
            trim(translate(parent_asin, '{ascii_lowercase}', '{ascii_uppercase}'), ' ') AS spelling,
            count(rating) AS review_count, count(*) > count(rating) AS is_known
        FROM (
            SELECT parent_asin, rating FROM valid
            UNION ALL SELECT parent_asin, NULL FROM products)
        GROUP BY parent_asin)""",
    select="""
    SELECT lost.parent_asin, min(known.parent_asin) AS catalog_key, count(*) AS n_matches,
        lost.review_count
    FROM spelt lost JOIN spelt known USING (spelling) WHERE known.is_known AND NOT lost.is_known
    GROUP BY ALL""",
)

PRODUCT_VARIANTS = with_ctes(
    RECORDS,
    CURRENT_PRODUCTS,
    select=r"""
    SELECT parent_asin, min(parent_asin) OVER same AS family, count(*) OVER same AS n_variants
    FROM current_products WHERE regexp_matches(features_text || description_text, '[^\s\x0B]')
    WINDOW same AS (PARTITION BY features_text, description_text) QUALIFY n_variants > 1""",
)

_COMPARED_COLUMNS = (
    "average_rating",
    "description",
    "features",
    "main_category",
    "price",
    "rating_number",
    "store",
    "title",
)
_CONFLICT_EXPRESSIONS = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
    for name in _COMPARED_COLUMNS
)

KEY_CONFLICTS = f"""
    SELECT parent_asin, count(*) AS n_records,
        count(DISTINCT row({", ".join(_COMPARED_COLUMNS)})) AS n_versions, max(record_no) AS last_record_no,
        list_filter([{_CONFLICT_EXPRESSIONS}], lambda name: name IS NOT NULL) AS differing_fields
    FROM products WHERE parent_asin IS NOT NULL GROUP BY parent_asin HAVING count(*) > 1"""

FEATURE_PROFILE = with_ctes(
    VALID_REVIEWS,
    RECORDS,
    review_features("records", "valid"),
    """wide AS (
        SELECT coalesce(main_category, 'Unknown') AS category, COLUMNS([
            'average_rating', 'rating_number', 'price_clean', 'avg_user_rating', 'review_count',
            'avg_helpful_votes', 'recency_score', 'popularity_score'])::DOUBLE
        FROM features)""",
    select="""
    SELECT category, feature, count(*) AS n_records, count(*) FILTER (value = 0) AS n_zero,
        min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
        stddev_pop(value) AS std_value
    FROM (UNPIVOT wide ON COLUMNS(* EXCLUDE (category)) INTO NAME feature VALUE value)
    GROUP BY ALL""",
)
