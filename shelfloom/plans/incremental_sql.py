"""DuckDB reference SQL for the queries in ``incremental``. Each result is fully recomputed."""

from shelfloom.plans.common_sql import (
    CATALOG_COLUMNS,
    CURRENT_PRODUCTS,
    RECORD_UPDATES,
    RECORDS,
    REVIEW_COLUMNS,
    REVIEW_STATISTICS,
    VALID_REVIEWS,
    VALID_REVIEW_UPDATES,
    tfidf,
    with_ctes,
)

_MERGED_REVIEWS = f"""{VALID_REVIEWS}, {VALID_REVIEW_UPDATES},
    review_winners AS (
        SELECT * FROM valid_updates QUALIFY 1 = row_number() OVER (
            PARTITION BY user_id, parent_asin, timestamp
            ORDER BY exported_on DESC, record_no DESC)),
    merged_reviews AS (SELECT * FROM (
        SELECT * FROM valid ANTI JOIN review_winners USING (user_id, parent_asin, timestamp)
        UNION ALL BY NAME SELECT * FROM review_winners))"""

LATEST_RECORD_UPDATES = f"""{RECORD_UPDATES},
    winners AS (
        SELECT * FROM record_updates QUALIFY 1 = row_number() OVER (
            PARTITION BY parent_asin ORDER BY exported_on DESC, record_no DESC))"""

_MERGED_PRODUCTS = f"""{RECORDS}, {CURRENT_PRODUCTS}, {LATEST_RECORD_UPDATES},
    merged_products AS (SELECT * FROM (
        SELECT * FROM current_products ANTI JOIN winners USING (parent_asin)
        UNION ALL BY NAME SELECT * FROM winners))"""

MERGED_CATALOG = with_ctes(
    _MERGED_PRODUCTS,
    select=f"SELECT {CATALOG_COLUMNS}, price_clean, exported_on FROM merged_products",
)

MERGED_REVIEWS = with_ctes(
    _MERGED_REVIEWS, select=f"SELECT {REVIEW_COLUMNS}, review_date FROM merged_reviews"
)

REFRESHED_PRODUCT_STATS = with_ctes(
    _MERGED_REVIEWS,
    select=f"""
    SELECT parent_asin, {REVIEW_STATISTICS}, sum(rating) * 0.01 AS popularity_score
    FROM merged_reviews GROUP BY ALL""",
)

REFRESHED_USER_STATS = with_ctes(
    _MERGED_REVIEWS,
    select="""
    SELECT user_id, count(*) AS user_review_count, avg(rating) AS user_avg_rating,
        max(exported_on) AS refreshed_on
    FROM merged_reviews GROUP BY ALL""",
)

REFRESHED_IDF = with_ctes(
    RECORDS,
    LATEST_RECORD_UPDATES,
    """merged AS MATERIALIZED (
        SELECT * REPLACE (row_number() OVER () AS record_no) FROM (
            SELECT * FROM records ANTI JOIN winners USING (parent_asin)
            UNION ALL BY NAME SELECT * FROM winners))""",
    tfidf("records"),
    tfidf("merged"),
    select="""
    SELECT bucket, o.doc_freq AS old_doc_freq, n.doc_freq AS new_doc_freq, o.idf AS old_idf,
        n.idf AS new_idf
    FROM records_idf o JOIN merged_idf n USING (bucket)""",
)


def _feature_snapshot_cte(name: str, products: str, reviews: str) -> str:
    return f"""
    {name} AS (
        SELECT parent_asin, p.title, main_category, store, price_clean,
            count(rating) AS review_count, coalesce(sum(rating), 0) AS rating_sum
        FROM {products} p LEFT JOIN {reviews} USING (parent_asin) GROUP BY ALL)"""


FEATURE_CHANGES = with_ctes(
    _MERGED_REVIEWS,
    _MERGED_PRODUCTS,
    _feature_snapshot_cte("old_state", "current_products", "valid"),
    _feature_snapshot_cte("new_state", "merged_products", "merged_reviews"),
    select="""
    SELECT parent_asin,
        CASE WHEN o.review_count IS NULL THEN 'insert' ELSE 'update' END AS change_type,
        n.title, n.main_category, n.store, n.price_clean, n.review_count,
        n.rating_sum * 0.01 AS popularity_score, o.rating_sum * 0.01 AS old_popularity_score
    FROM (FROM new_state EXCEPT FROM old_state) n LEFT JOIN old_state o USING (parent_asin)""",
)
