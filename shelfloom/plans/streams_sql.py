"""DuckDB batch equivalents of the queries in ``streams``, computed over the full input."""

from shelfloom.plans.common_sql import (
    CURRENT_PRODUCTS,
    RECORDS,
    REVIEW_STATISTICS,
    VALID_REVIEWS,
    buckets,
    terms,
    tfidf,
    with_ctes,
)
from shelfloom.plans.incremental_sql import LATEST_RECORD_UPDATES
from shelfloom.plans.recommendations_sql import CATEGORIZED

DISTINCT_REVIEWS = with_ctes(VALID_REVIEWS, select="SELECT DISTINCT * FROM valid")

PRODUCT_STATS = with_ctes(
    VALID_REVIEWS,
    select=f"""
    SELECT parent_asin, {REVIEW_STATISTICS}, count(*) * avg(rating) * 0.01 AS popularity_score
    FROM valid GROUP BY ALL""",
)

USER_FEATURES = with_ctes(
    VALID_REVIEWS,
    select="""
    SELECT user_id, sum(n)::BIGINT AS user_review_count, sum(stars) / sum(n) AS user_avg_rating,
        max(latest) AS last_timestamp,
        list(parent_asin ORDER BY latest DESC, parent_asin)[:10] AS recent_products
    FROM (
        SELECT user_id, parent_asin, count(*) AS n, sum(rating) AS stars, max(timestamp) AS latest
        FROM valid GROUP BY ALL)
    GROUP BY ALL""",
)

CATEGORY_DAILY = with_ctes(
    VALID_REVIEWS,
    RECORDS,
    CURRENT_PRODUCTS,
    CATEGORIZED,
    select="""
    SELECT review_date, category, count(*) AS review_count, avg(rating) AS avg_rating,
        count(*) FILTER (verified_purchase) AS n_verified
    FROM categorized GROUP BY ALL""",
)

RATING_BURSTS = with_ctes(
    VALID_REVIEWS,
    select="""
    SELECT parent_asin, review_date - back AS window_start, count(*) AS review_count,
        count(*) FILTER (rating <= 2) AS low_count
    FROM (SELECT *, unnest([0, 1, 2]) AS back FROM valid WHERE timestamp > 0)
    GROUP BY ALL HAVING low_count >= 5 AND 2 * low_count >= review_count""",
)

REVIEW_SESSIONS = with_ctes(
    VALID_REVIEWS,
    """marked AS (
        SELECT *, timestamp - lag(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp) AS pause
        FROM valid WHERE timestamp > 0),
    numbered AS (
        SELECT *, count(*) FILTER (pause > 1800000) OVER (PARTITION BY user_id ORDER BY timestamp)
            AS sitting
        FROM marked)""",
    select="""
    SELECT user_id, min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp,
        count(*) AS review_count, count(DISTINCT parent_asin) AS n_products,
        avg(rating) AS avg_rating
    FROM numbered GROUP BY user_id, sitting""",
)

UPDATED_VECTORS = with_ctes(
    RECORDS,
    LATEST_RECORD_UPDATES,
    tfidf("records"),
    terms("winners"),
    buckets("winners"),
    select="""
    SELECT w.parent_asin, record_no,
        coalesce(list(bucket ORDER BY bucket) FILTER (idf <> 0), []) AS tfidf_buckets,
        coalesce(list(term_count * idf ORDER BY bucket) FILTER (idf <> 0), []) AS tfidf_weights
    FROM winners w LEFT JOIN winners_counts USING (record_no) LEFT JOIN records_idf USING (bucket)
    GROUP BY ALL""",
)
