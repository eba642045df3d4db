"""DuckDB statements for the queries in ``reports``."""

from shelfloom.plans.common_sql import (
    CURRENT_PRODUCTS,
    RECORDS,
    REVIEW_STATISTICS,
    VALID_REVIEWS,
    with_ctes,
)

RATED_PRODUCTS = """
    rated_products AS (
        SELECT p.*, coalesce(n, 0) AS review_count, coalesce(stars, 0) AS rating_sum
        FROM current_products p
        LEFT JOIN (SELECT parent_asin, count(*) AS n, sum(rating) AS stars FROM valid GROUP BY ALL)
        USING (parent_asin))"""

TOP_PRODUCTS = with_ctes(
    VALID_REVIEWS,
    RECORDS,
    CURRENT_PRODUCTS,
    RATED_PRODUCTS,
    select="""
    SELECT category,
        row_number() OVER (PARTITION BY category ORDER BY rating_sum DESC, parent_asin)::INTEGER
            AS rank,
        parent_asin, title, review_count, rating_sum * 0.01 AS popularity_score
    FROM rated_products QUALIFY rank <= 20""",
)

CATEGORY_STORE_ROLLUP = with_ctes(
    VALID_REVIEWS,
    RECORDS,
    CURRENT_PRODUCTS,
    RATED_PRODUCTS,
    select="""
    SELECT CASE grouping(category, store) WHEN 0 THEN 'store' WHEN 1 THEN 'category' ELSE 'all' END
            AS level,
        category, store, count(*) AS n_products, count(*) FILTER (review_count = 0) AS n_unreviewed,
        coalesce(sum(review_count), 0)::BIGINT AS review_count,
        sum(rating_sum) / nullif(sum(review_count), 0) AS avg_user_rating,
        avg(nullif(price_clean, 0)) AS avg_price
    FROM (SELECT * REPLACE (coalesce(store, 'Unknown Store') AS store) FROM rated_products)
    GROUP BY ROLLUP (category, store)""",
)

MONTHLY_HISTORY = with_ctes(
    VALID_REVIEWS,
    "dated AS (SELECT *, date_trunc('month', review_date)::DATE AS written FROM valid)",
    select=f"""
    SELECT parent_asin, review_month, count(*) FILTER (written = review_month) AS new_reviews,
        {REVIEW_STATISTICS}, sum(rating) * 0.01 AS popularity_score
    FROM (SELECT DISTINCT parent_asin, written AS review_month FROM dated)
    JOIN dated USING (parent_asin) WHERE written <= review_month GROUP BY ALL""",
)

TRENDING_PRODUCTS = with_ctes(
    VALID_REVIEWS,
    """monthly AS (
        SELECT parent_asin, date_trunc('month', review_date)::DATE AS review_month,
            count(*) AS review_count
        FROM valid WHERE timestamp > 0 GROUP BY ALL),
    gains AS (
        SELECT m.*, coalesce(p.review_count, 0) AS previous_count,
            m.review_count - previous_count AS gain
        FROM monthly m LEFT JOIN monthly p
        ON p.parent_asin = m.parent_asin AND p.review_month + INTERVAL 1 MONTH = m.review_month)""",
    select="""
    SELECT review_month,
        row_number() OVER (PARTITION BY review_month ORDER BY gain DESC, parent_asin)::INTEGER
            AS rank,
        parent_asin, review_count, previous_count, gain
    FROM gains WHERE gain > 0 QUALIFY rank <= 10""",
)

# The exact numbers, which the query only estimates.
EXACT_REACH = with_ctes(
    VALID_REVIEWS,
    RECORDS,
    CURRENT_PRODUCTS,
    select="""
    SELECT level, name, count(*) AS review_count, count(DISTINCT user_id) AS n_reviewers
    FROM (
        SELECT user_id, unnest(['store', 'category', 'all']) AS level,
            unnest([coalesce(store, 'Unknown Store'), category, 'all']) AS name
        FROM valid JOIN current_products USING (parent_asin))
    GROUP BY ALL""",
)
