"""DuckDB reference SQL for the queries in ``features``."""

from shelfloom.plans.common_sql import (
    RECORDS,
    REVIEW_STATISTICS,
    VALID_REVIEWS,
    review_features,
    tfidf,
    with_ctes,
)

CLEAN_REVIEWS = with_ctes(VALID_REVIEWS, select="SELECT * FROM valid")

CLEAN_CATALOG = with_ctes(RECORDS, select="SELECT * FROM records")

PRODUCT_FEATURES = with_ctes(
    VALID_REVIEWS,
    RECORDS,
    review_features("records", "valid"),
    tfidf("records"),
    select="""
    SELECT record_no, parent_asin, title, main_category, store, average_rating, rating_number,
        price_clean, avg_user_rating, review_count, avg_helpful_votes, recency_score,
        tfidf_buckets, tfidf_weights, popularity_score
    FROM features JOIN records_vectors USING (record_no)""",
)

USER_STATS = with_ctes(
    VALID_REVIEWS,
    select="""
    SELECT user_id, count(*) AS user_review_count, avg(rating) AS user_avg_rating
    FROM valid GROUP BY ALL""",
)

PRODUCT_REVIEW_STATS = with_ctes(
    VALID_REVIEWS,
    select=f"SELECT parent_asin, {REVIEW_STATISTICS} FROM valid GROUP BY ALL",
)

PRODUCT_POPULARITY = with_ctes(
    VALID_REVIEWS,
    RECORDS,
    review_features("records", "valid"),
    select="""
    SELECT record_no, parent_asin, title, review_count, avg_user_rating, popularity_score
    FROM features""",
)

LATEST_RATINGS = with_ctes(
    VALID_REVIEWS,
    select="""
    SELECT user_id, parent_asin, first(rating ORDER BY timestamp DESC, rating DESC) AS rating,
        max(timestamp) AS timestamp, count(*) AS n_reviews
    FROM valid GROUP BY ALL""",
)

VECTORS_BY_KEY = with_ctes(
    RECORDS,
    tfidf("records"),
    select="""
    SELECT r.record_no, v.record_no AS vector_record_no, r.parent_asin, r.title, tfidf_buckets,
        tfidf_weights
    FROM records r JOIN records twin USING (parent_asin)
    JOIN records_vectors v ON v.record_no = twin.record_no""",
)
