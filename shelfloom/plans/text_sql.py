"""DuckDB statements for the queries in ``text``."""

from shelfloom.plans.common_sql import (
    CURRENT_PRODUCTS,
    RECORDS,
    VALID_REVIEWS,
    buckets,
    terms,
    tfidf,
    with_ctes,
    words,
)
from shelfloom.plans.text import SEARCH_PHRASES

PRODUCT_TERMS = with_ctes(
    RECORDS, terms("records"), select="SELECT * FROM records_words"
)

HASHED_TERM_COUNTS = with_ctes(
    RECORDS, tfidf("records"), select="SELECT * FROM records_counts"
)

IDF_WEIGHTS = with_ctes(RECORDS, tfidf("records"), select="SELECT * FROM records_idf")

TFIDF_VECTORS = with_ctes(
    RECORDS, tfidf("records"), select="SELECT * FROM records_entries"
)

BUCKET_COLLISIONS = with_ctes(
    RECORDS,
    tfidf("records"),
    select="""
    SELECT bucket, count(*) AS n_terms, sum(n)::BIGINT AS n_occurrences,
        first(term ORDER BY n DESC, term) AS top_term, max(n) / sum(n) AS top_share
    FROM (SELECT term, count(*) AS n FROM records_terms GROUP BY ALL)
    JOIN records_buckets USING (term) GROUP BY ALL""",
)

FREQUENT_TERMS = with_ctes(
    RECORDS,
    terms("records"),
    select="""
    SELECT term, count(*) AS n_occurrences, (sum(count(*)) OVER ())::BIGINT AS n_total
    FROM records_terms GROUP BY term QUALIFY n_occurrences * 2000 >= n_total""",
)

KEYWORDS = with_ctes(
    RECORDS,
    terms("records"),
    """weighted AS (
        SELECT record_no, parent_asin, term, count(*) * ln(
            ((SELECT count(*) FROM records) + 1) / (count(*) OVER (PARTITION BY term) + 1)
        ) AS weight
        FROM records_terms WHERE term <> '' GROUP BY record_no, parent_asin, term)""",
    select="""
    SELECT record_no,
        row_number() OVER (PARTITION BY record_no ORDER BY round(weight, 9) DESC, term)::INTEGER
            AS rank,
        parent_asin, term, weight
    FROM weighted QUALIFY rank <= 5""",
)

SEARCH_RESULTS = with_ctes(
    RECORDS,
    CURRENT_PRODUCTS,
    tfidf("records"),
    f"""phrases_terms AS (
        SELECT phrase AS record_no, NULL AS parent_asin, unnest({words("phrase")}) AS term
        FROM (SELECT unnest({list(SEARCH_PHRASES)}) AS phrase))""",
    buckets("phrases"),
    """asked AS (
        SELECT record_no AS phrase, bucket, term_count * idf AS weight,
            sqrt(sum(weight * weight) OVER (PARTITION BY phrase)) AS length
        FROM phrases_counts JOIN records_idf USING (bucket) WHERE idf > 0),
    offered AS (
        SELECT *, sqrt(sum(weight * weight) OVER (PARTITION BY record_no)) AS length
        FROM records_entries SEMI JOIN current_products USING (record_no) WHERE weight > 0),
    scores AS (
        SELECT phrase, parent_asin, sum(a.weight * o.weight / a.length / o.length) AS score
        FROM asked a JOIN offered o USING (bucket) GROUP BY ALL)""",
    select="""
    SELECT phrase,
        row_number() OVER (PARTITION BY phrase ORDER BY round(score, 9) DESC, parent_asin)::INTEGER
            AS rank,
        parent_asin, score
    FROM scores QUALIFY rank <= 20""",
)

USER_PROFILES = with_ctes(
    VALID_REVIEWS,
    RECORDS,
    CURRENT_PRODUCTS,
    tfidf("records"),
    """rated AS (
        SELECT user_id, record_no, rating, sum(rating) OVER (PARTITION BY user_id) AS total
        FROM valid JOIN current_products USING (parent_asin)),
    profiles AS (
        SELECT user_id, bucket, sum(rating * weight / total) AS weight
        FROM rated JOIN records_entries USING (record_no) GROUP BY ALL)""",
    select="""
    SELECT user_id, n_reviews,
        coalesce(list(bucket ORDER BY bucket) FILTER (weight <> 0), []) AS profile_buckets,
        coalesce(list(weight ORDER BY bucket) FILTER (weight <> 0), []) AS profile_weights
    FROM (SELECT user_id, count(*) AS n_reviews FROM rated GROUP BY ALL)
    LEFT JOIN profiles USING (user_id) GROUP BY ALL""",
)
