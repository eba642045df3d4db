"""Shared SQL fragments for the DuckDB reference queries used in tests.

The queries favour simplicity over speed, and share no code with the Spark plans.
"""


def with_ctes(*ctes: str, select: str) -> str:
    """Build a statement from deduplicated common table expressions and a final query."""
    return f"WITH RECURSIVE {','.join(dict.fromkeys(ctes))}\n{select}"


REVIEW_COLUMNS = """rating, title, text, asin, parent_asin, user_id, timestamp,
    verified_purchase, helpful_vote"""
CATALOG_COLUMNS = """main_category, title, average_rating, rating_number, price, store,
    parent_asin, features_text, description_text"""

REVIEW_DATE = (
    "DATE '1970-01-01' + (greatest(timestamp, 0) // 86400000)::INTEGER AS review_date"
)
PRICE_CLEAN = (
    "CASE WHEN price > 0 AND price < 10000 THEN price::DOUBLE ELSE 0 END AS price_clean"
)
REVIEW_STATISTICS = """avg(rating) AS avg_user_rating, count(*) AS review_count,
    avg(helpful_vote) AS avg_helpful_votes,
    avg(CASE WHEN timestamp > 1600000000000 THEN 1 ELSE 0.5 END::DOUBLE) AS recency_score"""


def _valid_reviews_cte(name: str, table: str) -> str:
    return f"""
    {name} AS (
        SELECT * REPLACE (
            coalesce(title, '') AS title, coalesce(text, '') AS text,
            coalesce(timestamp, 0) AS timestamp, coalesce(helpful_vote, 0) AS helpful_vote,
            coalesce(verified_purchase, false) AS verified_purchase), {REVIEW_DATE}
        FROM {table}
        WHERE user_id IS NOT NULL AND parent_asin IS NOT NULL AND rating BETWEEN 1 AND 5)"""


def _catalog_records_cte(name: str, table: str) -> str:
    return f"""
    {name} AS (
        SELECT * EXCLUDE (features, description) REPLACE (
                coalesce(average_rating, 0) AS average_rating,
                coalesce(rating_number, 0) AS rating_number, coalesce(price, 0) AS price),
            coalesce(array_to_string(features, ' '), '') AS features_text,
            coalesce(array_to_string(description, ' '), '') AS description_text, {PRICE_CLEAN}
        FROM {table} WHERE parent_asin IS NOT NULL)"""


VALID_REVIEWS = _valid_reviews_cte("valid", "reviews")
VALID_REVIEW_UPDATES = _valid_reviews_cte("valid_updates", "review_updates")
RECORDS = _catalog_records_cte("records", "products")
RECORD_UPDATES = _catalog_records_cte("record_updates", "product_updates")

CURRENT_PRODUCTS = """
    current_products AS (
        SELECT *, coalesce(main_category, 'Unknown') AS category FROM records
        QUALIFY record_no = max(record_no) OVER (PARTITION BY parent_asin))"""

EDGES = "\n    edges AS (SELECT DISTINCT user_id, parent_asin FROM valid)"


def review_features(records: str, reviews: str) -> str:
    """Build the ``features`` CTE: records with zero-filled review statistics and popularity."""
    return f"""
    features AS (
        SELECT r.*, coalesce(avg_user_rating, 0) AS avg_user_rating,
            coalesce(review_count, 0) AS review_count,
            coalesce(avg_helpful_votes, 0) AS avg_helpful_votes,
            coalesce(recency_score, 0) AS recency_score,
            coalesce(s.review_count * s.avg_user_rating * 0.01, 0) AS popularity_score
        FROM {records} r
        LEFT JOIN (SELECT parent_asin, {REVIEW_STATISTICS} FROM {reviews} GROUP BY ALL) s
        USING (parent_asin))"""


def words(text_expr: str) -> str:
    """Build a SQL expression that tokenizes nonempty text into a list of terms."""
    trimmed = rf"regexp_replace(lower({text_expr}), '[ \t\n\x0B\f\r]+$', '')"
    tokens = rf"regexp_split_to_array({trimmed}, '[ \t\n\x0B\f\r]')"
    return f"CASE WHEN {trimmed} = '' THEN [] ELSE {tokens} END"


def terms(records: str) -> str:
    """Build the CTEs ``<records>_words`` and ``<records>_terms`` (one row per occurrence)."""
    return f"""
    {records}_words AS (
        SELECT record_no, parent_asin,
            concat_ws(' ', title, features_text, description_text) AS combined_text,
            {words("combined_text")} AS words
        FROM {records}),
    {records}_terms AS (
        SELECT record_no, parent_asin, unnest(words) AS term FROM {records}_words)"""


def _multiply_uint32(value: str, factor: int) -> str:
    return f"(({value})::UBIGINT * {factor}::UBIGINT % 4294967296)::BIGINT"


def _rotate_left_uint32(value: str, bits: int) -> str:
    return f"(({value} << {bits}) % 4294967296 | ({value} >> {32 - bits}))"


def buckets(records: str) -> str:
    """Build the CTEs ``<records>_buckets`` and ``_counts`` using 32-bit MurmurHash3 (seed 42)."""
    little_endian = " || ".join(
        f"substr(bytes, 8 * i + {offset}, 2)" for offset in (7, 5, 3, 1)
    )
    mixed_block = _multiply_uint32(
        _rotate_left_uint32(_multiply_uint32("block", 0xCC9E2D51), 15), 0x1B873593
    )
    next_state = f"({_rotate_left_uint32('xor(state, block)', 13)} * 5 + {0xE6546B64}) % 4294967296"
    return f"""
    {records}_buckets AS (
        WITH encoded AS (
            SELECT DISTINCT term, hex(encode(term)) || '00000000' AS bytes FROM {records}_terms),
        split AS (
            SELECT term, list_transform(
                list_transform(range(strlen(term) // 4 + 1),
                    lambda i: ('0x' || {little_endian})::BIGINT),
                lambda block: {mixed_block}) AS blocks
            FROM encoded),
        folded AS (
            SELECT term, xor(xor(
                list_reduce([42::BIGINT] || blocks[:-2], lambda state, block: {next_state}),
                blocks[-1]), strlen(term)) AS h
            FROM split),
        mixed AS (SELECT term, {_multiply_uint32("xor(h, h >> 16)", 0x85EBCA6B)} AS h FROM folded),
        remixed AS (SELECT term, {_multiply_uint32("xor(h, h >> 13)", 0xC2B2AE35)} AS h FROM mixed),
        signed AS (SELECT term, xor(h, h >> 16) - (h >> 31) * 4294967296 AS h FROM remixed)
        SELECT term, ((h % 1000 + 1000) % 1000)::INTEGER AS bucket FROM signed),
    {records}_counts AS (
        SELECT record_no, bucket, parent_asin, count(*) AS term_count
        FROM {records}_terms JOIN {records}_buckets USING (term) GROUP BY ALL)"""


def tfidf(records: str) -> str:
    """Build the term and bucket CTEs, plus ``<records>_idf``, ``_entries`` and ``_vectors``."""
    return f"""{terms(records)}, {buckets(records)},
    {records}_idf AS (
        SELECT bucket, count(record_no) AS doc_freq,
            ln(((SELECT count(*) FROM {records}) + 1) / (count(record_no) + 1)) AS idf
        FROM (SELECT range::INTEGER AS bucket FROM range(1000))
        LEFT JOIN {records}_counts USING (bucket) GROUP BY bucket),
    {records}_entries AS (
        SELECT record_no, bucket, parent_asin, term_count * idf AS weight
        FROM {records}_counts JOIN {records}_idf USING (bucket)),
    {records}_vectors AS (
        SELECT record_no,
            coalesce(list(bucket ORDER BY bucket) FILTER (weight <> 0), []) AS tfidf_buckets,
            coalesce(list(weight ORDER BY bucket) FILTER (weight <> 0), []) AS tfidf_weights
        FROM {records} LEFT JOIN {records}_entries USING (record_no) GROUP BY record_no)"""
