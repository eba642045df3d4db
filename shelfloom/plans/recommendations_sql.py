"""DuckDB statements for the queries in ``recommendations``."""

from shelfloom.plans.common_sql import (
    CURRENT_PRODUCTS,
    EDGES,
    RECORDS,
    VALID_REVIEWS,
    with_ctes,
)
from shelfloom.plans.reports_sql import RATED_PRODUCTS

CATEGORIZED = """
    categorized AS (
        SELECT v.*, coalesce(category, 'Unknown') AS category
        FROM valid v LEFT JOIN current_products USING (parent_asin))"""

CATEGORY_AFFINITY = with_ctes(
    VALID_REVIEWS,
    RECORDS,
    CURRENT_PRODUCTS,
    CATEGORIZED,
    select="""
    SELECT user_id, category, count(*) AS review_count, avg(rating) AS avg_rating,
        count(*) / any_value(n) AS review_share, any_value(mean) AS user_avg_rating
    FROM categorized
    JOIN (SELECT user_id, count(*) AS n, avg(rating) AS mean FROM valid GROUP BY ALL)
    USING (user_id) GROUP BY ALL""",
)


def _popular_recommendations_sql(products_table: str, k: int) -> str:
    return f"""
    SELECT user_id,
        row_number() OVER (PARTITION BY user_id ORDER BY rating_sum DESC, parent_asin)::INTEGER
            AS rank,
        parent_asin, rating_sum * 0.01 AS popularity_score
    FROM (SELECT * FROM (SELECT DISTINCT user_id FROM edges), {products_table})
    ANTI JOIN edges USING (user_id, parent_asin) QUALIFY rank <= {k}"""


POPULAR_UNSEEN = with_ctes(
    VALID_REVIEWS,
    RECORDS,
    CURRENT_PRODUCTS,
    RATED_PRODUCTS,
    EDGES,
    select=_popular_recommendations_sql("rated_products", 10),
)

_AUDIENCES = """
    members AS (SELECT *, count(*) OVER (PARTITION BY parent_asin) AS audience FROM edges)"""

NEIGHBOURS = f"""{_AUDIENCES},
    shared AS (
        SELECT a.parent_asin, b.parent_asin AS neighbour, count(*) AS common_users,
            count(*) / sqrt(any_value(a.audience * b.audience)) AS similarity
        FROM members a JOIN members b USING (user_id) WHERE a.parent_asin <> b.parent_asin
        GROUP BY ALL HAVING count(*) >= 2),
    neighbours AS (
        SELECT parent_asin, row_number() OVER (
                PARTITION BY parent_asin ORDER BY round(similarity, 9) DESC, neighbour)::INTEGER
                AS rank,
            neighbour, common_users, similarity
        FROM shared QUALIFY rank <= 10)"""

ALSO_REVIEWED = with_ctes(
    VALID_REVIEWS, EDGES, NEIGHBOURS, select="SELECT * FROM neighbours"
)


def _neighbour_recommendations_sql(k: int) -> str:
    return f"""
    SELECT user_id,
        row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, parent_asin)::INTEGER
            AS rank,
        parent_asin, score, n_sources
    FROM (
        SELECT user_id, neighbour AS parent_asin, sum(similarity) AS score, count(*) AS n_sources
        FROM edges JOIN neighbours USING (parent_asin) GROUP BY user_id, neighbour)
    ANTI JOIN edges USING (user_id, parent_asin) QUALIFY rank <= {k}"""


NEIGHBOUR_RECOMMENDATIONS = with_ctes(
    VALID_REVIEWS, EDGES, NEIGHBOURS, select=_neighbour_recommendations_sql(10)
)

BUNDLES = with_ctes(
    VALID_REVIEWS,
    EDGES,
    _AUDIENCES,
    """baskets AS (SELECT count(DISTINCT user_id)::DOUBLE AS n FROM edges),
    pairs AS (
        SELECT user_id, [a.parent_asin, b.parent_asin] AS bundle,
            a.audience / n * b.audience / n AS expected
        FROM members a JOIN members b USING (user_id), baskets WHERE a.parent_asin < b.parent_asin
        QUALIFY count(*) OVER (PARTITION BY bundle) >= 5),
    triples AS (
        SELECT user_id, list_append(bundle, parent_asin), expected * audience / n
        FROM pairs JOIN members USING (user_id), baskets WHERE bundle[2] < parent_asin)""",
    select="""
    SELECT bundle, count(*) AS n_users, count(*) / any_value(n * expected) AS lift
    FROM (FROM pairs UNION ALL FROM triples), baskets GROUP BY bundle HAVING count(*) >= 5""",
)


def _backtest(*ctes: str, lists: str) -> str:
    return with_ctes(
        VALID_REVIEWS,
        """past AS (SELECT * FROM valid WHERE timestamp < 1672531200000),
    edges AS (SELECT DISTINCT user_id, parent_asin FROM past),
    targets AS (
        SELECT user_id, parent_asin FROM valid SEMI JOIN past USING (user_id) EXCEPT FROM edges),
    cutoffs(k) AS (VALUES (5), (10), (20))""",
        *ctes,
        f"""users AS (
        SELECT k, user_id, count(*) AS n_targets, count(*) FILTER (rank <= k) AS hits,
            coalesce(sum(1 / log2(rank + 1)) FILTER (rank <= k), 0) AS gain
        FROM targets LEFT JOIN ({lists}) USING (user_id, parent_asin), cutoffs GROUP BY ALL)""",
        select="""
    SELECT k, count(user_id) AS n_users, avg(sign(hits)) AS hit_rate,
        avg(hits / k) AS mean_precision, avg(hits / n_targets) AS mean_recall,
        avg(gain / list_sum(list_transform(range(least(k, n_targets)), lambda i: 1 / log2(i + 2))))
            AS ndcg
    FROM cutoffs LEFT JOIN users USING (k) GROUP BY k""",
    )


POPULARITY_BACKTEST = _backtest(
    "past_totals AS (SELECT parent_asin, sum(rating) AS rating_sum FROM past GROUP BY ALL)",
    lists=_popular_recommendations_sql("past_totals", 20),
)

NEIGHBOUR_BACKTEST = _backtest(NEIGHBOURS, lists=_neighbour_recommendations_sql(20))
