"""DuckDB reference SQL for the queries in ``graphs``."""

from shelfloom.plans.common_sql import EDGES, VALID_REVIEWS, with_ctes
from shelfloom.plans.recommendations_sql import NEIGHBOURS

# Iteratively prune edges with an endpoint below the minimum degree, until convergence.
GRAPH_CORE = with_ctes(
    VALID_REVIEWS,
    EDGES,
    """steps AS (
        SELECT *, 5::BIGINT AS user_degree, 5::BIGINT AS product_degree, false AS settled FROM edges
        UNION ALL
        SELECT *, min(least(user_degree, product_degree)) OVER () >= 5
        FROM (
            SELECT user_id, parent_asin, count(*) OVER (PARTITION BY user_id) AS user_degree,
                count(*) OVER (PARTITION BY parent_asin) AS product_degree
            FROM steps s WHERE NOT settled AND least(s.user_degree, s.product_degree) >= 5))""",
    select="SELECT * EXCLUDE (settled) FROM steps WHERE settled",
)

COMPONENTS = with_ctes(
    VALID_REVIEWS,
    EDGES,
    """links AS (
        SELECT DISTINCT a.parent_asin, b.parent_asin AS other
        FROM edges a JOIN edges b USING (user_id)),
    reached AS (
        SELECT parent_asin, parent_asin AS origin FROM links
        GROUP BY parent_asin HAVING min(other) = parent_asin
        UNION
        SELECT other, origin FROM reached JOIN links USING (parent_asin)),
    labels AS (SELECT parent_asin, min(origin) AS component FROM reached GROUP BY ALL),
    sizes AS (
        SELECT component, count(DISTINCT parent_asin) AS n_products,
            count(DISTINCT user_id) AS n_users
        FROM labels JOIN edges USING (parent_asin) GROUP BY ALL)""",
    select="SELECT * FROM labels JOIN sizes USING (component)",
)

PAGERANK = with_ctes(
    VALID_REVIEWS,
    EDGES,
    """arcs AS (
        SELECT *, count(*) OVER (PARTITION BY node) AS degree FROM (
            SELECT 'u' || user_id AS node, 'p' || parent_asin AS target FROM edges
            UNION ALL SELECT 'p' || parent_asin, 'u' || user_id FROM edges)),
    scores AS (
        SELECT DISTINCT node, 1::DOUBLE AS score, 0 AS iteration FROM arcs
        UNION ALL
        SELECT target, 0.15 + 0.85 * sum(score / degree), iteration + 1
        FROM scores JOIN arcs USING (node) WHERE iteration < 20 GROUP BY target, iteration)""",
    select="""
    SELECT parent_asin, count(*) AS n_users, any_value(score) AS score
    FROM edges JOIN scores ON node = 'p' || parent_asin WHERE iteration = 20 GROUP BY ALL""",
)


def _bias_iteration(number: int) -> str:
    return f"""
    products_{number} AS MATERIALIZED (
        SELECT parent_asin, count(*) AS n, sum(rating - mu - bias) / (count(*) + 5) AS bias
        FROM centred JOIN users_{number - 1} USING (user_id) GROUP BY parent_asin),
    users_{number} AS MATERIALIZED (
        SELECT user_id, count(*) AS n, sum(rating - mu - bias) / (count(*) + 5) AS bias
        FROM centred JOIN products_{number} USING (parent_asin) GROUP BY user_id)"""


RATING_BIASES = with_ctes(
    VALID_REVIEWS,
    """centred AS (SELECT user_id, parent_asin, rating, avg(rating) OVER () AS mu FROM valid),
    users_0 AS (SELECT DISTINCT user_id, 0 AS bias FROM valid)""",
    *map(_bias_iteration, range(1, 11)),
    select="""
    SELECT kind, parent_asin AS id, n AS review_count,
        (SELECT avg(rating) FROM valid) + bias AS adjusted_rating
    FROM (SELECT 'product' AS kind, * FROM products_10 UNION ALL SELECT 'user', * FROM users_10)""",
)

COMMUNITIES = with_ctes(
    VALID_REVIEWS,
    EDGES,
    NEIGHBOURS,
    """links AS (
        (SELECT parent_asin, neighbour FROM neighbours
        INTERSECT SELECT neighbour, parent_asin FROM neighbours)
        UNION SELECT parent_asin, parent_asin FROM edges),
    labels AS (
        SELECT DISTINCT parent_asin, parent_asin AS community, 0 AS iteration FROM edges
        UNION ALL
        SELECT neighbour, first(community ORDER BY votes DESC, community), iteration + 1
        FROM (
            SELECT neighbour, community, iteration, count(*) AS votes
            FROM labels JOIN links USING (parent_asin) WHERE iteration < 10 GROUP BY ALL)
        GROUP BY neighbour, iteration)""",
    select="""
    SELECT parent_asin, community, count(*) OVER (PARTITION BY community) AS community_size
    FROM labels WHERE iteration = 10""",
)

SIMILAR_USERS = with_ctes(
    VALID_REVIEWS,
    EDGES,
    """members AS (
        SELECT *, count(*) OVER (PARTITION BY user_id) AS size FROM edges QUALIFY size >= 5)""",
    select="""
    SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS common_products,
        count(*) / (any_value(a.size + b.size) - count(*)) AS jaccard
    FROM members a JOIN members b USING (parent_asin) WHERE a.user_id < b.user_id
    GROUP BY ALL HAVING jaccard >= 0.5""",
)
