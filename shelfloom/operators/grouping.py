"""Connected components and community detection for products linked by shared users."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    mode,
    struct,
    when,
    xxhash64,
)

from shelfloom.operators.graph import iterate
from shelfloom.operators.review_stats import reviewed_pairs
from shelfloom.skew import HotKeys, salted_join
from shelfloom.sources.scratch import (
    materialize,
    materialize_as_table,
    materialize_as_table_with_metric,
)


def connected_components(reviews: DataFrame) -> DataFrame:
    """Return each product's connected ``component`` (its smallest product ID) and component size.

    Each user is replaced by edges from their products to one of those products, the anchor. This
    preserves connectivity between products with at most one edge per review.
    """
    pairs = materialize(reviewed_pairs(reviews))
    anchors = pairs.groupBy("user_id").agg(F.min("parent_asin").alias("anchor"))
    anchor_edges = materialize_as_table(
        salted_join(pairs, anchors, ["user_id"], ["parent_asin"])
        .groupBy("parent_asin", "anchor")
        .count()
    )
    roots = find_component_roots(anchor_edges, "parent_asin", "anchor").toDF(
        "parent_asin", "root"
    )

    is_anchor = col("parent_asin") == col("anchor")
    products = materialize(
        anchor_edges.groupBy("parent_asin")
        .agg(F.sum(when(is_anchor, col("count"))).alias("n_anchored"))
        .join(roots, "parent_asin", "left")
        .withColumn("root", coalesce("root", "parent_asin"))
    )
    sizes = products.groupBy("root").agg(
        F.min("parent_asin").alias("component"),
        count("*").alias("n_products"),
        F.sum("n_anchored").alias("n_users"),
    )
    return salted_join(products, sizes, ["root"], ["parent_asin"]).drop(
        "root", "n_anchored"
    )


def _symmetric_edges(edges: DataFrame, src_column: str, dst_column: str) -> DataFrame:
    """Return distinct (``node``, ``other``) edges in both directions, excluding self-loops."""
    src, dst = col(src_column), col(dst_column)
    forward = struct(src.alias("node"), dst.alias("other"))
    reverse = struct(dst.alias("node"), src.alias("other"))
    return edges.filter(src != dst).select(inline(array(forward, reverse))).distinct()


def find_component_roots(
    edges: DataFrame, src_column: str, dst_column: str
) -> DataFrame:
    """Map each ``node`` that has an edge to another node to the ``root`` of its component.

    Each round contracts every node into the highest-degree node among itself and its neighbours,
    breaking ties with a reseeded hash. Neighbours of a hub merge in one round and paths shrink by a
    constant fraction, so the number of rounds is logarithmic in the length of the longest path.
    """
    contractions = []
    active_edges, n_edges = materialize_as_table_with_metric(
        _symmetric_edges(edges, src_column, dst_column), count("*")
    )
    while n_edges or not contractions:
        hot_keys = HotKeys.of(active_edges, "node")
        contraction = materialize_as_table(
            _best_neighbours(active_edges, hot_keys, seed=len(contractions))
        )
        contractions.append(contraction)
        src_contracted = (
            hot_keys.join(active_edges, contraction, ["other"])
            .select("other", "root")
            .distinct()
        )
        contracted = hot_keys.join(
            src_contracted.toDF("node", "other"), contraction, ["other"]
        )
        active_edges, n_edges = materialize_as_table_with_metric(
            _symmetric_edges(contracted, "root", "other"), count("*")
        )

    roots = contractions.pop()
    for contraction in reversed(contractions):
        resolved = salted_join(
            contraction, roots.toDF("root", "final"), ["root"], ["node"], "left"
        )
        roots = resolved.select("node", coalesce("final", "root").alias("root"))
    return roots


def _best_neighbours(edges: DataFrame, hot_keys: HotKeys, seed: int) -> DataFrame:
    def node_priority(node_column: str) -> Column:
        tiebreaker = xxhash64(node_column, lit(seed)).alias("luck")
        return struct(
            count("*").alias("degree"), tiebreaker, col(node_column).alias("id")
        )

    priorities = edges.groupBy("node").agg(node_priority("node").alias("standing"))
    best_node = greatest(F.max("standing"), node_priority("other"))["id"]
    return (
        hot_keys.join(edges, priorities, ["other"])
        .groupBy("other")
        .agg(best_node)
        .toDF("node", "root")
    )


def detect_communities(
    reviews: DataFrame, neighbours: DataFrame, iterations: int = 10
) -> DataFrame:
    """Run label propagation on the graph of products that are mutual ``neighbours``.

    In each iteration, all products synchronously adopt the most frequent label among themselves and
    their neighbours, with ties going to the smallest label. Degree is bounded by the length of the
    neighbour list, so each row stores its adjacency list and an iteration needs only one shuffle.
    """
    endpoints = ("parent_asin", "neighbour")
    mutual_edges = (
        neighbours.groupBy(
            least(*endpoints).alias("low"), greatest(*endpoints).alias("high")
        )
        .count()
        .filter(col("count") == 2)
    )
    node = col("node")
    initial_state = (
        _symmetric_edges(mutual_edges, "low", "high")
        .groupBy("node")
        .agg(
            array_append(collect_list("other"), node).alias("circle"),
            node.alias("label"),
        )
    )

    def propagate_labels(nodes: DataFrame) -> DataFrame:
        # Edges are symmetric, so collecting a node's voters rebuilds its adjacency list.
        votes = nodes.select(
            explode("circle").alias("node"), node.alias("voter"), "label"
        )
        return votes.groupBy("node").agg(
            collect_list("voter").alias("circle"),
            mode("label", deterministic=True).alias("label"),
        )

    labels = iterate(
        initial_state, propagate_labels, iterations, steps_per_checkpoint=5
    )
    labels = labels.select(node.alias("parent_asin"), "label")
    labels_with_size = salted_join(
        labels, labels.groupBy("label").count(), ["label"], ["parent_asin"]
    )
    products = reviews.select("parent_asin").distinct()
    return products.join(labels_with_size, "parent_asin", "left").select(
        "parent_asin",
        coalesce("label", "parent_asin").alias("community"),
        coalesce("count", lit(1)).alias("community_size"),
    )
