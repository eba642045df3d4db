"""The k-core of the review graph, computed by iteratively removing (peeling) low-degree nodes.

Degrees are computed once and then decremented as neighbours are removed. Removals cascade through
the *fringe*, the nodes with less than twice the minimum degree. Each fringe node stores its short
adjacency list, so removals propagate without reading any other edges, and within a single task
where possible.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    substr,
    zeroifnull,
)

from shelfloom.operators.review_stats import USER_PRODUCT_KEY, reviewed_pairs
from shelfloom.skew import HotKeys
from shelfloom.sources.scratch import (
    materialize_as_table,
    materialize_as_table_with_metric,
)

FRINGE_NODES_PER_TASK = 200_000


def core(reviews: DataFrame, min_degree: int = 5) -> DataFrame:
    """Return the edges of the k-core, the largest subgraph with all degrees >= ``min_degree``."""
    # Prefix node IDs to avoid collisions between user and product IDs.
    user, product = (concat(lit(side[0]), side) for side in USER_PRODUCT_KEY)
    forward = struct(user.alias("node"), product.alias("other"))
    reverse = struct(product.alias("node"), user.alias("other"))
    edges = materialize_as_table(
        reviewed_pairs(reviews).select(inline(array(forward, reverse)))
    )
    hot_nodes, hot_neighbours = HotKeys.of_each(edges, "node", "other")
    is_below_min = col("degree") < min_degree
    in_fringe = col("degree") < 2 * min_degree
    node_counts = struct(count_if(is_below_min), count_if(in_fringe))

    degrees = edges.groupBy("node").agg(count("*").alias("degree"))
    degrees, (n_below_min, n_fringe) = materialize_as_table_with_metric(
        degrees, node_counts
    )
    while n_below_min:
        fringe_edges = hot_nodes.join(edges, degrees.filter(in_fringe), ["other"])
        fringe = fringe_edges.groupBy("node", "degree").agg(
            collect_list("other").alias("others")
        )
        removed = _cascade(
            fringe, min_degree, math.ceil(n_fringe / FRINGE_NODES_PER_TASK)
        )
        remaining = _decrement_degrees(
            degrees.join(removed, "node", "left_anti"), removed
        )
        # Drop isolated nodes here: with no edges, they would never appear in the next fringe.
        degrees, (n_below_min, n_fringe) = materialize_as_table_with_metric(
            remaining.filter(col("degree") > 0), node_counts
        )
        if n_below_min:
            removed_ids = removed.select("node")
            edges = hot_nodes.join(edges, removed_ids, ["other"], "left_anti")
            edges = hot_neighbours.join(
                edges, removed_ids.toDF("other"), ["node"], "left_anti"
            )
            edges = materialize_as_table(edges)

    user_edges = edges.filter(col("node").startswith("u"))
    core_edges = hot_nodes.join(
        user_edges, degrees.toDF("node", "user_degree"), ["other"]
    )
    core_edges = hot_neighbours.join(
        core_edges, degrees.toDF("other", "product_degree"), ["node"]
    )
    ids = [
        substr(endpoint, lit(2)).alias(side)
        for endpoint, side in zip(("node", "other"), USER_PRODUCT_KEY)
    ]
    return core_edges.select(*ids, "user_degree", "product_degree")


def _decrement_degrees(nodes: DataFrame, removed: DataFrame) -> DataFrame:
    """Decrement each node's ``degree`` by its number of neighbours in ``removed``."""
    decrements = removed.select(explode("others").alias("node")).groupBy("node").count()
    degree = col("degree") - zeroifnull("count")
    return (
        nodes.join(decrements, "node", "left")
        .withColumn("degree", degree)
        .drop("count")
    )


def _cascade(fringe: DataFrame, min_degree: int, n_partitions: int) -> DataFrame:
    """Return ``node`` and ``others`` for fringe nodes to remove, assuming non-fringe nodes remain."""

    def peel_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (partition_batches := list(batches)):
            return
        rows = pa.concat_batches(partition_batches)
        nodes, degrees, neighbours = (column.to_pylist() for column in rows.columns)
        node_to_index = {node: index for index, node in enumerate(nodes)}
        removal_queue = [
            index for index, degree in enumerate(degrees) if degree < min_degree
        ]
        for index in removal_queue:
            for neighbour in (
                node_to_index[node]
                for node in neighbours[index]
                if node in node_to_index
            ):
                degrees[neighbour] -= 1
                if degrees[neighbour] == min_degree - 1:
                    removal_queue.append(neighbour)
        yield rows.append_column("falls", [degree < min_degree for degree in degrees])

    initial_fringe = remaining = (
        materialize_as_table(fringe) if n_partitions > 1 else fringe
    )
    schema = "node string, degree bigint, others array<string>, falls boolean"
    while True:
        peeled = remaining.repartition(n_partitions, "node").mapInArrow(
            peel_partition, schema
        )
        peeled, n_removed = materialize_as_table_with_metric(peeled, count_if("falls"))
        if n_partitions == 1:
            return peeled.filter("falls")
        if not n_removed:
            return materialize_as_table(
                initial_fringe.join(peeled, "node", "left_anti")
            )
        remaining = _decrement_degrees(
            peeled.filter("NOT falls").drop("falls"), peeled.filter("falls")
        )
