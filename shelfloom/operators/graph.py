"""Iterative algorithms on the bipartite graph of users and the products they reviewed."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from shelfloom.operators.review_stats import (
    USER_PRODUCT_KEY,
    rating_totals,
    reviewed_pairs,
)
from shelfloom.sizing import compute_num_partitions
from shelfloom.skew import HotKeys
from shelfloom.sources.scratch import cached, materialize, materialize_with_metric

USER, PRODUCT = USER_PRODUCT_KEY
_OTHER_SIDE = {USER: PRODUCT, PRODUCT: USER}

# Kept low: edges avoid a shuffle only if they have as many partitions as the shuffled node values.
_MIN_PARTITION_EDGES = 500


@dataclass(frozen=True)
class ReviewGraph:
    """Bipartite graph edges, cached once per side: salted, partitioned and sorted by its key.

    Each step shuffles only one value per node and the partial aggregates, never the edges.
    """

    edges_by: dict[str, DataFrame]
    hot: dict[str, HotKeys]

    @classmethod
    @contextmanager
    def open(cls, edges: DataFrame) -> Iterator["ReviewGraph"]:
        """Partition and cache ``edges``, which must have one row per user-product pair.

        Materialize any results before exiting the context.
        """
        edges, n_edges = materialize_with_metric(edges, F.count("*"))
        hot_keys = dict(
            zip(USER_PRODUCT_KEY, HotKeys.of_each(edges, *USER_PRODUCT_KEY))
        )
        n_partitions = compute_num_partitions(
            edges.sparkSession, n_edges, _MIN_PARTITION_EDGES
        )

        def partition_edges(side: str) -> DataFrame:
            salted = hot_keys[side].scatter(edges, _OTHER_SIDE[side])
            keys = hot_keys[side].salted_keys
            return salted.repartition(n_partitions, *keys).sortWithinPartitions(*keys)

        with cached(partition_edges(USER)) as by_user, cached(
            partition_edges(PRODUCT)
        ) as by_product:
            # Populate both caches: the planner only sees their partitioning once they are materialized.
            by_user.select(USER).union(by_product.select(USER)).count()
            yield cls({USER: by_user, PRODUCT: by_product}, hot_keys)

    def edges_of(self, side: str, nodes: DataFrame) -> DataFrame:
        """Return the edges incident to ``nodes``, joined with the node columns."""
        hot_keys = self.hot[side]
        salted_nodes = hot_keys.replicate(nodes).hint("merge")
        return (
            self.edges_by[side].join(salted_nodes, hot_keys.salted_keys).drop("_salt")
        )

    def gather(self, side: str, source_nodes: DataFrame | None = None) -> GroupedData:
        """Group edges by ``side``, first joining ``source_nodes`` on the opposite side if given."""
        opposite = _OTHER_SIDE[side]
        edges = (
            self.edges_by[opposite]
            if source_nodes is None
            else self.edges_of(opposite, source_nodes)
        )
        return edges.groupBy(side)


def iterate(
    state: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    iterations: int,
    steps_per_checkpoint: int,
) -> DataFrame:
    """Apply ``step`` a fixed number of times, truncating lineage periodically and at the end."""
    for remaining in reversed(range(iterations)):
        state = step(state)
        if remaining % steps_per_checkpoint == 0:
            state = materialize(state)
    return state


def product_pagerank(
    reviews: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each product's PageRank ``score``, initialized to 1. ``iterations`` must be even.

    Product scores depend only on the previous user scores and vice versa, so only one side per
    iteration affects the result, and only that side is computed.
    """
    if iterations < 2 or iterations % 2:
        raise ValueError("iterations must be even and positive")
    score = (1 - damping) + damping * F.sum("share")
    degree = F.count("*")
    with ReviewGraph.open(reviewed_pairs(reviews)) as graph:

        def propagate_scores(products: DataFrame) -> DataFrame:
            contributions = products.select(
                PRODUCT, (col("score") / col("n_users")).alias("share")
            )
            users = graph.gather(USER, contributions).agg(
                (score / degree).alias("share")
            )
            return graph.gather(PRODUCT, users).agg(
                degree.alias("n_users"), score.alias("score")
            )

        initial_scores = graph.gather(PRODUCT).agg(
            degree.alias("n_users"), lit(1.0).alias("score")
        )
        return iterate(
            initial_scores, propagate_scores, iterations // 2, steps_per_checkpoint=2
        )


@dataclass(frozen=True)
class RatingBiases:
    """Baseline rating model: the global ``mean`` plus a user bias and a product bias.

    ``users`` and ``products`` both have ``bias`` and ``n_reviews`` columns.
    """

    mean: float | None
    users: DataFrame
    products: DataFrame

    @classmethod
    def fit(
        cls, reviews: DataFrame, iterations: int = 10, damping: float = 5
    ) -> "RatingBiases":
        """Alternately fit product and user biases, shrunk towards 0 by the ``damping`` pseudo-count."""
        if iterations < 1:
            raise ValueError("iterations must be positive")
        count = col("review_count")
        rating_sum = col("rating_sum")
        (mean,) = reviews.agg(avg("rating")).first()
        with ReviewGraph.open(rating_totals(reviews, *USER_PRODUCT_KEY)) as graph:

            def fit_biases(side: str, fixed_biases: DataFrame | None) -> DataFrame:
                expected = lit(mean or 0.0) + (
                    0 if fixed_biases is None else col("bias")
                )
                bias = F.sum(rating_sum - count * expected) / (F.sum(count) + damping)
                grouped = graph.gather(side, fixed_biases)
                return grouped.agg(F.sum(count).alias("n_reviews"), bias.alias("bias"))

            products = iterate(
                materialize(fit_biases(PRODUCT, None)),
                lambda previous: fit_biases(PRODUCT, fit_biases(USER, previous)),
                iterations - 1,
                steps_per_checkpoint=3,
            )
            return cls(mean, materialize(fit_biases(USER, products)), products)

    def adjusted_ratings(self) -> DataFrame:
        """Return the global mean plus the bias for each product and each user."""
        adjusted = (col("bias") + (self.mean or 0.0)).alias("adjusted_rating")
        products = self.products.select(lit("product"), PRODUCT, "n_reviews", adjusted)
        users = self.users.select(lit("user"), USER, "n_reviews", adjusted)
        return products.union(users).toDF(
            "kind", "id", "review_count", "adjusted_rating"
        )
