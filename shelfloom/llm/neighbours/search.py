"""Distributed random projection search over a whole table.

The top levels of the kd-tree partition the projected space into cells. Each cell is stored as one
shard, or as several if near-duplicates skew it. A query first searches its home shard. Its k-th
best score there determines, by the same termination condition, which other shards to probe. Each
task gets one shard and one block of the queries routed to that shard, both of bounded size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sqrt,
    when,
    xxhash64,
)

from shelfloom.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    concat_ranges,
    to_list_array,
)
from shelfloom.llm.corpus import arrow_schema, broadcast_if_small
from shelfloom.llm.neighbours.kd_tree import KdTree
from shelfloom.llm.neighbours.projected import Projection, ShardIndex
from shelfloom.sizing import get_shuffle_partitions
from shelfloom.sources.scratch import materialize_as_table

_VECTOR_SCHEMA = "id long, vector array<double>"
_MATCH_SCHEMA = "query_id long, vec_id long, score double"
_SAMPLED_POINTS_PER_CELL = 16
_QUERIES_PER_PASS = 1024
_ROUTES_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class SearchSettings:
    """Search parameters. Each true neighbour is found with probability at least ``confidence``.

    ``n_axes`` is the number of projections. Cells are fitted on up to about ``sample_rows`` points,
    and each task gets up to about ``shard_rows`` vectors and ``block_rows`` queries.
    """

    n_axes: int = 12
    confidence: float = 0.97
    shard_rows: int = 16_384
    block_rows: int = 16_384
    sample_rows: int = 100_000


def nearest_neighbours(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` of each query's top ``k``.

    Both tables have ``vec_id`` and ``embedding``. The score is the exact inner product in double
    precision, ties are broken by the smaller id, and the item with the query's own id is excluded.

    A row is dropped if its id or vector is null, or the vector is empty, zero or has a null or
    non-finite component. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the
    lexicographically greatest vector. Other columns are ignored, and if either table is empty, so
    is the result.
    """
    if k < 1:
        raise ValueError("k must be positive")
    valid_queries = materialize_as_table(_get_valid_vectors(queries))
    # Among identical vectors only the k smallest ids can be returned; keep one more for self-matches.
    dup_rank = row_number().over(Window.partitionBy("vector").orderBy("id"))
    valid_items = materialize_as_table(
        _get_valid_vectors(items).withColumn("n", dup_rank).filter(col("n") <= k + 1)
    )
    max_dims = F.max(size("vector"))
    norm = sqrt(_sum_of_squares(col("vector")))
    n_items, n_dims, max_norm = valid_items.agg(
        F.count("*"), max_dims, F.max(norm)
    ).first()
    n_dims = max(n_dims or 1, valid_queries.agg(max_dims).first()[0] or 1)
    projection = Projection.draw(
        n_dims, max_norm or 1.0, settings.n_axes, settings.confidence
    )
    index = _Index.build(valid_items.drop("n"), n_items, projection, settings)

    unbounded = valid_queries.withColumn("floor", lit(-math.inf))
    home_matches = materialize_as_table(index.search(unbounded, k, at_home=True))
    min_scores = home_matches.groupBy(col("query_id").alias("id")).agg(
        when(F.count("*") == k, F.min("score")).alias("floor")
    )
    bounded = materialize_as_table(
        valid_queries.join(min_scores, "id", "left").fillna(-math.inf, ["floor"])
    )
    matches = home_matches.union(index.search(bounded, k, at_home=False))
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


@dataclass(frozen=True)
class _ShardLayout:
    """Maps cells to shards: cell ``i`` has those from ``shard_offsets[i]`` to the next offset."""

    projection: Projection
    cells: KdTree
    shard_offsets: np.ndarray

    def visits(self, queries: pa.RecordBatch, at_home: bool) -> pa.RecordBatch:
        """Route queries to shards, returning one row per query and ``shard`` to probe."""
        vectors = _to_matrix(queries, self.projection)
        n_shards = np.diff(self.shard_offsets)
        points = self.projection.of_queries(vectors)
        home_cells = self.cells.leaves_of(points)
        home_shards = (
            self.shard_offsets[home_cells]
            + queries["salt"].to_numpy() % n_shards[home_cells]
        )
        if at_home:
            return queries.append_column("shard", pa.array(home_shards))
        sq_radii = self.projection.reach(vectors, queries["floor"].to_numpy())
        rows, cells = np.nonzero(self.cells.gaps(points) <= sq_radii[:, None])
        rows = np.repeat(rows, n_shards[cells])
        shards = concat_ranges(self.shard_offsets[cells], n_shards[cells])
        not_home = shards != home_shards[rows]
        return queries.take(rows[not_home]).append_column(
            "shard", pa.array(shards[not_home])
        )


@dataclass(frozen=True)
class _Index:
    """A distributed index in which each row of ``items`` is assigned to a ``shard``."""

    items: DataFrame
    layout: _ShardLayout
    block_rows: int

    @classmethod
    def build(
        cls,
        items: DataFrame,
        n_items: int,
        projection: Projection,
        settings: SearchSettings,
    ) -> "_Index":
        cells = _fit_cells(items, n_items, projection, settings)

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                points = projection.of_items(_to_matrix(batch, projection))
                yield batch.append_column(
                    "cell", pa.array(cells.leaves_of(points), pa.int32())
                )

        with_cells = materialize_as_table(
            items.mapInArrow(assign_cells, f"{_VECTOR_SCHEMA}, cell int")
        )
        sizes = dict(with_cells.groupBy("cell").count().collect())
        n_shards = [
            -(-sizes.get(cell, 1) // settings.shard_rows)
            for cell in range(cells.n_leaves)
        ]
        offsets = lengths_to_offsets(np.array(n_shards))
        offset, count = (
            lit(np.asarray(lookup))[col("cell")] for lookup in (offsets, n_shards)
        )
        shard = (offset + pmod(xxhash64("id"), count)).alias("shard")
        layout = _ShardLayout(projection, cells, offsets)
        return cls(
            with_cells.select("id", "vector", shard), layout, settings.block_rows
        )

    def search(self, queries: DataFrame, k: int, at_home: bool) -> DataFrame:
        """Return the top ``k`` in each query's home shard, or in each other shard in its radius."""
        layout = self.layout
        schema = arrow_schema(_MATCH_SCHEMA)
        n_shards = int(layout.shard_offsets[-1])
        batch_size = max(1, _ROUTES_PER_BATCH // (1 if at_home else n_shards))

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), batch_size):
                    yield layout.visits(batch.slice(start, batch_size), at_home)

        def search_shard(query_block: pa.Table, shard: pa.Table) -> pa.Table:
            if not len(shard):
                return schema.empty_table()
            (items,) = shard.sort_by("id").combine_chunks().to_batches()
            projection, matches = layout.projection, []
            index = ShardIndex(
                items["id"].to_numpy(), _to_matrix(items, projection), projection
            )
            for batch in query_block.to_batches(_QUERIES_PER_PASS):
                args = (
                    batch["id"].to_numpy(),
                    _to_matrix(batch, projection),
                    batch["floor"].to_numpy(),
                )
                matches.append(
                    pa.record_batch(list(index.search(*args, k)), schema=schema)
                )
            return pa.Table.from_batches(matches, schema)

        salted = queries.select("id", "vector", "floor", xxhash64("id").alias("salt"))
        routed = salted.mapInArrow(
            route_queries, f"{_VECTOR_SCHEMA}, floor double, salt long, shard long"
        )
        n_blocks = ceil(F.count("*") / self.block_rows).alias("n_blocks")
        block_counts = materialize_as_table(routed.groupBy("shard").agg(n_blocks))

        def group_by_block(df: DataFrame, block: Column) -> GroupedData:
            joined = df.join(broadcast_if_small(block_counts, n_shards), "shard")
            blocks = joined.withColumn("block", block).drop("n_blocks")
            shuffled = blocks.repartition(
                get_shuffle_partitions(df.sparkSession), "shard", "block"
            )
            return shuffled.groupBy("shard", "block")

        salted_block = pmod(xxhash64("salt"), "n_blocks")
        all_blocks = explode(sequence(lit(0), col("n_blocks") - 1))
        cogrouped = group_by_block(routed, salted_block).cogroup(
            group_by_block(self.items, all_blocks)
        )
        return cogrouped.applyInArrow(search_shard, _MATCH_SCHEMA)


def _fit_cells(
    items: DataFrame, n_items: int, projection: Projection, settings: SearchSettings
) -> KdTree:
    def project_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = projection.of_items(_to_matrix(batch, projection))
            offsets = np.arange(len(batch) + 1) * settings.n_axes
            yield pa.record_batch({"point": to_list_array(offsets, points.ravel())})

    sample = items.filter(
        pmod(xxhash64("id"), lit(max(n_items, 1))) < settings.sample_rows
    )
    points = (
        sample.mapInArrow(project_items, "point array<double>")
        .toArrow()["point"]
        .combine_chunks()
    )
    n_cells = min(
        n_items // settings.shard_rows, len(points) // _SAMPLED_POINTS_PER_CELL
    )
    matrix = points.flatten().to_numpy().reshape(-1, settings.n_axes)
    return KdTree.build(matrix, n_cells.bit_length())


def _get_valid_vectors(df: DataFrame) -> DataFrame:
    """Return one valid ``vector`` per ``id``. The norm check also rejects null or NaN components."""
    vector = col("embedding").cast("array<double>")
    row_id = col("vec_id").cast("long")
    sq_norm = _sum_of_squares(vector)
    valid_df = df.filter(row_id.isNotNull() & (sq_norm > 0) & (sq_norm < math.inf))
    return valid_df.groupBy(row_id.alias("id")).agg(F.max(vector).alias("vector"))


def _sum_of_squares(vector: Column) -> Column:
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x * x)


def _to_matrix(batch: pa.RecordBatch, projection: Projection) -> np.ndarray:
    offsets, values = from_list_array(batch["vector"])
    matrix = np.zeros((len(batch), projection.width))
    matrix[np.arange(projection.width) < np.diff(offsets)[:, None]] = values.to_numpy()
    return matrix
