"""Product category prediction from text, using multinomial naive Bayes.

The model consists of sums over products, so a product's own contribution can be subtracted when it
is classified. Predictions are therefore leave-one-out and never use the product's own label.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrays_zip,
    arrow_udf,
    col,
    count_if,
    inline,
    isnull,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from shelfloom.functions.sparse_rows import SparseRows
from shelfloom.operators.tfidf import product_unit_vectors
from shelfloom.settings import NUM_BUCKETS
from shelfloom.sources.scratch import materialize, materialize_with_metric

# The model is kept as a DataFrame and sent to tasks in blocks of about this many labels.
LABELS_PER_BLOCK = 256


def predict_categories(
    catalog: DataFrame, num_buckets: int = NUM_BUCKETS, smoothing: float = 0.1
) -> DataFrame:
    """Return each product's ``predicted_category``; null only if no other product is labeled."""
    products = materialize(
        product_unit_vectors(catalog, num_buckets, ["main_category"])
    )
    label_totals, n_labels = materialize_with_metric(
        _label_totals(products), count_if(isnull("buckets"))
    )
    n_blocks = math.ceil(n_labels / LABELS_PER_BLOCK)

    def score_block(scored: DataFrame, block_id: int) -> DataFrame:
        totals = label_totals.filter(
            pmod(xxhash64("main_category"), lit(n_blocks)) == block_id
        )
        return _update_best_label(
            materialize(scored) if block_id else scored, totals, num_buckets, smoothing
        )

    unscored = products.withColumn(
        "best", lit(None).cast("struct<cost: double, label: string>")
    )
    predicted = when(col("best.cost") < math.inf, col("best.label"))
    return reduce(score_block, range(n_blocks), unscored).select(
        "parent_asin", "main_category", predicted.alias("predicted_category")
    )


def _label_totals(products: DataFrame) -> DataFrame:
    """Sum weights into ``mass`` per label and bucket; the null bucket holds the product count."""
    count_entry = struct(
        lit(None).cast("int").alias("buckets"), lit(1.0).alias("weights")
    )
    entries = inline(array_append(arrays_zip("buckets", "weights"), count_entry))
    labeled = products.filter(col("main_category") != "").select(
        "main_category", entries
    )
    return labeled.groupBy("main_category", "buckets").agg(
        F.sum("weights").alias("mass")
    )


def _update_best_label(
    scored: DataFrame, totals: DataFrame, num_buckets: int, smoothing: float
) -> DataFrame:
    """Score the labels in ``totals`` and keep each product's lowest-cost label so far in ``best``.

    Ties go to the label that sorts first.
    """
    block = totals.toArrow().sort_by("main_category")
    if not len(block):
        return scored
    labels = block.filter(pc.is_null(block["buckets"]))
    bucket_sums = block.drop_null()
    label_names = labels["main_category"].combine_chunks()
    label_counts = labels["mass"].to_numpy()
    mass = np.full((num_buckets, len(label_names)), smoothing)
    label_indices = pc.index_in(bucket_sums["main_category"], label_names).to_numpy()
    mass[bucket_sums["buckets"].to_numpy(), label_indices] += bucket_sums[
        "mass"
    ].to_numpy()
    total_mass = mass.sum(axis=0)

    @arrow_udf("struct<cost: double, label: string>")
    def classify(category: pa.Array, buckets: pa.Array, weights: pa.Array) -> pa.Array:
        vectors = SparseRows.of_lists(buckets, weights)
        scores = vectors.times(np.log(mass / total_mass)) + np.log(label_counts)

        label_index = pc.index_in(category, label_names)
        in_block = label_index.is_valid().to_numpy(zero_copy_only=False)
        own_label = label_index.fill_null(0).to_numpy()
        row_ids = vectors.row_of_entry
        row_mass = vectors.row_sums(vectors.weights)
        leave_one_out_mass = (
            mass[vectors.buckets, own_label[row_ids]]
            - vectors.weights * in_block[row_ids]
        )
        with np.errstate(divide="ignore"):
            log_prior = np.log(label_counts[own_label] - in_block)
        scores[np.arange(len(vectors)), own_label] = (
            log_prior
            + vectors.row_sums(vectors.weights * np.log(leave_one_out_mass))
            - row_mass * np.log(total_mass[own_label] - row_mass * in_block)
        )
        predictions = [
            pa.array(-scores.max(axis=1)),
            label_names.take(scores.argmax(axis=1)),
        ]
        return pa.StructArray.from_arrays(predictions, ["cost", "label"])

    block_best = classify("main_category", "buckets", "weights")
    return scored.withColumn("best", least("best", block_best))
