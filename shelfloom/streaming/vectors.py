"""TF-IDF vectors maintained from a stream of cleaned catalog updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct

from shelfloom.operators.changes import EXPORT_POSITION, PRODUCT_KEY
from shelfloom.operators.tfidf import VECTOR_COLUMN, TextWeights
from shelfloom.streaming.sinks import LiveTable


class LiveCatalogVectors(LiveTable):
    """The TF-IDF vector of each product's latest catalog update.

    The ``weights`` are fixed, so these vectors are comparable with any built from the same weights.
    Spark's state store tracks each product's latest update, so stale out-of-order updates are
    ignored without a table lookup.
    """

    keys = PRODUCT_KEY

    def __init__(self, spark: SparkSession, path: str, weights: TextWeights) -> None:
        super().__init__(spark, path)
        self.weights = weights

    def prepare(self, stream: DataFrame) -> DataFrame:
        update = struct(*EXPORT_POSITION, VECTOR_COLUMN)
        latest = max_by(update, struct(*EXPORT_POSITION)).alias("latest")
        by_product = self.weights.vectorize(stream).groupBy(*self.keys)
        return by_product.agg(latest).select(*self.keys, "latest.*")
