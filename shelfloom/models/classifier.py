"""Logistic regression shared by all binary classification models.

MLlib does the training, and only the coefficients are kept. They form a small, readable table and
allow scoring without the fitted MLlib model, which references its session and cannot be serialized
to executors once that session has used an ``Observation``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_repeat, col, exp, lit

from shelfloom.functions.vectors import array_sum, stored_values
from shelfloom.sources.datasets import write_dataset
from shelfloom.sources.scratch import materialize


def with_features(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Assemble the numeric ``feature_cols`` into a ``features`` vector column."""
    return df.withColumn(
        "features", array_to_vector(array(*feature_cols).cast("array<double>"))
    )


@dataclass(frozen=True, eq=False)
class Classifier:
    """A logistic regression model: one coefficient per ``features`` element, and an intercept."""

    coefficients: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        num_features: int,
        regularization: float,
        iterations: int = 15,
        standardize: bool = True,
    ) -> "Classifier":
        """Train on rows with ``features``, a binary ``label`` (0 or 1) and a ``weight``.

        One all-zero example per class acts as a prior, which keeps the model defined when the
        training data has only one class or is empty.
        """
        prior = examples.sparkSession.range(2, numPartitions=1).select(
            array_to_vector(array_repeat(lit(0.0), num_features)),
            col("id").cast("double"),
            lit(1),
        )
        regression = LogisticRegression(
            weightCol="weight",
            regParam=regularization,
            standardization=standardize,
            maxIter=iterations,
            tol=1e-4,
        )
        training = materialize(
            examples.select("features", "label", "weight").union(prior)
        )
        model = regression.fit(training)
        return cls(model.coefficients.toArray(), model.intercept)

    def with_probability(self, df: DataFrame, output_col: str) -> DataFrame:
        """Replace ``features`` with ``output_col``, the predicted probability of label 1."""
        scaler = ElementwiseProduct(
            scalingVec=Vectors.dense(self.coefficients),
            inputCol="features",
            outputCol="terms",
        )
        margin = self.intercept + array_sum(stored_values("terms"))
        scored = scaler.transform(df).withColumn(output_col, 1 / (1 + exp(-margin)))
        return scored.drop("features", "terms")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model, overwriting any existing one. The intercept is stored at position -1."""
        values = np.r_[self.intercept, self.coefficients]
        table = pa.table(
            {"position": np.arange(len(values)) - 1, "coefficient": values}
        )
        write_dataset(spark.createDataFrame(table).coalesce(1), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Classifier":
        """Load a model written by ``save``."""
        values = (
            spark.read.parquet(path)
            .toArrow()
            .sort_by("position")["coefficient"]
            .to_numpy()
        )
        return cls(values[1:], float(values[0]))
