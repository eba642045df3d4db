"""Sentiment classification of review text, with labels derived from the ratings."""

from dataclasses import dataclass

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, lower, upper

from shelfloom.models.classifier import Classifier
from shelfloom.operators.terms import word_tokenizer
from shelfloom.settings import LIKED_RATING


def _with_word_features(reviews: DataFrame, num_buckets: int) -> DataFrame:
    # Lowercasing then uppercasing also case-folds letters like the sharp s, which becomes "SS".
    case_folded = reviews.withColumn(
        "content", upper(lower(concat_ws(" ", "title", "text")))
    )
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=num_buckets, binary=True
    )
    return hashing_tf.transform(word_tokenizer("content").transform(case_folded)).drop(
        "content", "words"
    )


@dataclass(frozen=True)
class SentimentModel:
    """Logistic regression on binary bag-of-words features from a review's title and text."""

    classifier: Classifier

    @classmethod
    def fit(
        cls, reviews: DataFrame, num_buckets: int = 2**16, regularization: float = 0.001
    ) -> "SentimentModel":
        """Train the classifier, labeling reviews rated at least ``LIKED_RATING`` as positive."""
        examples = _with_word_features(reviews, num_buckets).withColumns(
            {"label": (col("rating") >= LIKED_RATING).cast("double"), "weight": lit(1)}
        )
        return cls(
            Classifier.fit(examples, num_buckets, regularization, standardize=False)
        )

    def score(self, reviews: DataFrame) -> DataFrame:
        """Add ``sentiment``, the probability that a review is positive based only on its words."""
        featurized = _with_word_features(reviews, len(self.classifier.coefficients))
        return self.classifier.with_probability(featurized, "sentiment")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model, overwriting any existing one."""
        self.classifier.save(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SentimentModel":
        """Load a model written by ``save``."""
        return cls(Classifier.load(spark, path))
