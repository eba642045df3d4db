"""Topic modelling of catalog text with online latent Dirichlet allocation (LDA)."""

import math
from dataclasses import dataclass

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_position,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    get,
    lit,
    posexplode,
    when,
)

from shelfloom.functions.catalog import combined_text
from shelfloom.functions.sparse_rows import top_n_indices
from shelfloom.functions.vectors import array_literal
from shelfloom.operators.ranking import number_rows
from shelfloom.operators.terms import word_tokenizer
from shelfloom.sizing import compute_num_partitions
from shelfloom.skew import salted_join
from shelfloom.sources.scratch import materialize, materialize_with_metric

# Fraction of products sampled in each online LDA iteration, regardless of catalog size.
_SUBSAMPLING_RATE = 0.5
_MIN_TASK_PRODUCTS = 500
_MAX_PRODUCTS_PER_TASK = 250_000


@dataclass(frozen=True)
class Topics:
    """Each topic's top terms, and each product's ``topic_mix`` and main topic."""

    terms: list[list[str]]
    products: DataFrame

    @classmethod
    def fit(
        cls,
        products: DataFrame,
        k: int = 20,
        n_terms: int = 10,
        iterations: int = 15,
        n_buckets: int = 2**18,
        max_share: float = 0.1,
    ) -> "Topics":
        """Fit an LDA model with ``k`` topics. Expects one record per product.

        Words that occur in only one product or in more than ``max_share`` of them are dropped as
        uninformative. The rest are assigned round-robin to ``n_buckets`` buckets by descending
        document frequency, and each bucket is represented by its most frequent word. A product
        with no remaining words gets a uniform topic distribution and a null main topic.
        """
        documents = word_tokenizer("text").transform(
            products.withColumn("text", combined_text())
        )
        documents, n_products = materialize_with_metric(
            documents.select("parent_asin", "words"), count("*")
        )
        doc_freqs = materialize(_count_shared_words(documents))
        words = _select_vocabulary(doc_freqs, n_buckets, max(2, n_products * max_share))
        top_words = words.filter(col("rank") <= n_buckets)
        if vocabulary := top_words.toArrow().sort_by("rank")["word"].to_pylist():
            vectorizer = CountVectorizerModel.from_vocabulary(
                vocabulary, "words", "features"
            )
            lda = LDA(
                k=k,
                maxIter=iterations,
                subsamplingRate=_SUBSAMPLING_RATE,
                learningOffset=1.0,
                seed=0,
            )
            if len(vocabulary) == n_buckets:
                documents = _with_bucket_representatives(
                    documents, doc_freqs, words, n_buckets
                )
            n_partitions = _num_training_partitions(documents.sparkSession, n_products)
            term_counts = (
                vectorizer.transform(documents)
                .drop("words")
                .repartition(n_partitions, "parent_asin")
            )
            term_counts = materialize(term_counts.sortWithinPartitions("parent_asin"))
            model = lda.fit(term_counts)
            topic_weights = vector_to_array("topicDistribution").alias("shares")
            distributions = model.transform(term_counts).select(
                "parent_asin", topic_weights
            )
            top_term_indices = top_n_indices(model.topicsMatrix().toArray().T, n_terms)
            terms = [
                [vocabulary[index] for index in topic] for topic in top_term_indices
            ]
        else:
            distributions = documents.select(
                "parent_asin", lit([0.0] * k).alias("shares")
            )
            terms = [[] for _ in range(k)]
        return cls(terms, _summarize_topics(distributions, terms))


def _num_training_partitions(spark: SparkSession, n_products: int) -> int:
    """Use the fewest partitions that keep all cores busy; each sends a term-topic matrix per step."""
    cores = spark.sparkContext.defaultParallelism
    n_waves = max(1, math.ceil(n_products / (cores * _MAX_PRODUCTS_PER_TASK)))
    return min(
        cores * n_waves, compute_num_partitions(spark, n_products, _MIN_TASK_PRODUCTS)
    )


def _count_shared_words(documents: DataFrame) -> DataFrame:
    """Return the document frequency (``count``) of each ``word`` found in at least two products."""
    grouped = documents.select(explode(array_distinct("words")).alias("word")).groupBy(
        "word"
    )
    return grouped.count().filter(col("count") >= 2)


def _select_vocabulary(
    doc_freqs: DataFrame, n_buckets: int, max_doc_freq: float
) -> DataFrame:
    candidates = doc_freqs.filter(col("count") <= max_doc_freq)
    ranked = number_rows(candidates.orderBy(desc("count"), "word"), "rank")
    return ranked.withColumn("bucket", col("rank") % n_buckets)


def _with_bucket_representatives(
    documents: DataFrame, doc_freqs: DataFrame, words: DataFrame, n_buckets: int
) -> DataFrame:
    """Append the bucket representative for each occurrence of a non-representative in ``words``.

    The ``n_buckets`` most frequent words never need mapping, so they are dropped before the shuffle.
    """
    is_representative = col("rank") <= n_buckets
    representatives = words.filter(is_representative).select(
        "bucket", col("word").alias("name")
    )
    mapping = (
        words.filter(~is_representative)
        .join(broadcast(representatives), "bucket")
        .select("word", "name")
    )
    frequent_words = (
        doc_freqs.orderBy(desc("count"), "word").limit(n_buckets).select("word")
    )
    tokens = documents.select("parent_asin", posexplode("words").alias("place", "word"))
    rare_tokens = materialize(
        tokens.join(broadcast(frequent_words), "word", "left_anti")
    )
    joined = salted_join(rare_tokens, mapping, ["word"], ["parent_asin", "place"])
    extra_words = joined.groupBy("parent_asin").agg(collect_list("name").alias("names"))
    all_words = coalesce(concat("words", "names"), "words").alias("words")
    return documents.join(extra_words, "parent_asin", "left").select(
        "parent_asin", all_words
    )


def _summarize_topics(distributions: DataFrame, terms: list[list[str]]) -> DataFrame:
    max_weight = array_max("shares")
    has_words = max_weight > 0
    main_topic = when(has_words, array_position("shares", max_weight).cast("int") - 1)
    term_lists = array_literal(terms, "array<string>")
    uniform_distribution = array_repeat(lit(1 / len(terms)), len(terms))
    return distributions.select(
        "parent_asin",
        when(has_words, col("shares"))
        .otherwise(uniform_distribution)
        .alias("topic_mix"),
        main_topic.alias("main_topic"),
        get(term_lists, main_topic).alias("main_topic_terms"),
    )
