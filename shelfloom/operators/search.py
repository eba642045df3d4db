"""Exact TF-IDF similarity search for query phrases, in a single scan of the product vectors."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from shelfloom.functions.vectors import entries
from shelfloom.operators.cleaning import latest_products
from shelfloom.operators.ranking import by_score, top_per_group
from shelfloom.operators.tfidf import (
    VECTOR_COLUMN,
    CatalogVectors,
    hash_words,
    tokenize,
    normalize_vectors,
)

# Capped because the phrases are broadcast. For a full table of queries, see ``nearest``.
MAX_PHRASE_CHARACTERS = 100_000


def search_products(
    catalog: CatalogVectors, phrases: Sequence[str], k: int = 20
) -> DataFrame:
    """Return the top ``k`` products per phrase by positive cosine similarity (``score``)."""
    if sum(map(len, phrases)) > MAX_PHRASE_CHARACTERS:
        raise ValueError(
            f"the phrases may have at most {MAX_PHRASE_CHARACTERS} characters in all"
        )
    unique_phrases = pa.table({"phrase": pa.array(phrases, pa.string()).unique()})
    tokens = tokenize(
        catalog.records.sparkSession.createDataFrame(unique_phrases), "phrase"
    )
    phrase_entries = (
        normalize_vectors(
            catalog.weights.weigh(hash_words(tokens, catalog.weights.num_buckets))
        )
        .select("phrase", entries(VECTOR_COLUMN))
        .withColumnRenamed("weight", "phrase_weight")
    )
    scores = (
        normalize_vectors(latest_products(catalog.records))
        .select("parent_asin", entries(VECTOR_COLUMN))
        .join(broadcast(phrase_entries), "bucket")
        .groupBy("parent_asin", "phrase")
        .agg(F.sum(col("weight") * col("phrase_weight")).alias("score"))
        .filter(col("score") > 0)
    )
    top_k = top_per_group(scores, ["phrase"], [by_score("score"), "parent_asin"], k)
    return top_k.select("phrase", "rank", "parent_asin", "score")
