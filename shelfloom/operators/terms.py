"""Term statistics, keywords and hash collision reports for the catalog's vocabulary."""

from pyspark.ml.feature import RegexTokenizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode_outer,
    get,
    inline,
    lit,
    log,
    min_by,
    size,
    sort_array,
    struct,
    transform,
)

from shelfloom.functions.vectors import stored_indices
from shelfloom.operators.ranking import by_score, top_per_group
from shelfloom.operators.tfidf import hash_words, with_terms
from shelfloom.settings import NUM_BUCKETS
from shelfloom.skew import HotKeys
from shelfloom.sources.scratch import materialize_as_table, materialize_with_metric


def word_tokenizer(text_col: str) -> RegexTokenizer:
    """Build a tokenizer that extracts lower-case runs of Unicode letters and digits as ``words``."""
    word_pattern = r"[\p{L}\p{M}\p{N}]+"
    return RegexTokenizer(
        inputCol=text_col, outputCol="words", pattern=word_pattern, gaps=False
    )


def term_occurrences(catalog: DataFrame) -> DataFrame:
    """Count the occurrences of each ``term`` in the catalog. Each task shuffles one row per term."""
    # A plain explode makes Spark add a filter for empty arrays, which tokenizes twice more.
    terms = with_terms(catalog).select(explode_outer("words").alias("term")).dropna()
    return terms.groupBy("term").agg(count("*").alias("n_occurrences"))


def frequent_terms(catalog: DataFrame, min_share: float = 0.0005) -> DataFrame:
    """Return the terms that make up at least ``min_share`` of all ``n_total`` occurrences."""
    counts, n_total = materialize_with_metric(
        term_occurrences(catalog), F.sum("n_occurrences")
    )
    with_total = counts.withColumn("n_total", lit(n_total).cast("bigint"))
    return with_total.filter(col("n_occurrences") / col("n_total") >= min_share)


def bucket_collisions(catalog: DataFrame, num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """Return the term count, occurrence count and most frequent term of each nonempty bucket."""
    vocabulary = term_occurrences(catalog).withColumn("words", array("term"))
    most_frequent = min_by("term", struct(-col("n_occurrences"), "term"))
    return (
        hash_words(vocabulary, num_buckets)
        .groupBy(stored_indices("term_counts")[0].alias("bucket"))
        .agg(
            count("*").alias("n_terms"),
            F.sum("n_occurrences").alias("n_occurrences"),
            most_frequent.alias("top_term"),
            (F.max("n_occurrences") / F.sum("n_occurrences")).alias("top_share"),
        )
    )


def keywords(catalog: DataFrame, k: int = 5) -> DataFrame:
    """Return each record's top ``k`` nonempty terms by TF-IDF weight, without hashing."""
    counted = _with_term_frequencies(with_terms(catalog)).select(
        "record_no", "parent_asin", "terms"
    )
    records, n_records = materialize_with_metric(counted, count("*"))
    postings = records.select("record_no", "parent_asin", inline("terms")).filter(
        col("term") != ""
    )
    doc_freqs = materialize_as_table(
        postings.groupBy("term").agg(count("*").alias("doc_freq"))
    )
    hot_terms = HotKeys.of_sizes(doc_freqs, "doc_freq", "term")
    idf = log((n_records + 1) / (col("doc_freq") + 1))
    weighted = hot_terms.look_up(postings, doc_freqs).select(
        "record_no", "parent_asin", "term", (col("term_count") * idf).alias("weight")
    )
    top_terms = top_per_group(weighted, ["record_no"], [by_score("weight"), "term"], k)
    return top_terms.select("record_no", "rank", "parent_asin", "term", "weight")


def _with_term_frequencies(records: DataFrame) -> DataFrame:
    """Run-length encode the sorted ``words`` into ``terms``: (``term``, ``term_count``) structs.

    Counting within each row avoids the full-text shuffle of grouping by record and term.
    """
    words, starts = col("words"), col("starts")
    positions = transform(words, lambda _, position: position)
    run_starts = F.filter(
        positions, lambda i: ~get(words, i).eqNullSafe(get(words, i - 1))
    )

    def encode_run(start: Column, run_index: Column) -> Column:
        end = coalesce(get(starts, run_index + 1), size(words))
        return struct(
            get(words, start).alias("term"), (end - start).alias("term_count")
        )

    return (
        records.withColumn("words", sort_array(words))
        .withColumn("starts", run_starts)
        .withColumn("terms", transform(starts, encode_run))
    )
