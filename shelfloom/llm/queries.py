"""Predefined corpus queries. Each takes a SparkSession and a directory of Parquet tables.

Each query applies one operator to a whole table. Where the operator's output is as large as the
corpus, the query returns digests, which are enough to compare two runs or two implementations.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    crc32,
    expr,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from shelfloom.llm.chat import rotate_perspectives
from shelfloom.llm.corpus import is_held_out, read_corpus_table, tokenizer_file
from shelfloom.llm.decontamination import find_contamination
from shelfloom.llm.neighbours.search import nearest_neighbours
from shelfloom.llm.repeats.removal import repeated_spans
from shelfloom.llm.scoring.model import LanguageModel
from shelfloom.llm.simhash import near_duplicate_groups
from shelfloom.llm.tokens import bpe
from shelfloom.llm.tokens.counts import section_token_counts
from shelfloom.llm.tokens.files import read_token_files, write_token_files
from shelfloom.llm.toxicity.classifier import ToxicityModel
from shelfloom.sources.scratch import new_scratch_path

BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"
END_ID = 1

# One fold of the documents is held out of training for model evaluation.
TOXICITY_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document statistics on duplicate 400-byte substrings and a digest of the rest.

    ``n_passage_bytes`` also counts shorter duplicate passages that have more than 50 words.
    """
    spans = repeated_spans(
        read_corpus_table(spark, folder, "documents"), with_long_passages=True
    )

    def sum_span_lengths(column_name: str) -> Column:
        zero = lit(0).cast("long")
        return aggregate(
            column_name, zero, lambda acc, span: acc + span["stop"] - span["start"]
        )

    return spans.select(
        "doc_id",
        "n_bytes",
        sum_span_lengths("removed").alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        sum_span_lengths("long_passages").alias("n_passage_bytes"),
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its ids and decoded text."""
    documents = read_corpus_table(spark, folder, "documents")
    encoded = bpe.encode(
        documents, tokenizer_file(BYTE_VOCABULARY), packed=True, with_decoded=True
    )
    return encoded.select(
        "doc_id",
        expr("length(ids) div 4").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def rotated_dialogues(spark: SparkSession, folder: str) -> DataFrame:
    """Return one chat example with its loss mask per conversation and participant."""
    return rotate_perspectives(read_corpus_table(spark, folder, "conversations"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability from a model trained without held-out labels."""
    documents = read_corpus_table(spark, folder, "documents")
    train_labels = read_corpus_table(spark, folder, "labels").filter(
        ~is_held_out(TOXICITY_FOLDS)
    )
    scores = ToxicityModel.fit(documents, train_labels).score(documents)
    return scores.select(
        "doc_id",
        is_held_out(TOXICITY_FOLDS).alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 nearest neighbours by inner product for every twentieth embedding."""
    embeddings = read_corpus_table(spark, folder, "embeddings")
    return nearest_neighbours(
        embeddings.filter(col("vec_id") % 20 == 0), embeddings, k=20
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def line_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's total and per-line byte-level BPE token counts."""
    documents = read_corpus_table(spark, folder, "documents")
    return section_token_counts(documents, tokenizer_file(BYTE_VOCABULARY))


def context_mixing_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's likelihood under the context-mixing model and a unigram baseline."""
    documents = read_corpus_table(spark, folder, "documents")
    model = LanguageModel.fit(documents.filter(~is_held_out(LANGUAGE_MODEL_FOLDS)))
    return model.score(documents).select(
        "doc_id",
        is_held_out(LANGUAGE_MODEL_FOLDS).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.unigrams.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Pair each benchmark item with the documents that contain at least 80% of its shingles."""
    documents = read_corpus_table(spark, folder, "documents")
    return find_contamination(documents, read_corpus_table(spark, folder, "benchmark"))


def token_file_round_trip(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the corpus as compressed token files, read them back and summarize each document."""
    path = output or new_scratch_path(spark, "tokens")
    documents = read_corpus_table(spark, folder, "documents")
    write_token_files(documents, path, tokenizer_file(WORD_VOCABULARY), END_ID)
    return read_token_files(spark, path, packed=True).select(
        "doc_id",
        "start",
        expr("length(ids) div 4").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )
