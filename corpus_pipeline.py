"""Preprocess raw documents into token ids for language-model training.

Each stage takes a session, the previous stage's output, and the input table directory. All but
the last preserve the input columns. See each underlying operator for its handling of nulls, empty
and long texts, ties and duplicate rows. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from shelfloom.llm.corpus import is_held_out, read_corpus_table, tokenizer_file
from shelfloom.llm.decontamination import drop_contaminated
from shelfloom.llm.queries import BYTE_VOCABULARY, TOXICITY_FOLDS
from shelfloom.llm.repeats.removal import is_long_passage, remove_repeats
from shelfloom.llm.simhash import drop_near_duplicates
from shelfloom.llm.tokens import bpe
from shelfloom.llm.toxicity.classifier import ToxicityModel
from shelfloom.session import session_builder
from shelfloom.sources.scratch import materialize_as_table

# A 51-word passage exceeds this many bytes unless its words average fewer than three letters.
MATCH_BYTES = 200


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity classifier on ``docs`` and ``labels``; keep documents scoring below 0.5.

    Null and empty texts count as non-toxic, and identical texts are kept or dropped together.
    """
    labels = read_corpus_table(spark, sf_dir, "labels").filter(
        ~is_held_out(TOXICITY_FOLDS)
    )
    return ToxicityModel.fit(docs, labels).drop_toxic(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id in each group.

    Null and blank texts form one group, and duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of over 50 words or at least 400 bytes, and update ``n_chars``.

    Shorter passages, such as licence lines, are kept, as is anything under ``MATCH_BYTES``. Matches
    overlapping by about that much are merged into one passage, even if they match different
    documents. Documents that lose all their text are dropped. Null and empty texts are unchanged.
    """
    length_column = "n_chars" if "n_chars" in docs.columns else None
    return remove_repeats(
        docs, MATCH_BYTES, length_column=length_column, only=is_long_passage
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, BPE ``ids``, byte ``offsets``, ``n_tokens`` and ``text`` for each row.

    The text is decoded from the ids, so it matches the model's input. Null text becomes empty.
    """
    encoded = bpe.encode(docs, tokenizer_file(BYTE_VOCABULARY), with_decoded=True)
    new_cols = {
        "n_tokens": size("ids").cast("long"),
        "text": col("decoded").cast("string"),
    }
    return encoded.withColumns(new_cols).drop("decoded")


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("simhash_near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all ``STAGES`` on ``documents``, materializing each as Parquet in shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("tables", help="the folder of documents, labels and benchmark")
    parser.add_argument("output", help="a new folder for the tokenized documents")
    arguments = parser.parse_args()
    run(session_builder().getOrCreate(), arguments.tables).write.parquet(
        arguments.output
    )
