"""Builders for small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable
from string import ascii_lowercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Rows = list[tuple[int | None, str | None]]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row key_id key_hash copy score votes fingerprint start unique n_bytes kept_runs ids sections "
    "item_id toxic held_out word part shard"
).split()
_SYLLABLES = "ka lo mi ru te van sho é ñu bri dor ß pel qua zi".split()


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(words)


def generate_short_word_text(seed: int, n_words: int) -> str:
    """Generate four-letter ASCII words, so that even 80 words take fewer than 400 bytes."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(ascii_lowercase, k=4)) for _ in range(n_words))


def make_edge_case_rows() -> Rows:
    """Return rows with nulls, empty, blank and very long text, and duplicate rows and ids."""
    duplicate_row = (905, generate_text(905, 120))
    return [
        (900, None),
        (901, ""),
        (902, " \t\n "),
        (903, generate_text(903, 60_000)),
        (904, "x" * 3000),
        duplicate_row,
        duplicate_row,
        (906, generate_text(906, 90)),
        (906, generate_text(907, 90)),
        (None, generate_text(908, 90)),
        (None, None),
        (-(2**62), "Ünï 😀 漢字   it's\x00 12"),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], n_partitions: int = 3
) -> DataFrame:
    """Build a ``doc_id``/``text`` DataFrame with extra columns to expose name collisions."""
    df = spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(
        n_partitions
    )
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in the same order as ``tests.builders.collect_sorted_tuples``."""
    return sorted(rows, key=repr)
