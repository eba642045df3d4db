"""Test containment search against a brute-force comparison of all document-item pairs."""

import random
import re

import pytest

from shelfloom.llm import queries
from shelfloom.llm.decontamination import (
    ContainmentRule,
    drop_contaminated,
    find_contamination,
)
from tests.builders import collect_sorted_tuples
from tests.llm.corpora import (
    Rows,
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)


def shingles(text: str | None) -> set[tuple]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def brute_force(rows: Rows, items: Rows) -> list[tuple]:
    item_shingles = [
        (item_id, shingles(text)) for item_id, text in set(items) if shingles(text)
    ]
    doc_shingles = [(doc_id, shingles(text)) for doc_id, text in rows]
    scored_pairs = [
        (d, i, len(doc & item) / len(item))
        for d, doc in doc_shingles
        for i, item in item_shingles
    ]
    return sort_rows(pair for pair in scored_pairs if pair[2] >= 0.8)


def make_benchmark_df(spark, items: Rows):
    return (
        make_documents_df(spark, items)
        .drop("item_id")
        .withColumnRenamed("doc_id", "item_id")
    )


def make_contaminated_corpus() -> tuple[Rows, Rows]:
    """Return documents and the benchmark items of varying lengths that contaminate them.

    Items are inserted in full or truncated, and either split into two halves or given
    different case and punctuation.
    """
    rng, rows = random.Random(0), []
    items = [
        (n, generate_text(1000 + n, size))
        for n, size in enumerate([5, 6, 9, 14, 21, 37, 70, 300])
    ]
    for doc_id in range(160):
        words = items[doc_id % len(items)][1].split()
        prefix = words[: round(len(words) * rng.choice([0.5, 0.8, 0.85, 0.9, 1]))]
        halves = " ".join(prefix[: len(prefix) // 2 + 4]), " ".join(
            prefix[len(prefix) // 2 :]
        )
        variants = [
            f"“{', '.join(prefix).replace('k', 'K')}”",
            f" {generate_text(5, 900)} ".join(halves),
        ]
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id, 700)}\n{rng.choice(variants)} {generate_text(1, 9)}",
            )
        )
    edge_case_items = [
        items[3],
        (None, items[4][1]),
        (20, None),
        (21, ""),
        (22, "ka lo"),
    ]
    return rows + make_edge_case_rows(), [
        *items,
        *edge_case_items,
        (23, generate_text(905, 30)),
        (24, generate_text(908, 30)),
    ]


@pytest.mark.parametrize("rule", [ContainmentRule(), ContainmentRule(block_bytes=3000)])
def test_finds_all_contamination_and_drops_affected_documents(spark, rule):
    rows, items = make_contaminated_corpus()
    docs_df = make_documents_df(spark, rows)
    expected = brute_force(rows, items)
    assert 60 < len(expected) < 140
    assert (
        collect_sorted_tuples(
            find_contamination(docs_df, make_benchmark_df(spark, items), rule)
        )
        == expected
    )
    clean_df = drop_contaminated(docs_df, make_benchmark_df(spark, items), rule)
    assert clean_df.dtypes == docs_df.dtypes
    clean_rows = [row for row in rows if not brute_force([row], items)]
    assert collect_sorted_tuples(clean_df, "doc_id", "text") == sort_rows(clean_rows)


def test_empty_inputs_return_no_matches(spark):
    sample_rows = [(1, generate_text(1, 20))]
    for rows, items in (
        ([], sample_rows),
        (sample_rows, []),
        ([(1, None)], sample_rows),
    ):
        assert (
            find_contamination(
                make_documents_df(spark, rows), make_benchmark_df(spark, items)
            ).count()
            == 0
        )


def test_contamination_query_matches_brute_force(spark, tables):
    rows = collect_sorted_tuples(
        spark.read.parquet(f"{tables}/documents.parquet"), "doc_id", "text"
    )
    items = collect_sorted_tuples(spark.read.parquet(f"{tables}/benchmark.parquet"))
    expected = brute_force(rows, items)
    assert (
        expected
        and collect_sorted_tuples(queries.benchmark_contamination(spark, tables))
        == expected
    )
