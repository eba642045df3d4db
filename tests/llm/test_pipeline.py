"""Test the corpus pipeline on injected cases. The toxic text is synthetic test data."""

import re
from collections import Counter
from collections.abc import Callable, Sequence
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.builders import collect_sorted_tuples
from tests.llm.corpora import (
    Rows,
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    generate_short_word_text,
)

PASSAGE = generate_text(500, 90)
ITEM = generate_text(501, 30)
TERSE_PASSAGE = generate_short_word_text(502, 51)
STOCK_PHRASE = generate_short_word_text(503, 45)


def write_corpus(spark, data_dir: Path, rows: Rows, labels: Rows, items: Rows) -> str:
    tables = {
        "documents": make_documents_df(spark, rows).withColumn(
            "n_chars", F.length("text").cast("long")
        ),
        "labels": spark.createDataFrame(labels, "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame(items, "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def words(text: bytes) -> tuple[bytes, ...]:
    return tuple(text.split())


def repeats(
    rows: Rows, tokenize: Callable[[bytes], Sequence], length: int
) -> dict[int, list[bool]]:
    """Flag the n-grams of ``length`` tokens that repeat, omitting documents with no repeats."""
    tokens_by_doc = {doc_id: tokenize((text or "").encode()) for doc_id, text in rows}
    ngrams_by_doc = {
        doc_id: [
            hash(tokens[start : start + length])
            for start in range(len(tokens) - length + 1)
        ]
        for doc_id, tokens in tokens_by_doc.items()
    }
    counts = Counter(ngram for ngrams in ngrams_by_doc.values() for ngram in ngrams)
    flags_by_doc = {
        doc_id: [counts[ngram] > 1 for ngram in ngrams]
        for doc_id, ngrams in ngrams_by_doc.items()
    }
    return {doc_id: flags for doc_id, flags in flags_by_doc.items() if any(flags)}


@pytest.fixture(scope="module")
def cut_sample(spark, tables) -> tuple[Rows, Rows]:
    """Sample documents before and after passage deduplication."""
    docs_df = spark.read.parquet(f"{tables}/documents.parquet")
    deduped_df = corpus_pipeline.cut_repeated_passages(spark, docs_df, tables)
    return collect_sorted_tuples(docs_df, "doc_id", "text"), collect_sorted_tuples(
        deduped_df, "doc_id", "text"
    )


def test_each_stage_removes_only_its_injected_cases(spark, tmp_path):
    clean_rows = [(doc_id, generate_text(doc_id, 80)) for doc_id in range(100)]
    toxic_rows = [
        (doc_id, f"{generate_text(doc_id, 40)} stupid worthless idiot")
        for doc_id in range(100, 115)
    ]
    duplicate_rows = [
        (200, clean_rows[0][1]),
        (201, clean_rows[1][1].replace("k", "K")),
    ]
    shared_passage_rows = [
        (300, f"{generate_text(300, 70)}<{PASSAGE}>"),
        (301, f"[{PASSAGE}]{generate_text(301, 70)}"),
    ]
    shared_passage_rows += [
        (302, f"{generate_text(302, 70)}<{TERSE_PASSAGE}>"),
        (303, f"[{TERSE_PASSAGE}]"),
    ]
    clean_rows += [
        (doc_id, f"{generate_text(doc_id, 70)}\n{STOCK_PHRASE}")
        for doc_id in (304, 305)
    ]
    contaminated_rows = [
        (400, f"{generate_text(400, 200)} {ITEM} {generate_text(401, 200)}")
    ]
    labels = [(doc_id, int(doc_id >= 100)) for doc_id in range(0, 115, 2)]
    rows = (
        clean_rows
        + toxic_rows
        + duplicate_rows
        + shared_passage_rows
        + contaminated_rows
        + make_edge_case_rows()
    )
    data_dir = write_corpus(spark, tmp_path, rows, labels, [(1, ITEM)])

    stage_dfs = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, stage_dfs[-1], data_dir).write.parquet(f"{data_dir}/{name}")
        stage_dfs.append(spark.read.parquet(f"{data_dir}/{name}"))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    ids_by_stage = [
        {doc_id for (doc_id,) in collect_sorted_tuples(df, "doc_id")}
        for df in stage_dfs
    ]
    dropped_ids = [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert dropped_ids == [
        set(range(100, 115)),
        {200, 201, 901, 902},
        {904},
        {400},
        set(),
    ]

    retained_rows = collect_sorted_tuples(stage_dfs[-2], "doc_id", "text", "n_chars")
    assert all(n_chars == len(text) for _, text, n_chars in retained_rows if text)
    decoded_rows = collect_sorted_tuples(stage_dfs[-1], "doc_id", "text")
    assert decoded_rows == sort_rows(
        (doc_id, text or "") for doc_id, text, _ in retained_rows
    )
    assert {
        *clean_rows,
        (300, f"{generate_text(300, 70)}<>"),
        (905, generate_text(905, 120)),
    } <= set(decoded_rows)
    assert {(302, f"{generate_text(302, 70)}<>"), (303, "[]")} <= set(decoded_rows)


def test_passage_dedup_leaves_no_long_repeats(cut_sample):
    before, after = cut_sample
    assert repeats(before, words, 51) and not repeats(after, words, 51)


def test_passage_dedup_matches_brute_force(cut_sample):
    before, after = cut_sample
    expected = dict(before)
    length = corpus_pipeline.MATCH_BYTES
    for doc_id, flags in repeats(before, bytes, length).items():
        text = expected[doc_id].encode()
        masked_text = bytearray(text)
        for run in re.finditer(b"\x01+", bytes(flags)):
            span = slice(run.start(), run.end() + length - 1)
            if len(text[span]) >= 400 or len(words(text[span])) > 50:
                masked_text[span] = b"\xff" * len(text[span])
        expected[doc_id] = masked_text.decode(errors="ignore")
        if not expected[doc_id]:
            del expected[doc_id]
    assert after == sort_rows(expected.items())


@pytest.mark.xfail(
    strict=True, reason="overlapping matches with different texts form one passage"
)
def test_passage_dedup_only_modifies_documents_with_long_contiguous_repeats(cut_sample):
    before, after = cut_sample
    # The first and last words of a 51-word passage may be partial matches.
    docs_with_repeats = repeats(before, words, 49) | repeats(before, bytes, 400)
    assert {doc_id for doc_id, _ in set(before) - set(after)} <= set(docs_with_repeats)


def test_empty_input_returns_empty_result_with_expected_columns(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], []))
    assert (result_df.count(), result_df.columns) == (
        0,
        ["doc_id", "ids", "offsets", "n_tokens", "text"],
    )
