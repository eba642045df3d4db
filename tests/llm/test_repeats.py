"""Test suffix array construction and substring deduplication against brute force."""

import hashlib
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfloom.llm import queries
from shelfloom.llm.repeats.removal import (
    is_long_passage,
    remove_repeats,
    repeated_spans,
)
from shelfloom.llm.repeats.suffix_array import suffix_array
from tests.builders import collect_sorted_tuples
from tests.llm.corpora import (
    Rows,
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    generate_short_word_text,
)


def brute_force(rows: Rows, length: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    window_hashes = [
        [hash(t[i : i + length]) for i in range(len(t) - length + 1)] for t in texts
    ]
    counts = Counter(h for doc_hashes in window_hashes for h in doc_hashes)
    results = []
    for (doc_id, _), text, doc_hashes in zip(rows, texts, window_hashes):
        repeat_mask = np.zeros(len(text), bool)
        for start, window_hash in enumerate(doc_hashes):
            if counts[window_hash] > 1:
                repeat_mask[start : start + length] = True
        runs = [
            list(run)
            for is_repeated, run in groupby(range(len(text)), repeat_mask.item)
            if is_repeated
        ]
        retained_bytes = np.frombuffer(text, np.uint8)[~repeat_mask].tobytes()
        results.append(
            (doc_id, len(text), [(run[0], run[-1] + 1) for run in runs], retained_bytes)
        )
    return sort_rows(results)


def count_passage_bytes(rows: Rows) -> dict[int, int]:
    texts = {doc_id: (text or "").encode() for doc_id, text in rows}
    window_hashes = [
        [hash(t[i : i + 200]) for i in range(len(t) - 199)] for t in texts.values()
    ]
    counts = Counter(h for doc_hashes in window_hashes for h in doc_hashes)
    results = {}
    for (doc_id, text), doc_hashes in zip(texts.items(), window_hashes):
        repeat_mask = np.zeros(len(text), bool)
        boundaries = np.flatnonzero(
            np.diff([0, *(counts[h] > 1 for h in doc_hashes), 0])
        )
        for start, stop in zip(boundaries[::2], boundaries[1::2] + 199):
            repeat_mask[start:stop] |= (
                stop - start >= 400 or len(text[start:stop].split()) > 50
            )
        results[doc_id] = int(repeat_mask.sum())
    return results


def collect_repeat_results(spark, rows: Rows, **options) -> list[tuple]:
    result = repeated_spans(make_documents_df(spark, rows), **options).collect()
    return sort_rows(
        (r.doc_id, r.n_bytes, list(map(tuple, r.removed)), r.kept) for r in result
    )


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.integers(0, 2), max_size=60)
    | st.lists(st.integers(0, 300), max_size=30)
)
def test_suffix_array_matches_naive_sort(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols, np.int64)).tolist() == expected


def test_repeated_spans_handles_min_length_boundary_and_edge_cases(spark):
    passage = generate_text(1, 200).encode("ascii", "ignore").decode()
    rows = [
        (1, "<" + passage[:400] + ">"),
        (2, "[" + passage[:400] + "]" + generate_text(2, 100)),
        (3, "(" + passage[500:899] + ")"),
        (4, "{" + passage[500:899] + "}"),
        (
            5,
            generate_text(5, 90)
            + "|"
            + generate_text(6, 30)
            + "|"
            + generate_text(5, 90),
        ),
        (6, generate_text(7, 90)[:250]),
        (7, generate_text(7, 90)[250:500]),
        (8, generate_text(7, 90)),
        *make_edge_case_rows(),
    ]
    result = collect_repeat_results(spark, rows)
    assert result == brute_force(rows, 400)
    spans = {doc_id: removed for doc_id, _, removed, _ in result}
    assert (spans[1], spans[3], spans[8], spans[904]) == (
        [(1, 401)],
        [],
        [],
        [(0, 3000)],
    )


@pytest.mark.parametrize("length, max_pieces", [(1, 500), (12, 500), (50, 3)])
def test_dense_repeats_match_brute_force(spark, monkeypatch, length, max_pieces):
    monkeypatch.setattr("shelfloom.llm.repeats.removal._WINDOWS_PER_STRETCH", 40)
    rng = random.Random(length)
    patterns = ["".join(rng.choices("ab", k=rng.randint(1, 25))) for _ in range(5)]
    rows = [
        (n, "".join(rng.choices(patterns, k=rng.randint(0, 14)))) for n in range(60)
    ]
    assert collect_repeat_results(
        spark, rows, min_length=length, max_pieces=max_pieces
    ) == brute_force(rows, length)


def test_splitting_high_frequency_passages_preserves_results(spark):
    passages = (
        generate_text(1, 80),
        generate_text(2, 80).encode("ascii", "ignore").decode()[:396],
    )
    rows = [
        (n, generate_text(n, 30) + passages[n % 2] + generate_text(-n, 20)[::-1])
        for n in range(10, 170)
    ]
    assert collect_repeat_results(spark, rows, max_pieces=4) == brute_force(rows, 400)


def test_remove_repeats_preserves_schema_and_utf8_boundaries(spark):
    passage = generate_text(1, 90)
    # The two accented letters share their leading UTF-8 byte, so the repeated span includes it.
    docs_df = make_documents_df(
        spark,
        [(1, f"one:{passage}é!"), (2, f"two;{passage}è?"), *make_edge_case_rows()],
    )
    deduped_df = remove_repeats(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    unchanged_rows = [
        (*row, "row") for row in make_edge_case_rows() if row[0] not in (904, 905)
    ]
    expected = [(1, "one:!", "row"), (2, "two;?", "row"), *unchanged_rows]
    assert collect_sorted_tuples(deduped_df, "doc_id", "text", "row") == sort_rows(
        expected
    )


def test_long_passage_filter_limits_removal_by_word_or_byte_count(spark):
    long_passages = [
        generate_short_word_text(1, 51),
        generate_short_word_text(2, 100).replace(" ", ""),
    ]
    short_passages = [
        generate_short_word_text(3, 50),
        generate_short_word_text(4, 100).replace(" ", "")[1:],
    ]
    texts = [
        f"{a}{passage}{b}"
        for passage in long_passages + short_passages
        for a, b in ("<>", "[]")
    ]
    # Two adjacent short passages must not be merged into one long passage.
    rows = list(enumerate([*texts, "".join(short_passages), None, ""]))
    deduped_df = remove_repeats(
        make_documents_df(spark, rows), 200, only=is_long_passage
    )
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == sort_rows(
        [*enumerate(["<>", "[]"] * 2), *rows[4:]]
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_repeat_results(spark, []) == []


def test_dedup_query_matches_brute_force(spark, tables):
    rows = collect_sorted_tuples(
        spark.read.parquet(f"{tables}/documents.parquet"), "doc_id", "text"
    )
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in brute_force(rows, 400)
    ]
    passage_byte_counts = count_passage_bytes(rows)
    expected = [(*row, passage_byte_counts[row[0]]) for row in expected]
    assert collect_sorted_tuples(
        queries.suffix_array_dedup(spark, tables)
    ) == sort_rows(expected)


def test_dedup_query_reports_passages_over_50_words_but_under_400_bytes(
    spark, tmp_path
):
    long_passage = generate_short_word_text(1, 51)
    short_passage = generate_short_word_text(3, 50)
    texts = [
        f"{a}{passage}{b}"
        for passage in (long_passage, short_passage)
        for a, b in ("<>", "[]")
    ]
    make_documents_df(spark, list(enumerate([*texts, None]))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result_df = queries.suffix_array_dedup(spark, str(tmp_path))
    sizes = [len(long_passage.encode())] * 2 + [0] * 3
    expected = [(doc_id, 0, size) for doc_id, size in enumerate(sizes)]
    assert (
        collect_sorted_tuples(result_df, "doc_id", "n_removed", "n_passage_bytes")
        == expected
    )
