"""Tests for per-section token attribution against a token-by-token reference."""

import random
import re

import pytest

from shelfloom.llm import queries
from shelfloom.llm.tokens.counts import (
    AllocationRule,
    field_token_counts,
    section_token_counts,
)
from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)


def brute_force(
    library_bpe, text: str, spans: list[tuple], rule: AllocationRule
) -> tuple:
    byte_to_char = [
        pos for pos, character in enumerate(text) for _ in character.encode()
    ]
    tokens = library_bpe.decode_tokens_bytes(library_bpe.encode_ordinary(text))
    shares = [0.0] * len(spans)
    n_crossing = [0] * len(spans)
    n_unattributed = 0
    byte_offset = 0
    for token in tokens:
        char_positions = set(byte_to_char[byte_offset : byte_offset + len(token)])
        byte_offset += len(token)
        covered = [
            [pos for pos in char_positions if None not in s and s[0] <= pos < s[1]]
            for s in spans
        ]
        overlaps = {
            span_idx: overlap for span_idx, overlap in enumerate(covered) if overlap
        }
        n_unattributed += not overlaps
        for span_idx, overlap in overlaps.items():
            n_crossing[span_idx] += len(overlap) < len(char_positions)
            if rule is AllocationRule.PROPORTIONAL:
                shares[span_idx] += len(overlap) / sum(map(len, overlaps.values()))
        if overlaps and rule is not AllocationRule.PROPORTIONAL:
            priority_fn = {
                AllocationRule.FIRST: lambda overlap: -min(overlap),
                AllocationRule.LAST: max,
            }.get(rule, len)
            shares[
                max(overlaps, key=lambda span_idx: priority_fn(overlaps[span_idx]))
            ] += 1
    return (
        len(tokens),
        n_unattributed,
        [round(share, 9) for share in shares],
        n_crossing,
    )


def summarize_row(row) -> tuple:
    shares = [round(section.n_tokens, 9) for section in row.sections]
    return (
        row.n_tokens,
        row.n_unattributed,
        shares,
        [s.n_crossing for s in row.sections],
    )


def brute_force_by_lines(library_bpe, text: str | None) -> tuple:
    spans = [line.span() for line in re.finditer(r"[^\n]*\n|[^\n]+", text or "")]
    return brute_force(library_bpe, text or "", spans, AllocationRule.LARGEST_OVERLAP)


@pytest.mark.parametrize("rule", AllocationRule)
def test_arbitrary_sections_follow_allocation_rule(
    spark, ranks_path, library_bpe, rule
):
    rng = random.Random(0)
    bounds = [None, -3, *range(90), 500]
    texts = [f"{generate_text(seed, 8)} 😀漢 understanding" for seed in range(40)]
    spans = [[tuple(rng.choices(bounds, k=2)) for _ in range(n % 9)] for n in range(40)]
    rows = [
        (n, texts[n], [("s", *span) for span in spans[n]] or None) for n in range(40)
    ]
    schema = "doc_id int, text string, parts array<struct<name: string, start: int, stop: int>>"
    counts_df = section_token_counts(
        spark.createDataFrame(rows, schema), ranks_path, "parts", rule
    )
    for row in counts_df.coalesce(1).collect():
        assert summarize_row(row) == brute_force(
            library_bpe, texts[row.doc_id], spans[row.doc_id], rule
        )
        allocated = sum(section.n_tokens for section in row.sections)
        assert allocated + row.n_unattributed == pytest.approx(row.n_tokens)


def test_token_spanning_fields_is_allocated_to_largest_overlap(spark, ranks_path):
    schema = "doc_id int, head string, gap string, tail string"
    records_df = spark.createDataFrame([(1, "I un", None, "derstand it")], schema)
    (row,) = field_token_counts(
        records_df, ["head", "gap", "tail"], ranks_path, ""
    ).collect()
    expected = [("head", 0, 4, 1, 1), ("gap", 4, 4, 0, 0), ("tail", 4, 15, 2, 1)]
    assert (row.n_tokens, list(map(tuple, row.sections))) == (3, expected)


def test_counts_tokens_per_line_for_edge_case_rows(spark, ranks_path, library_bpe):
    rows = [(1, "one\n\n\n  two é\n"), *make_edge_case_rows()]
    counts = section_token_counts(make_documents_df(spark, rows), ranks_path).collect()
    expected = [
        (doc_id, brute_force_by_lines(library_bpe, text)) for doc_id, text in rows
    ]
    assert sort_rows((row.doc_id, summarize_row(row)) for row in counts) == sort_rows(
        expected
    )
    assert section_token_counts(make_documents_df(spark, []), ranks_path).count() == 0
    assert (
        section_token_counts(make_documents_df(spark, [(1, None)]), ranks_path)
        .first()
        .sections
        == []
    )


def test_query_matches_brute_force(spark, tables, library_bpe):
    docs_df = spark.read.parquet(f"{tables}/documents.parquet")
    rows = docs_df.join(
        queries.line_token_counts(spark, tables), "doc_id", "left"
    ).collect()
    assert all(
        summarize_row(row) == brute_force_by_lines(library_bpe, row.text)
        for row in rows
    )
