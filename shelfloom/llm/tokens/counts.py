"""Count tokens per field or section by encoding each document once.

Encoding sections separately would change the tokens at their boundaries, and the counts would not
sum to the document total. Instead, token character spans are joined to section spans. Sections are
stored in their document's row, so the interval join runs in the task that encodes it.
"""

from collections.abc import Sequence
from enum import Enum

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    make_valid_utf8,
    struct,
)

from shelfloom.llm.arrays import (
    Texts,
    from_list_array,
    lengths_to_segment_ids,
    concat_ranges,
    to_list_array,
)
from shelfloom.llm.corpus import Columns, doc_id, map_texts, valid_text
from shelfloom.llm.tokens.bpe import ENCODING_BATCH_BYTES, Encoder

_SECTION_FIELDS = "name: string, start: long, stop: long"
_SCHEMA = (
    "doc_id long, n_tokens long, n_unattributed long, "
    f"sections array<struct<{_SECTION_FIELDS}, n_tokens: double, n_crossing: long>>"
)


class AllocationRule(Enum):
    """How to allocate a token that overlaps multiple sections. Ties go to the first one listed."""

    LARGEST_OVERLAP = "the one that covers most of its characters"
    FIRST = "the one that it reaches first"
    LAST = "the one that it leaves last"
    PROPORTIONAL = "all of them, in proportion to the characters that they cover"


def section_token_counts(
    documents: DataFrame,
    ranks_path: str,
    sections_col: str | None = None,
    rule: AllocationRule = AllocationRule.LARGEST_OVERLAP,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, ``n_unattributed`` and ``sections`` with counts.

    ``sections_col`` names an array column of (name, start, stop), in zero-based character offsets
    with ``stop`` exclusive. By default each line, including its line break, is a section. Each
    section gets ``n_tokens``, allocated by ``rule``, and ``n_crossing``, the number of tokens only
    partly inside it. The sections' ``n_tokens`` plus ``n_unattributed`` (tokens that overlap no
    section) sum to the document total.

    Sections may overlap, leave gaps and be in any order. They are clipped to the text, and are
    empty if either bound is null. Null and empty texts have no tokens or lines, and long texts are
    not truncated. Rows are independent, so ``doc_id`` may be null or duplicated. Other columns are
    ignored, and empty input gives empty output.
    """
    get_encoder = Encoder.on_workers(documents.sparkSession, ranks_path)

    def count_tokens(texts: Texts, batch: pa.RecordBatch) -> Columns:
        tokens = get_encoder().encode(texts)
        # A token containing only part of a multi-byte character spans the whole character.
        byte_to_char = np.zeros(len(texts.data) + 1, np.int32)
        np.cumsum(texts.data & 0xC0 != 0x80, out=byte_to_char[1:])
        token_spans = (
            byte_to_char[tokens.byte_offsets[:-1] + 1] - 1,
            byte_to_char[tokens.byte_offsets[1:]],
        )
        offsets, sections = (
            from_list_array(batch["sections"])
            if sections_col
            else _split_line_sections(texts, byte_to_char)
        )
        section_spans = _clip_sections(
            sections,
            lengths_to_segment_ids(np.diff(offsets)),
            byte_to_char[texts.offsets],
        )
        n_allocated, n_crossing, unattributed = _allocate_tokens(
            token_spans, section_spans, rule
        )
        section_counts = pa.StructArray.from_arrays(
            [
                *sections.flatten(),
                pa.array(n_allocated, pa.float64()),
                pa.array(n_crossing),
            ],
            ["name", "start", "stop", "n_tokens", "n_crossing"],
        )
        n_unattributed = np.diff(np.searchsorted(unattributed, tokens.offsets))
        return (
            batch["doc_id"],
            np.diff(tokens.offsets),
            n_unattributed,
            to_list_array(offsets, section_counts),
        )

    columns = [doc_id(), valid_text()]
    if sections_col:
        columns.append(
            col(sections_col)
            .cast(f"array<struct<{_SECTION_FIELDS}>>")
            .alias("sections")
        )
    return map_texts(
        documents.select(*columns), count_tokens, _SCHEMA, ENCODING_BATCH_BYTES
    )


def field_token_counts(
    df: DataFrame,
    fields: Sequence[str],
    ranks_path: str,
    separator: str = "\n",
    rule: AllocationRule = AllocationRule.LARGEST_OVERLAP,
) -> DataFrame:
    """Run ``section_token_counts`` on the concatenated ``fields``, with nulls as empty strings."""
    values = [make_valid_utf8(coalesce(field, lit(""))) for field in fields]
    start, sections = lit(0), []
    for field, value in zip(fields, values):
        sections.append(_section(field, start, start + length(value)))
        start = start + length(value) + len(separator)
    documents = df.select(
        "doc_id",
        concat_ws(separator, *values).alias("text"),
        array(sections).alias("fields"),
    )
    return section_token_counts(documents, ranks_path, "fields", rule)


def _section(name: str, start: Column, stop: Column) -> Column:
    return struct(lit(name).alias("name"), start.alias("start"), stop.alias("stop"))


def _split_line_sections(
    texts: Texts, byte_to_char: np.ndarray
) -> tuple[np.ndarray, pa.StructArray]:
    """Split texts into one section per line, returning per-text offsets and the sections."""
    boundaries = np.union1d(np.flatnonzero(texts.data == ord("\n")) + 1, texts.offsets)
    offsets = np.searchsorted(boundaries, texts.offsets)
    text_starts = np.repeat(byte_to_char[texts.offsets[:-1]], np.diff(offsets)).astype(
        np.int64
    )
    spans = [
        pa.array(byte_to_char[pos] - text_starts)
        for pos in (boundaries[:-1], boundaries[1:])
    ]
    names = pa.repeat("line", len(text_starts))
    return offsets, pa.StructArray.from_arrays(
        [names, *spans], ["name", "start", "stop"]
    )


def _clip_sections(
    sections: pa.StructArray, text_idx: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Clip sections to their texts and return their spans as batch-relative character offsets."""
    _, start, stop = sections.flatten()
    text_starts = text_offsets[text_idx]
    lengths = np.diff(text_offsets)[text_idx]
    starts = np.clip(start.fill_null(2**62).to_numpy(), 0, lengths)
    return text_starts + starts, text_starts + np.clip(
        stop.fill_null(0).to_numpy(), starts, lengths
    )


def _allocate_tokens(
    tokens: tuple[np.ndarray, np.ndarray],
    sections: tuple[np.ndarray, np.ndarray],
    rule: AllocationRule,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return allocated and crossing token counts per section, and unattributed token indices."""
    (token_starts, token_stops), (starts, stops) = tokens, sections
    first_token = np.searchsorted(token_stops, starts, "right")
    n_overlaps = np.where(
        starts < stops, np.searchsorted(token_starts, stops) - first_token, 0
    )
    n_inside = np.searchsorted(token_stops, stops, "right") - np.searchsorted(
        token_starts, starts
    )

    token_idx = concat_ranges(first_token, n_overlaps)
    section_idx = lengths_to_segment_ids(n_overlaps)
    n_matches = np.bincount(token_idx, minlength=len(token_starts))
    is_shared = n_matches[token_idx] > 1
    token_idx = token_idx[is_shared]
    section_idx = section_idx[is_shared]
    overlap_starts = np.maximum(token_starts[token_idx], starts[section_idx])
    overlap_stops = np.minimum(token_stops[token_idx], stops[section_idx])
    overcount = np.bincount(
        section_idx,
        1 - _compute_token_shares(token_idx, overlap_starts, overlap_stops, rule),
        len(starts),
    )
    return (
        n_overlaps - overcount,
        n_overlaps - np.maximum(n_inside, 0),
        np.flatnonzero(n_matches == 0),
    )


def _compute_token_shares(
    token_idx: np.ndarray, starts: np.ndarray, stops: np.ndarray, rule: AllocationRule
) -> np.ndarray:
    """Return the token fraction allocated to each overlap. Overlaps must be in section order."""
    overlap = stops - starts
    if rule is AllocationRule.PROPORTIONAL:
        return overlap / np.bincount(token_idx, overlap)[token_idx]
    sort_key = {AllocationRule.FIRST: starts, AllocationRule.LAST: -stops}.get(
        rule, -overlap
    )
    order = np.lexsort((sort_key, token_idx))
    shares = np.zeros(len(token_idx))
    shares[order] = np.diff(token_idx[order], prepend=-1) > 0
    return shares
