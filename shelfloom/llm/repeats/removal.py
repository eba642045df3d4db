"""Find and remove every byte of a long substring that occurs more than once in the corpus.

A corpus-wide suffix array would not fit on one machine, so suffixes are partitioned by content
(see ``pieces``) into many small arrays:

1. A window whose core occurs once is unique. This prefilter shuffles only hashes.
2. The remaining text is split into pieces, and identical pieces are deduplicated and counted.
3. Pieces with the same core share a suffix array, where equal windows are adjacent. A skewed core
   with too many distinct pieces is extended first, which splits its group.

Only *unique* windows are joined back to their documents; all others are duplicates. This avoids
joining against the occurrences of a frequent passage, however many there are.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    regexp_count,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    zip_with,
)

from shelfloom.llm.arrays import Texts
from shelfloom.llm.corpus import (
    ROW_KEY,
    Columns,
    broadcast_if_small,
    doc_id,
    map_texts,
    row_key,
    text_bytes,
    with_row_key,
)
from shelfloom.llm.repeats.pieces import Piece, Runs, find_unique_runs
from shelfloom.sizing import get_shuffle_partitions
from shelfloom.sources.scratch import materialize_as_table

MIN_LENGTH = 400
MIN_WORDS = 51
# MIN_WORDS words take more bytes than this, unless they average fewer than three letters.
PASSAGE_MATCH_BYTES = 200
MAX_PIECES_PER_CORE = 500

_LOCATION_SCHEMA = "key_id long, key_hash long, start long"
_SPANS_TYPE = "array<struct<start: long, stop: long>>"
_CONTENT_COLUMNS = ["core", "left", "right"]
_TEXT_LENGTH_BOUND = 2**31
_SPLIT_FACTOR = 8
_RUNS_PER_BATCH = 10_000
_WINDOWS_PER_STRETCH = 1 << 17


def repeated_spans(
    documents: DataFrame,
    min_length: int = MIN_LENGTH,
    max_pieces: int = MAX_PIECES_PER_CORE,
    with_long_passages: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, maximal ``removed`` byte spans and ``kept`` bytes.

    A byte is removed if it is part of a substring of ``min_length`` UTF-8 bytes that also occurs at
    another position in any document. All occurrences are removed, so a duplicate row loses its
    whole text unless it is shorter than ``min_length``. Null texts are treated as empty, long texts
    are not truncated, ids may be null or duplicated, other columns are ignored, and empty input
    gives empty output. ``max_pieces`` limits the suffix array size and never changes the result.

    A passage of many short words can be shorter than ``min_length``. With ``with_long_passages``, a
    second search with a shorter match length adds ``long_passages``: the maximal spans of the
    repeated passages that satisfy ``is_long_passage``. Other columns are unaffected.
    """
    texts = documents.select(doc_id(), text_bytes())
    text = col("row.text")
    runs = col("kept_runs")
    n_bytes = col("n_bytes")
    lengths = {"passages": min_length}
    extra_columns = []
    if with_long_passages:
        lengths["finer"] = PASSAGE_MATCH_BYTES
        long_passages = F.filter(
            "finer", lambda span: is_long_passage(_slice_bytes(text, span))
        )
        extra_columns.append(
            _gaps(_gaps(long_passages, n_bytes), n_bytes).alias("long_passages")
        )
    df = _with_repeated_passages(texts, max_pieces, **lengths)
    return df.withColumn("kept_runs", _gaps(col("passages"), n_bytes)).select(
        "row.doc_id",
        "n_bytes",
        _gaps(runs, n_bytes).alias("removed"),
        _concatenate_spans(text, runs).cast("binary").alias("kept"),
        *extra_columns,
    )


def remove_repeats(
    documents: DataFrame,
    min_length: int = MIN_LENGTH,
    max_pieces: int = MAX_PIECES_PER_CORE,
    length_column: str | None = None,
    only: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Remove each document's ``repeated_spans`` from ``text``, keeping all other columns.

    A character is removed entirely if any of its bytes is. Documents that lose all their text are
    dropped; those whose text was already null or empty are left unchanged. When a text is
    shortened, ``length_column`` is set to its new character count.

    A *passage* is a maximal span in which every substring of ``min_length`` bytes is repeated.
    ``only`` is an optional predicate on a passage's bytes, such as ``is_long_passage``, that
    selects which passages to remove.
    """
    text, passages = col("bytes"), col("passages")
    if only:
        passages = F.filter(passages, lambda span: only(_slice_bytes(text, span)))

    def align_to_chars(run: Column) -> Column:
        return _span(
            _find_char_boundary(text, run["start"], 1),
            _find_char_boundary(text, run["stop"], -1),
        )

    deduped_text = _concatenate_spans(
        text, transform(_gaps(passages, col("n_bytes")), align_to_chars)
    )
    as_bytes = col("row.text").cast("string").cast("binary")
    df = _with_repeated_passages(documents, max_pieces, passages=min_length)
    deduped = df.withColumn("bytes", _evaluate_once(as_bytes)).withColumn(
        "kept", _evaluate_once(deduped_text)
    )
    is_unchanged = octet_length("kept") == col("n_bytes")
    updated_row = col("row").withField("text", col("kept"))
    if length_column:
        length = F.length("kept").cast(documents.schema[length_column].dataType)
        updated_row = updated_row.withField(length_column, length)
    row = when(is_unchanged, col("row")).otherwise(updated_row).alias("row")
    return (
        deduped.filter(is_unchanged | (col("kept") != "")).select(row).select("row.*")
    )


def is_long_passage(
    passage: Column, min_words: int = MIN_WORDS, min_length: int = MIN_LENGTH
) -> Column:
    """Return whether ``passage`` has at least ``min_words`` words or ``min_length`` bytes.

    Words are delimited by ASCII whitespace. A partial word at either end counts as one word.
    """
    n_words = regexp_count(passage.cast("string"), lit(r"\S+"))
    return (octet_length(passage) >= min_length) | (n_words >= min_words)


def _evaluate_once(expression: Column) -> Column:
    """Evaluate ``expression`` once per row. Spark may otherwise recompute it at every reference."""
    return explode(array(expression))


def _with_repeated_passages(
    documents: DataFrame, max_pieces: int, **lengths: int
) -> DataFrame:
    """Return each input ``row``, its ``n_bytes`` and repeated passages per named match length."""
    if min(max_pieces, *lengths.values()) < 1:
        raise ValueError("min_length and max_pieces must be positive")
    n_bytes = coalesce(octet_length("row.text"), lit(0)).cast("long")
    df = with_row_key(documents)
    for name, length in lengths.items():
        unique_windows = _find_unique_windows(documents, length, max_pieces)
        joined = df.join(unique_windows.hint("shuffle_hash"), ROW_KEY, "left")
        df = joined.withColumn(name, _covered_bytes(n_bytes, length)).drop("unique")
    return df.select("row", n_bytes.alias("n_bytes"), *lengths)


def _find_unique_windows(
    documents: DataFrame, length: int, max_pieces: int
) -> DataFrame:
    """Return the runs of ``unique`` windows of ``length`` bytes for each row key."""
    texts = documents.select(*row_key(), text_bytes())
    known_unique = materialize_as_table(_merged(_runs_with_unique_core(texts, length)))
    width = _floor_power_of_two(length // 3)
    candidates = texts.join(known_unique.hint("shuffle_hash"), ROW_KEY, "left")
    pieces = _split_into_pieces(
        _extract_candidate_segments(candidates, length), length, width
    )
    runs = known_unique.select(*ROW_KEY, inline("unique"))
    return materialize_as_table(
        _merged(runs.union(_resolve_unique_runs(pieces, width, max_pieces)))
    )


def _floor_power_of_two(value: int) -> int:
    return 1 << max(value.bit_length() - 1, 0)


def _runs_with_unique_core(texts: DataFrame, length: int) -> DataFrame:
    width = _floor_power_of_two(2 * length // 3)

    def count_cores(batch: Texts, rows: pa.RecordBatch) -> Columns:
        runs = Runs.of(batch, length, width)
        cores, first_idx, counts = np.unique(
            runs.core_hash, return_index=True, return_counts=True
        )
        text_ids = runs.text[first_idx]
        shifts = (rows["start"].to_numpy() - batch.offsets[:-1])[text_ids]
        bounds = runs.start[first_idx] + shifts, runs.stop[first_idx] + shifts
        return cores, counts, *rows.select(ROW_KEY).take(text_ids).columns, *bounds

    segments = _extract_candidate_segments(
        texts.withColumn("unique", lit(None).cast(_SPANS_TYPE)), length
    )
    runs = map_texts(
        segments, count_cores, f"core long, copies long, {_LOCATION_SCHEMA}, stop long"
    )
    return (
        _count_occurrences(runs, ["core"]).filter("copies = 1").drop("core", "copies")
    )


def _extract_candidate_segments(texts: DataFrame, length: int) -> DataFrame:
    """Extract windows not known to be ``unique`` as size-limited (``start``, ``text``) segments."""
    text = col("text")
    step = lit(_WINDOWS_PER_STRETCH)

    def split_span(span: Column) -> Column:
        def build_segment(start: Column) -> Column:
            segment_span = _span(start, least(start + step + length - 1, span["stop"]))
            return struct(
                start.alias("start"), _slice_bytes(text, segment_span).alias("text")
            )

        return transform(
            sequence(span["start"], span["stop"] - length, step), build_segment
        )

    segments = flatten(
        transform(_covered_bytes(octet_length(text), length), split_span)
    )
    return texts.select(*ROW_KEY, inline(segments))


def _split_into_pieces(segments: DataFrame, length: int, width: int) -> DataFrame:
    def extract_pieces(batch: Texts, rows: pa.RecordBatch) -> Columns:
        runs = Runs.of(batch, length, width)
        contents = list(zip(*runs.contents(batch, length, width))) or [[]] * len(
            _CONTENT_COLUMNS
        )
        start = (
            rows["start"].to_numpy()[runs.text] + runs.start - batch.offsets[runs.text]
        )
        return (
            *contents,
            np.ones_like(start),
            *rows.select(ROW_KEY).take(runs.text).columns,
            start,
        )

    schema = f"core binary, left binary, right binary, copies long, {_LOCATION_SCHEMA}"
    return map_texts(segments, extract_pieces, schema)


def _count_occurrences(df: DataFrame, keys: list[str]) -> DataFrame:
    """Sum ``copies`` by ``keys``. The location is only meaningful when there is a single copy."""
    location = [
        F.min(name).alias(name) for name in df.columns if name not in [*keys, "copies"]
    ]
    return df.groupBy(*keys).agg(F.sum("copies").alias("copies"), *location)


def _resolve_unique_runs(pieces: DataFrame, width: int, max_pieces: int) -> DataFrame:
    """Find unique runs in ``pieces``. Skew splitting ends by width 1, with one piece per core."""
    levels = []
    while True:
        pieces = materialize_as_table(_count_occurrences(pieces, _CONTENT_COLUMNS))
        sizes = pieces.groupBy("core").count()
        hot_keys = materialize_as_table(
            sizes.filter(col("count") > max_pieces).select("core")
        )
        if not (n_hot_keys := hot_keys.count()):
            levels.append(pieces.withColumn("width", lit(width)))
            return _run_suffix_array_search(reduce(DataFrame.unionByName, levels))
        hot_keys = broadcast_if_small(hot_keys, n_hot_keys)
        levels.append(
            pieces.join(hot_keys, "core", "left_anti").withColumn("width", lit(width))
        )
        new_width = max(1, width // _SPLIT_FACTOR)
        pieces = _extend_cores(
            pieces.join(hot_keys, "core", "left_semi"), width, new_width
        )
        width = new_width


def _run_suffix_array_search(pieces: DataFrame) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        runs = find_unique_runs(map(Piece._make, rows))
        while chunk := list(islice(runs, _RUNS_PER_BATCH)):
            yield pa.record_batch(
                list(np.array(chunk, np.int64).T), [*ROW_KEY, "start", "stop"]
            )

    partitioned = pieces.repartition(
        get_shuffle_partitions(pieces.sparkSession), "core"
    )
    sorted_pieces = partitioned.sortWithinPartitions("width", "core").select(
        *Piece._fields
    )
    return sorted_pieces.mapInArrow(search_partition, f"{_LOCATION_SCHEMA}, stop long")


def _extend_cores(pieces: DataFrame, width: int, new_width: int) -> DataFrame:
    """Split pieces by how far their windows extend left of the core, in buckets of ``new_width``.

    The bytes shared by all windows in a bucket become part of its core.
    """
    left = col("left")
    right = col("right")
    left_ext = col("on_left")
    max_left = F.length(left)
    min_left = width - 1 - F.length(right)
    bucket_starts = sequence(min_left - min_left % new_width, max_left, lit(new_width))
    right_ext = width - new_width - left_ext
    left_start = greatest(max_left - left_ext - new_width + 1, lit(0))
    extensions = _slice_bytes(left, _span(max_left - left_ext, max_left)), substring(
        right, 1, right_ext
    )
    right_stop = width - 1 - greatest(min_left, left_ext)
    return pieces.withColumn("on_left", explode(bucket_starts)).select(
        unhex(sha2(concat(extensions[0], "core", extensions[1]), 224)).alias("core"),
        _slice_bytes(left, _span(left_start, max_left - left_ext)).alias("left"),
        _slice_bytes(right, _span(right_ext, right_stop)).alias("right"),
        "copies",
        *ROW_KEY,
        (col("start") + left_start).alias("start"),
    )


def _merged(runs: DataFrame) -> DataFrame:
    """Collect each row's disjoint runs into a sorted ``unique`` array, merging adjacent runs."""
    sorted_runs = sort_array(collect_list(struct("start", "stop"))).alias("runs")
    end = lit(_TEXT_LENGTH_BOUND)
    runs_by_row = runs.repartition(*ROW_KEY).groupBy(*ROW_KEY).agg(sorted_runs)
    gaps_by_row = runs_by_row.select(*ROW_KEY, _gaps(col("runs"), end).alias("gaps"))
    return gaps_by_row.select(*ROW_KEY, _gaps(col("gaps"), end).alias("unique"))


def _covered_bytes(n_bytes: Column, length: int) -> Column:
    """Return the possibly overlapping byte spans of the windows outside the ``unique`` runs."""
    windows = _gaps(coalesce("unique", array()), n_bytes - length + 1)
    return transform(windows, lambda run: _span(run["start"], run["stop"] + length - 1))


def _gaps(spans: Column, end: Column) -> Column:
    """Return the intervals between 0 and ``end`` that the sorted ``spans`` do not cover."""
    starts = array_prepend(spans["stop"], lit(0).cast("long"))
    stops = array_append(spans["start"], end.cast("long"))
    return F.filter(
        zip_with(starts, stops, _span), lambda gap: gap["start"] < gap["stop"]
    )


def _span(start: Column, stop: Column) -> Column:
    return struct(start.alias("start"), stop.alias("stop"))


def _slice_bytes(text: Column, span: Column) -> Column:
    return substring(text, span["start"] + 1, span["stop"] - span["start"])


def _concatenate_spans(text: Column, spans: Column) -> Column:
    """Concatenate the bytes of ``spans`` into a string. Binary/string casts preserve all bytes."""
    return array_join(
        transform(spans, lambda span: _slice_bytes(text, span).cast("string")), ""
    )


def _find_char_boundary(text: Column, position: Column, direction: int) -> Column:
    """Return the nearest UTF-8 character boundary from ``position`` in ``direction``."""
    boundary = position + 3 * direction
    for distance in (2, 1, 0):
        offset = position + distance * direction
        is_continuation = substring(text, offset + 1, 1).between(
            lit(b"\x80"), lit(b"\xbf")
        )
        boundary = when(is_continuation, boundary).otherwise(offset)
    return boundary
