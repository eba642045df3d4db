"""Compressed file storage for token ids, sorted by ascending ``doc_id``.

The ids of consecutive whole documents form a *frame*, which is split into independent, checksummed
``range_coder`` blocks. Frames are stored as rows in a directory of Parquet files, one file per
``shard``. Parquet is only the container format: it lets Spark commit the files safely to any
storage and split them for reading.
"""

from collections.abc import Iterator
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from shelfloom.llm.arrays import (
    Texts,
    chunks,
    from_list_array,
    lengths_to_offsets,
    to_list_array,
)
from shelfloom.llm.corpus import arrow_schema, doc_id, cache_per_worker, valid_text
from shelfloom.llm.tokens.ids import ID_TYPE, ids_column, ids_type
from shelfloom.llm.tokens.library_tokenizer import LibraryTokenizer
from shelfloom.llm.tokens.range_coder import (
    BLOCK_IDS,
    CorruptBlockError,
    decode_blocks,
    encode_blocks,
)

# ``offset`` is the number of ids that precede the frame in its shard.
FRAME_SCHEMA = (
    "shard int, offset long, n_tokens long, "
    "doc_ids array<long>, lengths array<long>, blocks array<binary>"
)

_FRAME_IDS = 128 * BLOCK_IDS
_ENCODING_BATCH_IDS = 4096 * BLOCK_IDS
_TOKENIZING_BATCH_BYTES = 1 << 20


def write_token_files(
    documents: DataFrame, path: str, tokenizer_path: str, end_id: int
) -> None:
    """Tokenize each text, append ``end_id``, and write the ids to a new directory at ``path``.

    A null or empty text is stored as just ``end_id``, and long texts are not truncated. Rows are
    sorted by ``doc_id``, nulls first, with ties broken by text hash. Duplicate rows are preserved,
    other columns are ignored, and empty input produces a directory with no frames.
    """
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    get_tokenizer = cache_per_worker(
        documents.sparkSession, LibraryTokenizer, tokenizer_json
    )
    schema = arrow_schema(FRAME_SCHEMA)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(
                Texts.of(batch["text"]).lengths, _TOKENIZING_BATCH_BYTES
            ):
                ids, offsets = get_tokenizer().encode(Texts.of(batch["text"][chunk]))
                terminated_ids = np.insert(ids, offsets[1:], end_id)
                id_lists = to_list_array(
                    offsets + np.arange(len(offsets)), terminated_ids
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][chunk], "ids": id_lists}
                )

    def build_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, offset = TaskContext.get().partitionId(), 0
        for batch in _coalesce_batches(tokenize_batches(batches)):
            frames = _encode_frames(batch)
            for frame in frames:
                frame.update(shard=shard, offset=offset)
                offset += frame["n_tokens"]
            yield pa.RecordBatch.from_pylist(frames, schema)

    sorted_df = documents.select(doc_id(), valid_text()).orderBy(
        "doc_id", xxhash64("text")
    )
    sorted_df.mapInArrow(build_frames, FRAME_SCHEMA).write.option(
        "compression", "none"
    ).parquet(path)


def read_token_files(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Read each stored document's ``doc_id``, ``start`` (its global token offset) and ``ids``.

    The ids are an array, or little-endian unsigned 32-bit integers in binary if ``packed``.
    Reading fails on a corrupt block. Only one total per shard is collected to the driver.
    """
    ddl = f"doc_id long, start long, ids {ids_type(packed)}"
    frames_df = spark.read.schema(FRAME_SCHEMA).parquet(path)
    schema = arrow_schema(ddl)
    totals = dict(sorted(frames_df.groupBy("shard").sum("n_tokens").collect()))
    shard_starts = dict(
        zip(totals, lengths_to_offsets(np.fromiter(totals.values(), np.int64)).tolist())
    )

    def decode_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch["n_tokens"].to_numpy(), _ENCODING_BATCH_IDS):
                frames = batch[chunk].to_pylist()
                blocks = iter(
                    decode_blocks(
                        [block for frame in frames for block in frame["blocks"]]
                    )
                )
                for frame in frames:
                    ids = np.concatenate(
                        list(islice(blocks, len(frame["blocks"])))
                    ).view(ID_TYPE)
                    offsets = lengths_to_offsets(np.array(frame["lengths"]))
                    if not len(ids) == offsets[-1] == frame["n_tokens"]:
                        raise CorruptBlockError(
                            "a frame's blocks do not match its documents"
                        )
                    starts = (
                        shard_starts[frame["shard"]] + frame["offset"] + offsets[:-1]
                    )
                    ids_per_doc = ids_column(ids, offsets, packed)
                    yield pa.record_batch(
                        [frame["doc_ids"], starts, ids_per_doc], schema=schema
                    )

    return frames_df.mapInArrow(decode_frames, ddl)


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate batches until they hold enough ``ids`` for efficient vectorized encoding.

    Some batches stay buffered after each flush to avoid a small final batch.
    """
    buffer, sizes = [], []
    for batch in batches:
        buffer.append(batch)
        sizes.append(len(batch["ids"].values))
        if sum(sizes) >= _ENCODING_BATCH_IDS:
            flush_slice = next(chunks(np.array(sizes), 2 * _ENCODING_BATCH_IDS // 3))
            yield pa.concat_batches(buffer[flush_slice])
            del buffer[flush_slice], sizes[flush_slice]
    if buffer:
        yield pa.concat_batches(buffer)


def _encode_frames(batch: pa.RecordBatch) -> list[dict]:
    offsets, values = from_list_array(batch["ids"])
    lengths, frames = np.diff(offsets), []
    for chunk in chunks(lengths, _FRAME_IDS):
        ids = values.to_numpy()[offsets[chunk.start] : offsets[chunk.stop]]
        frame = {
            "doc_ids": batch["doc_id"][chunk].to_pylist(),
            "lengths": lengths[chunk],
        }
        blocks = np.split(ids, range(BLOCK_IDS, len(ids), BLOCK_IDS))
        frames.append(frame | {"n_tokens": len(ids), "blocks": blocks})
    encoded = iter(
        encode_blocks([block for frame in frames for block in frame["blocks"]])
    )
    return [
        frame | {"blocks": list(islice(encoded, len(frame["blocks"])))}
        for frame in frames
    ]
