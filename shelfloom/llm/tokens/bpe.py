"""Byte-level BPE encoding and decoding of documents. Neither requires a shuffle."""

import base64
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from shelfloom.llm.arrays import Texts, chunks, from_list_array, lengths_to_offsets
from shelfloom.llm.corpus import (
    Columns,
    doc_id,
    map_texts,
    cache_per_worker,
    valid_text,
)
from shelfloom.llm.tokens.ids import ID_TYPE, ids_column, ids_type
from shelfloom.llm.tokens.merging import PairMerger
from shelfloom.llm.tokens.piece_cache import PieceCache
from shelfloom.llm.tokens.pretokenizer import Pretokenizer, codepoint_classes

# Larger than usual, because all uncached pieces in a batch are merged together.
ENCODING_BATCH_BYTES = 1 << 20
_DECODING_BATCH_IDS = 1 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a vocabulary file with one base64-encoded token and its rank per line."""
    lines = [line.split() for line in Path(path).read_bytes().splitlines() if line]
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            f"{path} is no byte-level vocabulary: some bytes have no token"
        )
    return ranks


def _build_decode_table(ranks: dict[bytes, int]) -> pa.BinaryArray:
    """Build an array of token bytes indexed by id, with nulls for unused ids."""
    id_to_token = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
    )


def _join_tokens(tokens: pa.BinaryArray, offsets: np.ndarray) -> pa.BinaryArray:
    flat = Texts.of(tokens)
    return Texts(flat.data, flat.offsets[offsets]).to_arrow().cast(pa.binary())


@dataclass(frozen=True)
class EncodedBatch:
    """Flat token ``ids``, per-text ``offsets`` into them, and batch-relative ``byte_offsets``."""

    ids: np.ndarray
    offsets: np.ndarray
    byte_offsets: np.ndarray


class Encoder:
    """BPE encoder that runs pre-tokenization followed by cached pair merging."""

    def __init__(self, ranks: dict[bytes, int], char_classes: np.ndarray) -> None:
        self._pretokenizer = Pretokenizer(char_classes)
        self._cache = PieceCache(PairMerger(ranks).merge)
        self.spellings = _build_decode_table(ranks)
        self._token_lengths = Texts.of(self.spellings).lengths

    @classmethod
    def on_workers(
        cls, spark: SparkSession, ranks_path: str
    ) -> Callable[[], "Encoder"]:
        """Distribute the vocabulary to the workers, so only the driver needs the file."""
        tables = read_ranks(ranks_path), codepoint_classes()
        return cache_per_worker(spark, lambda args: cls(*args), tables)

    def encode(self, texts: Texts) -> EncodedBatch:
        """Encode valid UTF-8 texts."""
        pieces, piece_offsets = self._pretokenizer.split(texts)
        ids, id_offsets = self._cache.encode(
            pieces.data, pieces.offsets[:-1], pieces.lengths
        )
        return EncodedBatch(
            ids,
            id_offsets[piece_offsets],
            lengths_to_offsets(self._token_lengths.take(ids)),
        )


def encode(
    documents: DataFrame,
    ranks_path: str,
    packed: bool = False,
    with_decoded: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id``, token ``ids`` and their starting byte ``offsets`` in the text.

    Any slice of the ids decodes to the text's bytes starting at the slice's first offset. Both
    columns are arrays, or little-endian 32-bit integers in binary if ``packed``. ``with_decoded``
    adds the decoded bytes as ``decoded``, avoiding a second Python round trip through ``decode``.

    Special tokens are treated as ordinary text. Null and empty texts have no ids, long texts are
    not truncated, and invalid UTF-8 is replaced with U+FFFD. Rows are independent, so ``doc_id``
    may be null or duplicated. Other columns are ignored, and empty input gives empty output.
    """
    get_encoder = Encoder.on_workers(documents.sparkSession, ranks_path)

    def encode_batch(texts: Texts, batch: pa.RecordBatch) -> Columns:
        tokens = get_encoder().encode(texts)
        text_starts = np.repeat(texts.offsets[:-1], np.diff(tokens.offsets))
        starts = (tokens.byte_offsets[:-1] - text_starts).astype(ID_TYPE)
        columns = [
            ids_column(values, tokens.offsets, packed)
            for values in (tokens.ids, starts)
        ]
        if with_decoded:
            columns.append(
                _join_tokens(get_encoder().spellings.take(tokens.ids), tokens.offsets)
            )
        return batch["doc_id"], *columns

    schema = f"doc_id long, ids {ids_type(packed)}, offsets {ids_type(packed)}"
    schema += ", decoded binary" if with_decoded else ""
    texts_df = documents.select(doc_id(), valid_text())
    return map_texts(texts_df, encode_batch, schema, ENCODING_BATCH_BYTES)


def decode(spark: SparkSession, ids: Column | str, ranks_path: str) -> Column:
    """Decode an array of ``ids`` to bytes, or to null if it is null or contains an unknown id."""
    get_vocab = cache_per_worker(spark, _build_decode_table, read_ranks(ranks_path))

    def decode_chunk(id_lists: pa.ListArray) -> pa.Array:
        offsets, values = from_list_array(id_lists)
        flat_ids = values.fill_null(-1).to_numpy()
        is_invalid = (flat_ids < 0) | (flat_ids >= len(get_vocab()))
        tokens = get_vocab().take(
            pa.array(flat_ids, mask=is_invalid if is_invalid.any() else None)
        )
        unknown_idx = np.flatnonzero(tokens.is_null().to_numpy(zero_copy_only=False))
        is_null = id_lists.is_null().to_numpy(zero_copy_only=False)
        is_null |= np.diff(np.searchsorted(unknown_idx, offsets)) > 0
        return _join_tokens(tokens, offsets).take(
            pa.array(np.arange(len(id_lists)), mask=is_null)
        )

    @arrow_udf("binary")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        slices = chunks(np.diff(from_list_array(id_lists)[0]), _DECODING_BATCH_IDS)
        return pa.concat_arrays([decode_chunk(id_lists[chunk]) for chunk in slices])

    return decode_ids(ids)
