"""Test pre-tokenization against the split regex, and BPE encoding against tiktoken."""

import hashlib
import random
import struct
import sys
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfloom.llm import queries
from shelfloom.llm.arrays import Texts
from shelfloom.llm.tokens import bpe
from shelfloom.llm.tokens.piece_cache import PieceCache
from shelfloom.llm.tokens.pretokenizer import Pretokenizer, codepoint_classes
from tests.builders import collect_sorted_tuples
from tests.llm.conftest import SPLIT_PATTERN
from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)

TRICKY_TEXTS = st.lists(
    st.text("''  \n\t \x1cstrevmldS1²é漢😀.", max_size=14), max_size=6
)


@pytest.fixture(scope="module")
def pretokenizer() -> Pretokenizer:
    return Pretokenizer(codepoint_classes())


@pytest.fixture(scope="module")
def encoder(ranks_path) -> bpe.Encoder:
    return bpe.Encoder(bpe.read_ranks(ranks_path), codepoint_classes())


def encode_to_ids(encoder: bpe.Encoder, texts: list[str]) -> list[list[int]]:
    tokens = encoder.encode(Texts.of(pa.array(texts, pa.string())))
    return [tokens.ids[start:stop].tolist() for start, stop in pairwise(tokens.offsets)]


@settings(max_examples=600, deadline=None)
@given(TRICKY_TEXTS)
def test_pretokenizer_matches_split_regex(pretokenizer, texts):
    pieces, offsets = pretokenizer.split(Texts.of(pa.array(texts, pa.string())))
    decoded_pieces = [piece.decode() for piece in pieces.to_arrow().to_pylist()]
    expected = [regex.findall(SPLIT_PATTERN, text) for text in texts]
    assert [decoded_pieces[start:stop] for start, stop in pairwise(offsets)] == expected


def test_encoder_matches_tiktoken_on_unicode_and_long_words(encoder, library_bpe):
    rng = random.Random(0)
    codepoints = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, sys.maxunicode, 97),
    ]
    texts = [
        "".join(chr(cp) + rng.choice(["", "a", "1", " ", "'s"]) for cp in codepoints)
    ]
    texts += [
        "a" * 5001,
        " " * 999,
        generate_text(1, 3000).replace(" ", ""),
        "we'll<|endoftext|>'re",
    ]
    assert encode_to_ids(encoder, texts) == library_bpe.encode_ordinary_batch(texts)


def test_piece_cache_returns_all_ids_when_full():
    cache = PieceCache(
        lambda misses: pa.array([struct.pack("<i", int(p)) for p in misses]),
        slot_bits=1,
    )
    for numbers in (range(30), [3, 29, 3, 40], [40, 3], []):
        pieces = Texts.of(
            pa.array([str(number).zfill(number) for number in numbers], pa.string())
        )
        ids, _ = cache.encode(pieces.data, pieces.offsets[:-1], pieces.lengths)
        assert ids.tolist() == list(numbers)


def test_edge_case_rows_round_trip_with_offsets(spark, ranks_path, library_bpe):
    encoded_df = bpe.encode(make_documents_df(spark, make_edge_case_rows()), ranks_path)
    expected = []
    for doc_id, text in make_edge_case_rows():
        ids = library_bpe.encode_ordinary(text or "")
        offsets = accumulate(map(len, library_bpe.decode_tokens_bytes(ids)), initial=0)
        expected.append((doc_id, ids, list(offsets)[:-1], (text or "").encode()))
    decoded_df = encoded_df.withColumn("text", bpe.decode(spark, "ids", ranks_path))
    assert collect_sorted_tuples(decoded_df) == sort_rows(expected)
    assert bpe.encode(make_documents_df(spark, []), ranks_path).count() == 0


def test_invalid_utf8_is_replaced_and_invalid_ids_decode_to_null(spark, ranks_path):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    malformed_df = spark.sql("SELECT 1 AS doc_id, CAST(x'61ff62' AS string) AS text")
    decoded_df = bpe.encode(malformed_df, ranks_path).select(
        bpe.decode(spark, "ids", ranks_path)
    )
    assert collect_sorted_tuples(decoded_df) == [("a�b".encode(),)]
    invalid_ids_df = spark.createDataFrame(
        [(None,), ([5, None],), ([-1],), ([10**6],)], "ids array<int>"
    )
    assert (
        collect_sorted_tuples(
            invalid_ids_df.select(bpe.decode(spark, "ids", ranks_path))
        )
        == [(None,)] * 4
    )


def test_round_trip_query_matches_tiktoken(spark, tables, library_bpe):
    expected = []
    for doc_id, text in collect_sorted_tuples(
        spark.read.parquet(f"{tables}/documents.parquet"), "doc_id", "text"
    ):
        ids = library_bpe.encode_ordinary(text)
        packed_ids = struct.pack(f"<{len(ids)}I", *ids)
        digests = [
            hashlib.sha256(data).hexdigest() for data in (packed_ids, text.encode())
        ]
        expected.append((doc_id, len(ids), *digests))
    assert collect_sorted_tuples(queries.bpe_round_trip(spark, tables)) == sort_rows(
        expected
    )
