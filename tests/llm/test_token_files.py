"""Lossless round-trip tests for the range coder and token files."""

import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from shelfloom.llm import queries
from shelfloom.llm.arrays import Texts
from shelfloom.llm.corpus import tokenizer_file
from shelfloom.llm.tokens import files
from shelfloom.llm.tokens.library_tokenizer import LibraryTokenizer
from shelfloom.llm.tokens.range_coder import (
    BLOCK_IDS,
    CorruptBlockError,
    decode_blocks,
    encode_blocks,
)
from shelfloom.session import configured
from tests.builders import collect_sorted_tuples
from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)


def encode_with_reference_tokenizer(
    texts: list[str | None], name: str = queries.WORD_VOCABULARY
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(max_examples=40, deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 3) | st.integers(0, 2**32 - 1), min_size=1), max_size=5
    )
)
def test_blocks_round_trip_and_are_encoded_independently(id_lists):
    blocks = [np.array(ids, np.uint32) for ids in id_lists]
    encoded = encode_blocks(blocks)
    assert [ids.tolist() for ids in decode_blocks(encoded)] == id_lists
    assert encoded[:1] == encode_blocks(blocks[:1])


def test_each_context_order_improves_compression():
    rng = np.random.default_rng(0)
    order2_sequence = [0, 1]
    while len(order2_sequence) < BLOCK_IDS:
        order2_sequence.append(sum(order2_sequence[-2:]) % 10)
    blocks = [
        np.full(BLOCK_IDS, 7),
        rng.choice(64, BLOCK_IDS, p=[0.9] + [0.1 / 63] * 63),
        np.column_stack(
            [first := rng.integers(64, size=BLOCK_IDS // 2), first + 64]
        ).ravel(),
        np.array(order2_sequence),
        np.arange(BLOCK_IDS),
        rng.integers(3000, size=1500),
    ]
    encoded = encode_blocks(blocks)
    assert all(map(np.array_equal, decode_blocks(encoded), blocks))
    assert np.array_equal(decode_blocks(encoded[-1:])[0], blocks[-1])
    # Exclude each block's dictionary of distinct IDs, whose size does not depend on the model.
    sizes = [len(block) - 2 * len(set(ids)) for block, ids in zip(encoded[:5], blocks)]
    assert (8 * np.array(sizes) / BLOCK_IDS < [0.1, 1.45, 4.6, 0.3, 0.2]).all()


def test_detects_corrupt_blocks():
    (block,) = encode_blocks([np.random.default_rng(0).integers(50, size=200)])
    bit_flipped = [
        block[:pos] + bytes([block[pos] ^ 4]) + block[pos + 1 :]
        for pos in range(0, 240, 8)
    ]
    for corrupt_block in (*bit_flipped, block[:150], block[:5]):
        with pytest.raises(CorruptBlockError):
            decode_blocks([corrupt_block])


@pytest.mark.parametrize("name", [queries.WORD_VOCABULARY, "byte_bpe_50k.json"])
def test_word_cache_preserves_token_ids(name):
    rng = random.Random(0)
    fragments = [
        *map(chr, range(256)),
        *"   ..,,'sΣİ́ 漢😀",
        "The",
        "J\u030c",
        "'RE",
        "<|endoftext|>",
    ]
    texts = [
        "".join(rng.choices(fragments + [" "] * 90, k=n % 40)) for n in range(3000)
    ]
    tokenizer = LibraryTokenizer(Path(tokenizer_file(name)).read_text())
    ids, offsets = tokenizer.encode(Texts.of(pa.array(texts)))
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == encode_with_reference_tokenizer(texts, name)


def test_edge_case_rows_round_trip_in_order_across_shards(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "_FRAME_IDS", 500)
    rows = [(n, generate_text(n, n)) for n in range(80, 0, -1)] + make_edge_case_rows()
    path = str(tmp_path / "tokens")
    tokenizer_path = tokenizer_file(queries.WORD_VOCABULARY)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        files.write_token_files(
            make_documents_df(spark, rows), path, tokenizer_path, end_id=70_000
        )
    stored_rows = sorted(
        files.read_token_files(spark, path).collect(), key=lambda row: row.start
    )

    doc_ids, texts = zip(*rows)
    expected = zip(
        doc_ids, [[*ids, 70_000] for ids in encode_with_reference_tokenizer(texts)]
    )
    assert sort_rows((row.doc_id, row.ids) for row in stored_rows) == sort_rows(
        expected
    )
    sorted_doc_ids = [
        None,
        None,
        *sorted(doc_id for doc_id in doc_ids if doc_id is not None),
    ]
    assert [row.doc_id for row in stored_rows] == sorted_doc_ids
    assert [row.start for row in stored_rows] == [
        0,
        *np.cumsum([len(r.ids) for r in stored_rows[:-1]]),
    ]
    shards = [
        pq.read_table(file)["doc_ids"] for file in sorted(Path(path).glob("*.parquet"))
    ]
    assert len(shards) > 1
    assert [
        doc_id for shard in shards for frame in shard.to_pylist() for doc_id in frame
    ] == sorted_doc_ids


def test_empty_input_round_trips_and_existing_output_is_not_overwritten(
    spark, tmp_path
):
    write_args = str(tmp_path / "tokens"), tokenizer_file(queries.WORD_VOCABULARY), 1
    files.write_token_files(make_documents_df(spark, []), *write_args)
    assert files.read_token_files(spark, write_args[0]).count() == 0
    with pytest.raises(AnalysisException):
        files.write_token_files(make_documents_df(spark, []), *write_args)


def test_query_matches_reference_tokenizer(spark, tables):
    docs_df = spark.read.parquet(f"{tables}/documents.parquet")
    doc_ids, texts = zip(*sorted(collect_sorted_tuples(docs_df, "doc_id", "text")))
    expected, start = [], 0
    for doc_id, ids in zip(doc_ids, encode_with_reference_tokenizer(texts)):
        expected.append(
            (doc_id, start, len(ids) + 1, zlib.crc32(np.array([*ids, 1], "<u4")))
        )
        start += len(ids) + 1
    assert collect_sorted_tuples(
        queries.token_file_round_trip(spark, tables)
    ) == sort_rows(expected)
