"""Shared fixtures for the public BPE vocabulary and the reference tiktoken encoder."""

import pytest
import tiktoken

from shelfloom.llm.corpus import tokenizer_file
from shelfloom.llm.queries import BYTE_VOCABULARY
from shelfloom.llm.tokens.bpe import read_ranks

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="session")
def ranks_path() -> str:
    return tokenizer_file(BYTE_VOCABULARY)


@pytest.fixture(scope="session")
def library_bpe(ranks_path: str) -> tiktoken.Encoding:
    ranks = read_ranks(ranks_path)
    return tiktoken.Encoding(
        "bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
