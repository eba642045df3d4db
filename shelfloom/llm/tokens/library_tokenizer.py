"""Caching wrapper for running a Hugging Face ``tokenizers`` model over a corpus."""

import json
import re
from array import array
from itertools import chain, compress
from operator import attrgetter

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from shelfloom.llm.arrays import Texts, lengths_to_offsets
from shelfloom.llm.tokens.ids import ID_TYPE, ids_column
from shelfloom.llm.tokens.piece_cache import PieceCache

# The common normalizer and pre-tokenizer pipeline that lowercases text and drops whitespace.
_WORDWISE_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Words that the pipeline above maps character by character and never splits.
_PLAIN_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
# These characters start a new piece when they follow a letter, and never occur in added tokens.
_PUNCTUATION = b'!"#$%&()*+,-.:;=?@[]{}'
_BLANK, _LETTER, _MARK = 1, 2, 4
_BYTE_CLASSES = np.array(
    [
        _BLANK * byte.isspace()
        + _LETTER * byte.isalpha()
        + _MARK * (byte in _PUNCTUATION)
        for byte in map(int.to_bytes, range(256))
    ],
    np.uint8,
)


class LibraryTokenizer:
    """Produces the same ids as ``tokenizers``, without added special tokens, truncation or padding.

    A tokenizer that uses ``_WORDWISE_STEPS`` is called only for uncached words, and plain words
    are passed directly to its model. Any other tokenizer is called on whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        normalizers = (config.get("normalizer") or {}).get("normalizers", [])
        pretokenizers = (config.get("pre_tokenizer") or {}).get("pretokenizers", [])
        self._is_wordwise = normalizers + pretokenizers == _WORDWISE_STEPS and all(
            re.fullmatch(r"<[\w|/]+>", token["content"])
            for token in config.get("added_tokens", [])
        )
        self._cache = PieceCache(
            self._of_words if self._is_wordwise else self._of_texts
        )
        letters = (
            filter(_PLAIN_WORD.fullmatch, map(chr, range(256)))
            if self._is_wordwise
            else []
        )
        self._spelling = {
            ord(letter): self._as_the_model_reads(letter) for letter in letters
        }

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Encode valid UTF-8 ``texts``, returning flat token ids and per-text offsets."""
        if self._is_wordwise:
            data, starts, stops = _words(texts)
        else:
            boundaries = np.unique(texts.offsets)
            data = texts.data
            starts = boundaries[:-1]
            stops = boundaries[1:]
        ids, offsets = self._cache.encode(data, starts, stops - starts)
        return ids, offsets[np.searchsorted(starts, texts.offsets)]

    def _as_the_model_reads(self, letter: str) -> str:
        normalized = self._tokenizer.normalizer.normalize_str(letter)
        return self._tokenizer.pre_tokenizer.pre_tokenize_str(normalized)[0][0]

    def _of_texts(self, texts: list[bytes]) -> pa.Array:
        encode = self._tokenizer.encode
        id_lists = (
            encode(text.decode(), add_special_tokens=False).ids for text in texts
        )
        return pa.array(
            [array("i", ids).tobytes() for ids in id_lists], pa.large_binary()
        )

    def _of_words(self, words: list[bytes]) -> pa.Array:
        joined = b" ".join(words).decode()
        is_plain = np.fromiter(
            map(_PLAIN_WORD.fullmatch, joined.split(" ")), bool, len(words)
        )
        normalized = compress(
            joined.translate(self._spelling).split(" "), is_plain.tolist()
        )
        tokens = list(map(self._tokenizer.model.tokenize, normalized))
        ids = np.fromiter(map(attrgetter("id"), chain.from_iterable(tokens)), ID_TYPE)
        plain_ids = ids_column(
            ids,
            lengths_to_offsets(np.fromiter(map(len, tokens), np.int64)),
            packed=True,
        )
        fallback_ids = self._of_texts(list(compress(words, ~is_plain)))
        indices = (
            np.where(is_plain, is_plain.cumsum(), len(plain_ids) + (~is_plain).cumsum())
            - 1
        )
        return pa.concat_arrays([plain_ids, fallback_ids]).take(indices)


def _words(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split texts into words, returning the byte buffer and each word's start and stop offsets.

    Where it is guaranteed not to change the ids, punctuation is split off and an initial capital
    is lowercased, so that variants of a word share one cache entry.
    """
    data = np.append(texts.data, np.uint8(0))
    classes = _BYTE_CLASSES.take(texts.data)
    # All UTF-8 characters with lead byte C3 are letters, except the signs × and ÷.
    accented = np.flatnonzero(data == 0xC3) + 1
    classes[accented[data[accented] & 0xDF != 0x97]] = _LETTER
    is_text = classes != _BLANK
    is_boundary = np.ones(len(data), bool)
    is_boundary[1:-1] = is_text[:-1] != is_text[1:]
    is_boundary[1:-1] |= (classes[:-1] == _LETTER) & (classes[1:] == _MARK)
    is_boundary[texts.offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & is_text)
    stops = np.flatnonzero(is_boundary[1:] & is_text) + 1
    capitals = starts[data.take(starts) - np.uint8(ord("A")) < 26]
    data[capitals[data[capitals + 1] < 128]] += ord("a") - ord("A")
    return data, starts, stops
