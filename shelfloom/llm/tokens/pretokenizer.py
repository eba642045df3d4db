r"""Vectorized pre-tokenization of text batches for byte-level BPE.

Produces the same piece boundaries as the regex

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

without running it on the input. Each character is assigned a class that encodes the required
lookahead, and each class maps to a transition function of a small DFA. Function composition is
associative, so a prefix scan yields the DFA state at every character.
"""

import sys
from enum import IntEnum

import numpy as np
import tiktoken

from shelfloom.llm.arrays import Texts


class _CharClass(IntEnum):
    MARK = 0
    LETTER = 1
    NUMBER = 2
    BLANK = 3
    SPACE_BEFORE_TEXT = 4
    OTHER_BLANK_BEFORE_TEXT = 5
    SHORT_CONTRACTION = 6
    LONG_CONTRACTION = 7


class _State(IntEnum):
    BETWEEN_PIECES = 0
    IN_MARKS = 1
    IN_LETTERS = 2
    IN_NUMBERS = 3
    IN_BLANKS = 4
    AFTER_LEADING_SPACE = 5
    ONE_LETTER_LEFT = 6
    TWO_LETTERS_LEFT = 7


# The state after the first character of a piece.
_ENTRY_STATES = {
    _CharClass.MARK: _State.IN_MARKS,
    _CharClass.LETTER: _State.IN_LETTERS,
    _CharClass.NUMBER: _State.IN_NUMBERS,
    _CharClass.BLANK: _State.IN_BLANKS,
    _CharClass.SPACE_BEFORE_TEXT: _State.AFTER_LEADING_SPACE,
    _CharClass.OTHER_BLANK_BEFORE_TEXT: _State.BETWEEN_PIECES,
    _CharClass.SHORT_CONTRACTION: _State.ONE_LETTER_LEFT,
    _CharClass.LONG_CONTRACTION: _State.TWO_LETTERS_LEFT,
}
# Contraction suffixes, without the leading apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_PROPERTIES = {
    _CharClass.LETTER: r"\p{L}",
    _CharClass.NUMBER: r"\p{N}",
    _CharClass.BLANK: r"\s",
}
_SURROGATES = range(0xD800, 0xE000)


def codepoint_classes() -> np.ndarray:
    """Build a lookup table from code point to character class.

    Unicode versions differ on which code points are letters, and Python's own tables lag behind,
    so the classes are read once from ``tiktoken``, whose token ids the encoder must reproduce.
    """
    codepoints = np.delete(np.arange(sys.maxunicode + 1, dtype="<u4"), _SURROGATES)
    all_chars = codepoints.tobytes().decode("utf-32-le")
    ranks = {bytes([byte]): byte for byte in range(256)}
    classes = np.full(sys.maxunicode + 1, _CharClass.MARK, np.uint8)
    for char_class, pattern in _PROPERTIES.items():
        matcher = tiktoken.Encoding(
            pattern, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        classes[_codepoints(bytes(matcher.encode_ordinary(all_chars)))] = char_class
    return classes


def character_starts(data: np.ndarray) -> np.ndarray:
    """Return the byte offset of each character in UTF-8 ``data``."""
    return np.flatnonzero(data & 0xC0 != 0x80)


def _codepoints(utf8: bytes) -> np.ndarray:
    return np.frombuffer(utf8.decode().encode("utf-32-le"), "<u4")


def _step(state: _State, char_class: _CharClass) -> tuple[_State, bool]:
    """Return the next DFA state and whether the character starts a new piece."""
    if state == _State.TWO_LETTERS_LEFT:
        return _State.ONE_LETTER_LEFT, False
    if state == _State.ONE_LETTER_LEFT:
        return _State.BETWEEN_PIECES, False
    if char_class >= _CharClass.SHORT_CONTRACTION and state in (
        _State.IN_MARKS,
        _State.AFTER_LEADING_SPACE,
    ):
        char_class = _CharClass.MARK
    extends_run = char_class <= _CharClass.BLANK and state in (
        _ENTRY_STATES[char_class],
        _State.AFTER_LEADING_SPACE,
    )
    return _ENTRY_STATES[char_class], not extends_run


class Pretokenizer:
    """Table-driven DFA. Transition functions have integer ids, so composition is a table lookup."""

    def __init__(self, classes: np.ndarray) -> None:
        self._classes = classes
        # Each character class has two rows: mid-text, and start-of-text, which resets the state.
        steps = [
            [_step(state, char_class) for state in _State] for char_class in _CharClass
        ]
        steps += [
            [_step(_State.BETWEEN_PIECES, char_class)] * len(_State)
            for char_class in _CharClass
        ]
        transitions, starts_piece = np.array(steps, np.uint8).transpose(2, 0, 1).copy()
        # Encode each transition function by packing its eight target states into a uint64.
        codes, prev_count = np.unique(transitions.view(np.uint64)), 0
        while len(codes) > prev_count:
            prev_count = len(codes)
            functions = codes.view(np.uint8).reshape(-1, len(_State))
            codes = np.union1d(
                codes, transitions.take(functions, axis=1).view(np.uint64)
            )

        def to_function_ids(targets: np.ndarray) -> np.ndarray:
            return np.searchsorted(codes, targets.view(np.uint64)[..., 0]).astype(
                np.uint16
            )

        self._starts_piece = starts_piece.astype(bool)
        self._function_of = to_function_ids(transitions)
        self._state_after = functions[:, _State.BETWEEN_PIECES].copy()
        self._composition = to_function_ids(functions.take(functions, axis=1)).T.copy()

    def split(self, texts: Texts) -> tuple[Texts, np.ndarray]:
        """Split valid UTF-8 ``texts``, returning the pieces and each text's offset into them."""
        positions = character_starts(texts.data)
        char_classes = self._kinds(
            texts.data, np.searchsorted(positions, texts.offsets)
        )
        states = self._state_after.take(
            self._scan(self._function_of.take(char_classes))
        )
        starts = positions[
            self._starts_piece.take(char_classes * len(_State) + np.roll(states, 1))
        ]
        pieces = Texts(texts.data, np.append(starts, len(texts.data)))
        return pieces, np.searchsorted(starts, texts.offsets)

    def _kinds(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        codepoints = _codepoints(data.tobytes())
        char_classes = self._classes.take(codepoints)
        is_text_start = np.zeros(len(codepoints) + 1, bool)
        is_text_start[offsets] = True

        is_whitespace = char_classes == np.uint8(_CharClass.BLANK)
        run_ends = np.flatnonzero(
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:-1]
        )
        char_classes[run_ends] = np.where(
            codepoints[run_ends] == ord(" "),
            _CharClass.SPACE_BEFORE_TEXT,
            _CharClass.OTHER_BLANK_BEFORE_TEXT,
        )
        apostrophes = np.flatnonzero(codepoints == ord("'"))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for lookahead, letter in enumerate(suffix, 1):
                matches = matches[~is_text_start[matches + lookahead]]
                matches = matches[codepoints[matches + lookahead] == ord(letter)]
            char_classes[matches] = (
                _CharClass.SHORT_CONTRACTION
                if len(suffix) == 1
                else _CharClass.LONG_CONTRACTION
            )
        char_classes[is_text_start[:-1]] += len(_CharClass)
        return char_classes

    def _scan(self, functions: np.ndarray) -> np.ndarray:
        """Compute all prefix compositions with a pairwise scan: O(n) work, O(log n) depth."""
        if len(functions) < 2:
            return functions
        pair_prefixes = self._scan(self._compose(functions[:-1:2], functions[1::2]))
        prefixes = functions.copy()
        prefixes[1::2] = pair_prefixes
        prefixes[2::2] = self._compose(
            pair_prefixes[: (len(functions) - 1) // 2], functions[2::2]
        )
        return prefixes

    def _compose(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self._composition.take(first * np.intp(len(self._composition)) + second)
