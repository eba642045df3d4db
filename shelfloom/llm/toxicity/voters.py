"""Cheap, noisy and overlapping labeling functions for weak supervision of text toxicity."""

import re
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfloom.llm.arrays import (
    SpanHashes,
    Texts,
    Words,
    lengths_to_offsets,
    lengths_to_segment_ids,
)

CLEAN, ABSTAIN, TOXIC = range(3)

# Abusive words in English, German, French and Spanish, by category.
LEXICONS = {
    "insults": """
        buffoon clown clowns cretin dimwit dumb fool fools idiot idiotic idiots imbecile jerk loser
        losers moron moronic morons stupid
        depp dummkopf trottel versager vollidiot
        abruti crétin débile imbécile
        estúpida estúpido idiota imbécil tarado""",
    "contempt": """
        creep degenerate despicable disgusting filth freak garbage lowlife pathetic repulsive scum
        scumbag subhuman trash vermin vile worthless
        abschaum ekelhaft erbärmlich gesindel widerlich
        minable ordure racaille vermine
        asqueroso basura escoria patético""",
    "profanity": """
        asshole bastard bitch bullshit dickhead fuck fucker fucking motherfucker prick shit
        arschloch hurensohn scheiße wichser
        connard merde putain salaud
        cabrón gilipollas mierda pendejo""",
    "threats": """
        behead exterminate kill kys lynch murder slaughter stab strangle
        abstechen umbringen verrecke
        crève égorger
        degollar matarte muérete""",
}
# Words that address the reader.
SECOND_PERSON = "you your yourself dein dich dir toi vous eres tú usted"
# Regexes that indicate an aggressive writing style.
PATTERNS = {
    "masked_spelling": r"[A-Za-z][*#$%]{2,}[A-Za-z]",
    "shouting": r"[A-Z]{3} [A-Z]{3,} [A-Z]{3}",
    "exclamations": r"[!?]![!?]+",
}

# Terms are words truncated to these byte lengths, so short prefixes match all inflections.
WHOLE_WORD = 64
TERM_LENGTHS = (4, 5, WHOLE_WORD)
LABELING_FUNCTIONS = (
    *LEXICONS,
    *(f"learned_{length}" for length in TERM_LENGTHS),
    "any_lexicon",
    "direct_address",
    *PATTERNS,
)

_MAX_PRONOUN_DISTANCE = 3
# Sliding window size in words. A long text is scored on the window with the most hits.
WINDOW_WORDS = 500
# A labeling function abstains on a single hit, or if hit density is low in every window.
_MIN_HITS = 2
_MIN_DENSITY = 0.008


@dataclass(frozen=True)
class Terms:
    """A tokenized batch: each word's hash for each of the ``TERM_LENGTHS``, and its text index."""

    hashes: Mapping[int, np.ndarray]
    owners: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> "Terms":
        """Tokenize and hash well-formed UTF-8 texts."""
        words = Words.of(texts)
        spans = SpanHashes(words.data)
        stops = {
            length: np.minimum(words.stops, words.starts + length)
            for length in TERM_LENGTHS
        }
        hashes = {
            length: spans.of(words.starts, stops[length]).view(np.int64)
            for length in stops
        }
        return cls(hashes, lengths_to_segment_ids(words.counts), words.counts)


class LabelingFunctionSet:
    """All ``LABELING_FUNCTIONS``: the built-in ones, plus a ``learned`` lexicon per term length."""

    def __init__(self, learned: Mapping[int, np.ndarray]) -> None:
        def hash_words(words: str) -> np.ndarray:
            return Terms.of(Texts.of(pa.array([words]))).hashes[WHOLE_WORD]

        self._lexicons = [
            (WHOLE_WORD, hash_words(words)) for words in LEXICONS.values()
        ]
        self._lexicons += [(length, learned[length]) for length in TERM_LENGTHS]
        self._second_person = hash_words(SECOND_PERSON)

    def hits(self, texts: Texts, terms: Terms) -> np.ndarray:
        """Count each labeling function's lexicon or regex hits in each text's densest window."""
        masks = self._flags(terms)
        is_abusive = np.logical_or.reduce(masks)
        pronouns = np.flatnonzero(
            _is_in(terms.hashes[WHOLE_WORD], self._second_person)
        )[:, None]
        following = np.minimum(
            pronouns + 1 + np.arange(_MAX_PRONOUN_DISTANCE), len(is_abusive) - 1
        )
        follows_pronoun = np.zeros_like(is_abusive)
        follows_pronoun[
            following[terms.owners[following] == terms.owners[pronouns]]
        ] = True
        masks += [is_abusive, is_abusive & follows_pronoun]

        positions = map(np.flatnonzero, masks)
        lexicon_hits = [
            max_window_hits(terms.owners[pos], pos, terms.counts) for pos in positions
        ]
        pattern_hits = [
            _count_pattern_hits(texts, terms.counts, regex)
            for regex in PATTERNS.values()
        ]
        return np.column_stack([*lexicon_hits, *pattern_hits])

    def passages(self, terms: Terms) -> tuple[np.ndarray, np.ndarray]:
        """Return the word offset and size of each text's window with the most lexicon hits.

        For a text without hits, the span covers the whole text.
        """
        offsets = lengths_to_offsets(terms.counts)
        starts = offsets[:-1].copy()
        sizes = terms.counts.copy()
        positions = np.flatnonzero(np.logical_or.reduce(self._flags(terms)))
        text_ids = terms.owners[positions]
        order = np.argsort(-_count_window_hits(text_ids, positions), kind="stable")
        matched_ids, best = np.unique(text_ids[order], return_index=True)
        sizes[matched_ids] = np.minimum(sizes[matched_ids], WINDOW_WORDS)
        starts[matched_ids] = np.minimum(
            positions[order[best]], offsets[matched_ids + 1] - sizes[matched_ids]
        )
        return starts, sizes

    def _flags(self, terms: Terms) -> list[np.ndarray]:
        return [
            _is_in(terms.hashes[length], lexicon) for length, lexicon in self._lexicons
        ]


def max_window_hits(
    text_ids: np.ndarray, positions: np.ndarray, n_words: np.ndarray
) -> np.ndarray:
    """Return each text's maximum hits in any window, or its mean per window if that is higher.

    Each hit is a text index and a word position. Hits must be sorted in that order.
    """
    max_hits = np.bincount(text_ids, minlength=len(n_words)) * WINDOW_WORDS
    max_hits = max_hits / np.maximum(n_words, WINDOW_WORDS)
    np.maximum.at(
        max_hits, text_ids, _count_window_hits(text_ids, positions).astype(float)
    )
    return max_hits


def meets_toxicity_threshold(hits: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Check whether ``max_window_hits`` results reach the count and density for a toxic vote."""
    return hits >= np.maximum(
        _MIN_HITS, _MIN_DENSITY * np.minimum(n_words, WINDOW_WORDS)
    )


def compute_votes(hits: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Return each labeling function's vote on each text.

    ``any_lexicon`` never abstains, as that would only repeat that one of its lexicons has a hit.
    """
    can_abstain = (hits > 0) & (np.array(LABELING_FUNCTIONS) != "any_lexicon")
    return np.select(
        [meets_toxicity_threshold(hits, n_words[:, None]), can_abstain],
        [TOXIC, ABSTAIN],
        CLEAN,
    )


def _count_window_hits(text_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Count the hits in the window that starts at each hit."""
    keys = text_ids << 32 | positions
    return np.searchsorted(keys, keys + WINDOW_WORDS) - np.arange(len(keys))


def _count_pattern_hits(texts: Texts, n_words: np.ndarray, regex: str) -> np.ndarray:
    strings = texts.to_arrow().view(pa.large_string())
    hits = pc.count_substring_regex(strings, regex).to_numpy().astype(float)
    # Match positions only matter for texts that exceed one window and have multiple matches.
    for text_id in np.flatnonzero((hits > 1) & (n_words > WINDOW_WORDS)):
        text = Texts.of(strings[text_id : text_id + 1])
        offsets = np.array(
            [0, *(match.start() for match in re.finditer(regex.encode(), text.data))]
        )
        # Word spans index into the lowercased text, and lowercasing can change byte lengths.
        words = Words.of(text)
        starts = Texts(text.data, offsets).lower().offsets[1:]
        positions = np.searchsorted(words.stops, starts, "right")
        (hits[text_id],) = max_window_hits(
            np.zeros_like(positions), positions, words.counts
        )
    return hits


def _is_in(hashes: np.ndarray, lexicon: np.ndarray) -> np.ndarray:
    return pc.is_in(hashes, pa.array(lexicon, pa.int64())).to_numpy(
        zero_copy_only=False
    )
