"""Tokenization and feature extraction for the secret tagger: word shape, context words and file type."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from touchledger.llm import text
from touchledger.llm.arrays import sum_segments
from touchledger.llm.text import TextBuffer, byte_class

FEATURE_COUNT = 1 << 19
SHAPE_OFFSETS = (-2, -1, 0, 1, 2)
WORD_OFFSETS = (-4, -3, -2, -1, 0, 1, 2)
_GAP_TOKENS = 4

_LOWER_CASE = byte_class(rb"[a-z]")
_NOT_HEX = byte_class(rb"[^0-9a-fA-F]")
_NOT_ASCII = byte_class(rb"[\x80-\xFF]")
_ASSIGNMENT_OPERATOR = byte_class(rb"[=:]")
_NEWLINE = byte_class(rb"\n")
_LENGTH_BUCKETS = (2, 3, 5, 8, 12, 16, 20, 24, 32)


class TokenChain:
    """The tokens of a batch of texts, concatenated into one sequence with padding between texts.

    A token is an alphanumeric run or a single symbol. Token `t` of `tokens` is at position `places[t]` in the chain.
    """

    def __init__(self, texts: TextBuffer):
        is_alphanumeric = texts.flags(text.ALPHANUMERIC)
        self.tokens = texts.split(
            texts.flags(text.NOT_SPACE), is_alphanumeric[1:] & is_alphanumeric[:-1]
        )
        self.places = np.arange(len(self.tokens)) + _GAP_TOKENS * (self.tokens.rows + 1)
        self.length = len(self.tokens) + _GAP_TOKENS * (len(texts) + 1)

    def spread(self, token_values: np.ndarray) -> np.ndarray:
        """Scatter per-token values to their chain positions, filling the padding with zeros."""
        chain = np.zeros(self.length, token_values.dtype)
        chain[self.places] = token_values
        return chain

    def features(self) -> Iterator[np.ndarray]:
        """Yield one array per feature template, holding the hashed feature index at each chain position."""
        for template_id, values in enumerate(self._templates(), 1):
            yield (values + template_id * 0x9E3779B1) & (FEATURE_COUNT - 1)

    def _templates(self) -> Iterator[np.ndarray]:
        tokens = self.tokens
        transition_counts = _count_char_class_transitions(tokens.vocabulary)
        shapes = self.spread(
            _encode_word_shapes(tokens.vocabulary, transition_counts)[tokens.codes]
        )
        word_hashes = self.spread(
            (tokens.vocabulary.lower().hashes() >> np.uint64(32)).astype(np.int64)[
                tokens.codes
            ]
        )
        yield np.zeros(self.length, np.int64)
        yield from (np.roll(shapes, -offset) for offset in SHAPE_OFFSETS)
        yield from (np.roll(word_hashes, -offset) for offset in WORD_OFFSETS)

        # Group tokens into runs without whitespace, so a key containing symbols is measured as a whole.
        is_adjacent = np.zeros(len(tokens) + 1, bool)
        is_adjacent[1:-1] = (tokens.starts[1:] == tokens.ends[:-1]) & (
            tokens.rows[1:] == tokens.rows[:-1]
        )
        run_offsets = np.flatnonzero(~is_adjacent)
        length_buckets = np.digitize(
            tokens.ends[run_offsets[1:] - 1] - tokens.starts[run_offsets[:-1]],
            _LENGTH_BUCKETS,
        )
        transition_buckets = np.digitize(
            sum_segments(transition_counts[tokens.codes], run_offsets), (1, 2, 4, 7, 12)
        )
        adjacency = self.spread(2 * is_adjacent[:-1] + is_adjacent[1:])
        yield 4 * self.spread(
            np.repeat(6 * length_buckets + transition_buckets, np.diff(run_offsets))
        ) + adjacency
        yield 4 * shapes + adjacency
        yield 4 * word_hashes + adjacency
        yield 16 * shapes + self.spread(_classify_file_types(tokens.texts)[tokens.rows])


def _count_char_class_transitions(vocabulary: TextBuffer) -> np.ndarray:
    """Count each word's letter/digit and lowercase-to-uppercase transitions, which are rare in natural language."""
    is_digit, is_lower, is_upper = (
        vocabulary.flags(char_class)
        for char_class in (text.DIGIT, _LOWER_CASE, text.CAPITAL)
    )
    is_transition = np.zeros(len(is_digit) + 1, bool)
    is_transition[1:-1] = (is_digit[1:] != is_digit[:-1]) | (
        is_lower[:-1] & is_upper[1:]
    )
    is_transition[vocabulary.offsets] = False
    return sum_segments(is_transition[:-1], vocabulary.offsets)


def _encode_word_shapes(
    vocabulary: TextBuffer, transition_counts: np.ndarray
) -> np.ndarray:
    """Encode each word's length, transition count and character classes as a positive integer."""
    shapes = (
        1
        + 5 * np.digitize(vocabulary.lengths, _LENGTH_BUCKETS)
        + np.digitize(transition_counts, (1, 2, 4, 7))
    )
    for char_class in (text.DIGIT, _LOWER_CASE, text.CAPITAL, _NOT_HEX, _NOT_ASCII):
        shapes = 2 * shapes + (vocabulary.count(char_class) > 0)
    return shapes


def _classify_file_types(texts: TextBuffer) -> np.ndarray:
    """Return a category ID that distinguishes prose, code and config by punctuation, assignments and line length."""
    line_counts = texts.count(_NEWLINE) + 1
    byte_counts = np.maximum(texts.lengths, 1)
    punctuation_buckets = np.digitize(
        texts.count(text.PUNCTUATION) / byte_counts, (0.08, 0.2)
    )
    return (
        4 * punctuation_buckets
        + 2 * (2 * texts.count(_ASSIGNMENT_OPERATOR) > line_counts)
        + (byte_counts < 60 * line_counts)
    )
