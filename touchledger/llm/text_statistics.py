"""Per-document text statistics (counts and ratios) used by the quality rules."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.llm import text
from touchledger.llm.arrays import factorize, sum_segments, make_struct_array
from touchledger.llm.tables import make_text_udf, text_or_empty, with_struct_fields
from touchledger.llm.text import TextBuffer, TokenizedWords, byte_class

_SYMBOL = byte_class(rb"[#*$%&|<>]")
_NOT_NEWLINE = byte_class(rb"[^\n]")

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_letterless_words",
    "n_capitals",
    "n_digits",
    "n_punctuation",
)

# Maps each ratio column to its (numerator, denominator) columns.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "letterless_word_share": ("n_letterless_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
}


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add the `COUNTS` and `RATIOS` columns. All are 0 for null or blank text.

    Words are delimited by ASCII whitespace, and `word_chars` counts the code points in words. Blank lines are ignored,
    and a line is a duplicate if it equals an earlier one. A word counts as repeated if it is part of a trigram that
    occurs more than once in the text, including the first occurrence.
    """
    counts_udf = make_text_udf(
        count_texts, ", ".join(f"{name} long" for name in COUNTS)
    )
    ratios = {
        name: F.col(numerator) / F.greatest(F.col(denominator), F.lit(1))
        for name, (numerator, denominator) in RATIOS.items()
    }
    return with_struct_fields(docs, counts_udf(text_or_empty())).withColumns(ratios)


def count_texts(texts: TextBuffer) -> pa.StructArray:
    """Compute the `COUNTS` statistics for each text."""
    words = texts.words()
    lines = texts.words(_NOT_NEWLINE)
    has_word = lines.vocabulary.count(text.NOT_SPACE) > 0
    line_rows, line_codes = lines.distinct()
    n_lines = lines.total(has_word)
    return make_struct_array(
        n_words=words.counts,
        word_chars=words.total(words.vocabulary.count(text.CHARACTER_START)),
        n_symbols=texts.count(_SYMBOL),
        n_dup_lines=n_lines
        - np.bincount(line_rows[has_word[line_codes]], minlength=len(texts)),
        n_repeat_words=_count_repeated_words(words),
        n_lines=n_lines,
        n_distinct_words=np.bincount(words.distinct()[0], minlength=len(texts)),
        n_letterless_words=words.total(words.vocabulary.count(text.LETTER) == 0),
        n_capitals=texts.count(text.CAPITAL),
        n_digits=texts.count(text.DIGIT),
        n_punctuation=texts.count(text.PUNCTUATION),
    )


def _count_repeated_words(words: TokenizedWords) -> np.ndarray:
    trigram_starts = np.flatnonzero(words.rows[2:] == words.rows[:-2])
    # Start with one group per text and refine it one word at a time, pruning trigrams whose prefix is already unique.
    group_ids = words.rows[trigram_starts]
    for position in range(3):
        group_ids = factorize(
            group_ids * len(words.vocabulary) + words.codes[trigram_starts + position]
        )
        is_duplicate = np.bincount(group_ids)[group_ids] > 1
        trigram_starts = trigram_starts[is_duplicate]
        group_ids = group_ids[is_duplicate]
    is_repeated = np.zeros(len(words), bool)
    is_repeated[trigram_starts[:, None] + np.arange(3)] = True
    return sum_segments(is_repeated, words.offsets)
