"""Small synthetic corpora covering the edge cases that the text operators must handle."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from hypothesis import settings
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.llm.text import TextBuffer

property_test_settings = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)

_SYLLABLES = "ba ke di lo mu na pé ri so tü va we".split()
VOCABULARY = [first + second for first in _SYLLABLES for second in ["", *_SYLLABLES]]


def prose(seed: int, words: int = 80) -> str:
    """Generate random sentences with a Zipf-like word frequency distribution."""
    rng = random.Random(seed)
    sampled_words = rng.choices(
        VOCABULARY, [1 / (5 + rank) for rank in range(len(VOCABULARY))], k=words
    )
    return " ".join(
        word + rng.choices(["", ",", ".\n"], [30, 1, 2])[0] for word in sampled_words
    )


def mutate_text(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One",
    "a b c d",
    "a b c d e",
    "a a a a a a a a",
    "x" * 300,
    "same line\nsame line\n\n \n \nsame line\r\n",
    "É é İ ß Σς no break   \x1c \x85 \0 😀😀 梦 é",
    "# * $ % & | < > <|endoftext|> <s> it's",
]

# Long enough to span more than one text slice.
LONG_TEXT = prose(-1, 220_000)


def documents(
    spark: SparkSession, rows: Mapping[int, str | None] | Iterable[tuple]
) -> DataFrame:
    return table(
        spark,
        rows.items() if isinstance(rows, Mapping) else rows,
        doc_id=pa.int64(),
        text=pa.string(),
    )


def table(
    spark: SparkSession, rows: Iterable[Sequence], **column_types: pa.DataType
) -> DataFrame:
    records = [dict(zip(column_types, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(column_types))
    ).coalesce(2)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns and the given output columns."""
    return df.withColumns(
        {
            name: F.lit("mine")
            for name in ("row", "count", "label", "features", "a.b", *names)
        }
    )


def with_duplicate_and_null_ids(texts: Mapping[int, str | None]) -> list[tuple]:
    """Append rows that corpus operators must ignore: an exact duplicate, a duplicate id with null text, and a null id."""
    max_id = max(texts)
    return [
        *texts.items(),
        (max_id, texts[max_id]),
        (max_id, None),
        (None, texts[max_id]),
    ]


def to_texts(strings: Iterable[str | bytes | None]) -> TextBuffer:
    return TextBuffer.of(pa.array(strings, pa.large_binary()))
