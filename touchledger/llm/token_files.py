"""Store token IDs as Parquet list columns, laid out so a trainer can read selected documents or just their lengths.

Files contain `doc_id`, `n_tokens` and `ids`, sorted by `doc_id` within each file and across files in name order. Row
groups and pages are small and indexed, so a `doc_id` filter reads few pages and column pruning skips `ids` entirely.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path
from string import ascii_letters
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from touchledger.llm.arrays import make_list_array, lengths_to_offsets
from touchledger.llm.tables import (
    WorkerSingleton,
    make_batch_udf,
    shuffle_partitions,
    stage,
    make_text_udf,
    deduplicate_documents,
    valid_utf8_text,
)
from touchledger.llm.text import NOT_SPACE, TextBuffer, byte_class
from touchledger.llm.tokenizing import WordCache
from touchledger.operators.ordered import EARLIER, OrderedGroups

SCHEMA = "doc_id long, n_tokens long, ids array<int>"

_ASCII_LETTER = byte_class(rb"[A-Za-z]")
_TRAILING_PUNCTUATION = byte_class(rb'[!"#$%&()*,./:;?]')
_PROBE_TEXT = " It's  twice,as far...\r\n\n12 345\tÉcoles?! é ́x a.'s "


@dataclass(frozen=True)
class StorageLayout:
    """Parquet settings for token IDs. Dictionary encoding uses only as many bits as a row group's distinct IDs need.
    Delta encoding avoids reading a dictionary page first, which suits single-document lookups.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 16 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256
    compression: str = "zstd"

    def writer_options(self) -> dict[str, str | int | bool]:
        return {
            "compression": self.compression,
            # Parquet v2 pages use bit-packed delta encoding for integer columns that are not dictionary-encoded.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": {
                "dictionary": True,
                "delta": False,
            }[self.encoding],
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 8,
        }


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str | Path,
    end_id: int,
    layout: StorageLayout = StorageLayout(),
    word_by_word: bool = False,
) -> None:
    """Tokenize each text with a `tokenizers` JSON file, append `end_id`, and write the result to a new directory.

    This is a corpus-level operator. No other special tokens are added, so null or empty text yields only `end_id`.
    `word_by_word` is many times faster, and produces the same IDs for tokenizers that ignore whitespace and split
    letters from punctuation.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    if word_by_word:
        _Encoder(tokenizer_json).require_separate_words()
    encoder = WorkerSingleton(docs.sparkSession, partial(_Encoder, tokenizer_json))

    def encode(texts: TextBuffer) -> pa.ListArray:
        ids = (
            encoder.get().by_words(texts)
            if word_by_word
            else encoder.get().whole(texts)
        )
        offsets = ids.offsets.to_numpy()
        return make_list_array(
            offsets + np.arange(len(offsets)),
            np.insert(ids.values.to_numpy(), offsets[1:], end_id),
        )

    # Sort before tokenizing so the range partitioner's sampling pass does not also run the tokenizer.
    texts_df = deduplicate_documents(docs).select(F.col("doc_id").cast("long"), "text")
    sorted_df = texts_df.repartitionByRange(
        shuffle_partitions(docs), "doc_id"
    ).sortWithinPartitions("doc_id")
    encoded_df = sorted_df.select(
        "doc_id", make_text_udf(encode, "array<int>")(valid_utf8_text()).alias("ids")
    )
    output_df = encoded_df.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids"
    )
    output_df.write.options(**layout.writer_options()).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCHEMA).parquet(path)


def with_start_offsets(tokens: DataFrame) -> DataFrame:
    """Add `start`, each document's offset in the concatenated token stream. Requires only `doc_id` and `n_tokens`."""
    return (
        OrderedGroups.of(tokens, [], ["doc_id"])
        .annotate(start=EARLIER.sum("n_tokens"))
        .rows
    )


def build_token_manifest(tokens: DataFrame) -> DataFrame:
    """Return `doc_id`, `start`, `n_tokens` and `ids_crc32`, the CRC-32 of the IDs as little-endian 32-bit integers."""
    checksums_df = stage(
        tokens.select("doc_id", "n_tokens", _crc32(F.col("ids")).alias("ids_crc32"))
    )
    return with_start_offsets(checksums_df).select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )


def _crc32(ids: Column) -> Column:
    def compute_checksums(id_lists: pa.ListArray) -> Iterator[pa.Array]:
        values = np.asarray(id_lists.flatten(), "<i4")
        offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy())
        yield pa.array(
            [zlib.crc32(values[start:end]) for start, end in pairwise(offsets)],
            pa.int64(),
        )

    return make_batch_udf(compute_checksums, "long")(ids)


class _Encoder:
    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = WordCache()
        self._model = self._tokenizer.model

        # Fast path: if preprocessing only lowercases ASCII letters, words made of them can go straight to the model.
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = (
            normalizer.normalize_str(ascii_letters) if normalizer else ascii_letters
        )
        parts = (
            [part for part, _ in pre_tokenizer.pre_tokenize_str(normalized)]
            if pre_tokenizer
            else [normalized]
        )
        has_added_words = any(
            token.content.isalpha()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self._only_folds_case = parts == [ascii_letters.lower()] and not has_added_words

    def _ids(self, text: bytes) -> list[int]:
        # Encode one string at a time to stay on the task's core. The batch API would start one thread per core.
        return self._tokenizer.encode(text.decode(), add_special_tokens=False).ids

    def _word_ids(self, word: bytes) -> list[int]:
        if self._only_folds_case and word.isalpha():
            return [token.id for token in self._model.tokenize(word.lower().decode())]
        return self._ids(word)

    def whole(self, texts: TextBuffer) -> pa.ListArray:
        return pa.array(map(self._ids, texts), pa.list_(pa.int32()))

    def by_words(self, texts: TextBuffer) -> pa.ListArray:
        in_word = texts.flags(NOT_SPACE)
        is_word_end = (
            texts.flags(_ASCII_LETTER)[:-1] & texts.flags(_TRAILING_PUNCTUATION)[1:]
        )
        words = texts.split(in_word, in_word[:-1] & in_word[1:] & ~is_word_end)
        return self._cache.encode(words, partial(map, self._word_ids))

    def require_separate_words(self) -> None:
        probe = TextBuffer.of(pa.array([_PROBE_TEXT]))
        if self.by_words(probe) != self.whole(probe):
            raise ValueError(
                "This tokenizer's ids depend on what surrounds a word, so it cannot encode word by word."
            )
