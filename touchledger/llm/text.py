"""Flat UTF-8 buffers for batches of texts, with vectorized tokenization that avoids a Python object per word."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from touchledger.llm.arrays import (
    iter_bounded_slices,
    lengths_to_offsets,
    offsets_to_segment_ids,
    sum_segments,
)

# Intermediate arrays use tens of bytes per byte of text, so Arrow batches are processed in slices of this size.
SLICE_BYTES = 1 << 20


def byte_class(pattern: bytes) -> bytes:
    """Compile a single-byte regex into a lookup table with 1 for matching bytes and 0 for all others."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")
LETTER = byte_class(rb"[A-Za-z\xC0-\xFF]")
CAPITAL = byte_class(rb"[A-Z]")
DIGIT = byte_class(rb"[0-9]")
PUNCTUATION = byte_class(rb"[!-/:-@\[-`{-~]")
CHARACTER_START = byte_class(rb"[^\x80-\xBF]")


@dataclass(frozen=True)
class TextBuffer:
    """Strings stored in one contiguous buffer: string `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> TextBuffer:
        """Create a buffer from an Arrow string or binary array. Nulls become empty strings."""
        strings = strings.cast(pa.large_binary()).fill_null(b"")
        if not len(strings):
            return cls(b"", np.zeros(1, np.int64))
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        return cls(
            data[offsets[0] : offsets[-1]].to_pybytes() if data else b"",
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> bytes:
        return self.data[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[bytes]:
        return iter(self.to_arrow().to_numpy(zero_copy_only=False))

    @property
    def bytes(self) -> np.ndarray:
        return np.frombuffer(self.data, np.uint8)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.LargeBinaryArray:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def lower(self) -> TextBuffer:
        """Lowercase ASCII letters only, so byte offsets are preserved."""
        return TextBuffer(self.data.lower(), self.offsets)

    def flags(self, char_class: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that match `char_class`, a `byte_class` lookup table."""
        return np.frombuffer(self.data.translate(char_class), bool)

    def count(self, char_class: bytes) -> np.ndarray:
        """Count the bytes in each string that match `char_class`, a `byte_class` lookup table."""
        return sum_segments(self.flags(char_class), self.offsets)

    def hashes(self) -> np.ndarray:
        return np.fromiter(map(xxhash.xxh3_64_intdigest, self), np.uint64, len(self))

    def words(self, char_class: bytes = NOT_SPACE) -> TokenizedWords:
        """Tokenize each string into maximal runs of bytes that match `char_class`, a `byte_class` lookup table."""
        in_word = self.flags(char_class)
        return self.split(in_word, in_word[1:] & in_word[:-1])

    def split(self, in_word: np.ndarray, joins_next: np.ndarray) -> TokenizedWords:
        """Tokenize the bytes selected by `in_word`, where `joins_next[i]` keeps bytes `i` and `i + 1` in one word."""
        is_boundary = np.ones(len(self.data) + 1, bool)
        is_boundary[1:-1] = ~joins_next
        is_boundary[self.offsets] = True
        starts = np.flatnonzero(in_word & is_boundary[:-1])
        ends = np.flatnonzero(in_word & is_boundary[1:]) + 1
        dict_encoded = pc.dictionary_encode(
            TextBuffer(
                self.bytes[in_word].tobytes(), lengths_to_offsets(ends - starts)
            ).to_arrow()
        )
        offsets = np.searchsorted(starts, self.offsets)
        vocabulary = TextBuffer.of(dict_encoded.dictionary)
        return TokenizedWords(
            self,
            starts,
            ends,
            offsets,
            offsets_to_segment_ids(offsets),
            dict_encoded.indices.to_numpy(),
            vocabulary,
        )


@dataclass(frozen=True)
class TokenizedWords:
    """The dictionary-encoded words of `texts`, in order.

    Word `w` spans bytes `starts[w]` to `ends[w]`, belongs to text `rows[w]` and has the value `vocabulary[codes[w]]`.
    Text `i` contains words `offsets[i]` to `offsets[i + 1]`.
    """

    texts: TextBuffer
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    rows: np.ndarray
    codes: np.ndarray
    vocabulary: TextBuffer

    def __len__(self) -> int:
        return len(self.codes)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def total(self, vocab_values: np.ndarray) -> np.ndarray:
        """Sum `vocab_values`, which holds one integer or boolean per vocabulary entry, over each text's words."""
        return sum_segments(vocab_values[self.codes], self.offsets)

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and code of each text's distinct words."""
        vocab_size = max(1, len(self.vocabulary))
        return np.divmod(
            pc.unique(pa.array(self.rows * vocab_size + self.codes)).to_numpy(),
            vocab_size,
        )


def byte_lengths(strings: pa.Array) -> np.ndarray:
    return pc.binary_length(strings).fill_null(0).to_numpy().astype(np.int64)


def iter_text_slices(
    strings: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, TextBuffer]]:
    """Yield (row slice, buffer) for consecutive chunks of about `slice_bytes` bytes, without splitting any string."""
    for row_slice in iter_bounded_slices(byte_lengths(strings), slice_bytes):
        yield row_slice, TextBuffer.of(strings[row_slice])
