"""Shared helpers for the tokenizer operators: vocabulary file lookup and a per-word token ID cache."""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa

from touchledger.llm.arrays import make_list_array
from touchledger.llm.text import TextBuffer, TokenizedWords

_MAX_CACHED_WORD_BYTES = 48


def get_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file, by default under `$TOKENIZER_DIR`. Only the driver needs the file."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


class WordCache:
    """Cache of token IDs for up to `size` short words. The cache is cleared when it fills up."""

    def __init__(self, size: int = 1_000_000):
        self._size = size
        self._known: dict[bytes, bytes] = {}

    def encode(
        self,
        words: TokenizedWords,
        encode_fn: Callable[[Sequence[bytes]], Iterable[Sequence[int]]],
    ) -> pa.ListArray:
        """Return the concatenated token IDs of each text's words, using `encode_fn` for cache misses."""
        vocabulary = list(words.vocabulary)
        encoded = list(map(self._known.get, vocabulary))
        cache_misses = [
            code for code, token_ids in enumerate(encoded) if token_ids is None
        ]
        if len(self._known) + len(cache_misses) > self._size:
            self._known.clear()
        for code, token_ids in zip(
            cache_misses,
            encode_fn([vocabulary[code] for code in cache_misses]),
            strict=True,
        ):
            encoded[code] = array("i", token_ids).tobytes()
            if len(vocabulary[code]) <= _MAX_CACHED_WORD_BYTES:
                self._known[vocabulary[code]] = encoded[code]
        token_ids = TextBuffer.of(
            pa.array(encoded, pa.large_binary()).take(words.codes)
        )
        return make_list_array(
            token_ids.offsets[words.offsets] // 4, token_ids.bytes.view(np.int32)
        )
