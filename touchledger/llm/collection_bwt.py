"""Build the suffix array and LCP array of a collection of short strings, column by column in external memory.

See Bauer, Cox, Rosone and Sciortino, "Lightweight LCP Construction for Next-Generation Sequencing Datasets" (2012).
The strings are read from their last column to their first. Each step inserts one symbol per string into the
collection's Burrows-Wheeler transform (BWT), at the position given by last-to-first (LF) mapping, and updates the
longest common prefix (LCP) values on both sides. Suffixes are never compared directly. A step reads the previous
step's files and writes new ones in one sequential pass, holding only one chunk and a few integers per string in
memory. Finally, the suffix array is recovered from the completed BWT.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from typing import NamedTuple

import numpy as np
from pyarrow.fs import FileSystem

from touchledger.llm.text import TextBuffer

CHUNK_ROWS = 1 << 19
MAX_LCP = 255
_SYMBOLS = np.arange(256, dtype=np.uint8)


class Rows(NamedTuple):
    """A chunk of sorted suffixes: the symbol preceding each suffix and its LCP with the previous row."""

    bwt: np.ndarray
    lcp: np.ndarray


class _Insertions(NamedTuple):
    """The suffixes inserted in one step, sorted by row index `place`, with their LCPs to the rows `above`/`below`."""

    place: np.ndarray
    suffix: np.ndarray
    above: np.ndarray
    below: np.ndarray


def build_suffix_array(
    strings: TextBuffer, folder: str, chunk_rows: int = CHUNK_ROWS
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets in `strings.data` of the sorted non-empty suffixes, and their LCPs capped at `MAX_LCP`.

    Temporary files are written to a new subfolder of `folder`, a path or URI that PyArrow can write to, and are
    deleted afterwards.
    """
    lengths = strings.lengths
    if not strings.data:
        return np.zeros(0, np.int64), np.zeros(0, np.uint8)
    pending = _Insertions(*np.zeros((4, 0), np.int64))
    with _temp_column_files(folder) as files:
        for column in range(lengths.max(), 0, -1):
            pending = _with_empty_suffixes(
                pending, strings.offsets[1:][lengths == column]
            )
            extension = _BackwardExtension(pending, strings.bytes)
            for chunk_start, rows, is_inserted in files.insert(
                pending, extension.symbols, chunk_rows
            ):
                extension.observe(chunk_start, rows, is_inserted)
            pending = extension.longer_suffixes()
        full_strings = _with_empty_suffixes(pending, strings.offsets[1:][lengths == 0])
        chunks = [
            rows
            for _, rows, _ in files.insert(
                full_strings, np.zeros(len(strings), np.uint8), chunk_rows
            )
        ]
    bwt, lcp = np.concatenate(chunks, axis=1)
    return _recover_suffix_positions(bwt, full_strings), lcp[len(strings) :]


def _recover_suffix_positions(bwt: np.ndarray, strings: _Insertions) -> np.ndarray:
    """Recover suffix offsets by inverse LF mapping from the full strings' rows, which have no preceding symbol."""
    symbol_rows = np.delete(np.arange(len(bwt), dtype=np.int32), strings.place)
    # Empty suffixes sort first. Row indices are shifted to exclude them, so each traversal ends at a negative index.
    inverse_lf = symbol_rows[np.argsort(bwt[symbol_rows], kind="stable")] - len(
        strings.place
    )
    starts = np.empty(len(symbol_rows), np.int64)
    rows = strings.place - len(strings.place)
    suffixes = strings.suffix
    while (active := rows >= 0).any():
        rows, suffixes = rows[active], suffixes[active]
        starts[rows] = suffixes
        rows, suffixes = inverse_lf[rows], suffixes + 1
    return starts


def _with_empty_suffixes(pending: _Insertions, ends: np.ndarray) -> _Insertions:
    """Add the empty suffixes of the strings that end at this column. They sort after the existing empty suffixes."""
    n_existing = len(pending.place)
    zero_lcp = np.zeros_like(ends)
    empty_suffixes = _Insertions(
        n_existing + np.arange(len(ends)), ends, zero_lcp, zero_lcp
    )
    shifted = pending._replace(place=pending.place + n_existing + len(ends))
    return _Insertions(*map(np.concatenate, zip(empty_suffixes, shifted, strict=True)))


class _BackwardExtension:
    """Streams over one step's rows to compute each new suffix's position after its `bwt` symbol is prepended.

    Consecutive occurrences of a symbol become adjacent rows after the extension. Their LCP is one, for that symbol,
    plus the minimum `lcp` between them.
    """

    def __init__(self, pending: _Insertions, data: np.ndarray):
        self._pending = pending
        self.symbols = data[pending.suffix - 1]
        self._rank, self._above, self._below = np.zeros(
            (3, len(self.symbols)), np.int64
        )
        # Per symbol: occurrence count, minimum LCP since the last occurrence, and its `pending` index if it is new.
        self._seen = np.zeros(256, np.int64)
        self._since = np.full(256, -1)
        self._waiting = np.full(256, -1)

    def observe(self, chunk_start: int, rows: Rows, is_inserted: np.ndarray) -> None:
        order = np.argsort(rows.bwt, kind="stable")
        ends = np.searchsorted(rows.bwt, _SYMBOLS, "right", sorter=order)
        starts = np.append(0, ends[:-1])
        present = np.flatnonzero(ends > starts)
        first_lcp = np.zeros(256, np.int64)
        prefix_min = _range_min(
            rows.lcp, np.zeros_like(present), order[starts[present]] + 1
        )
        first_lcp[present] = np.minimum(prefix_min, self._since[present]) + 1
        resolved = present[self._waiting[present] >= 0]
        self._below[self._waiting[resolved]] = first_lcp[resolved]
        self._waiting[present] = -1

        slots = np.flatnonzero(is_inserted.take(order))
        offset = np.searchsorted(self._pending.place, chunk_start)
        indices = offset + np.argsort(
            self.symbols[offset : offset + len(slots)], kind="stable"
        )
        symbols = self.symbols[indices]
        row_ends = order[slots] + 1
        ranks = slots - starts[symbols]
        is_last = slots + 1 == ends[symbols]
        prev_ends = np.where(ranks > 0, order[slots - 1] + 1, row_ends)
        next_ends = np.where(is_last, row_ends, order.take(slots + 1, mode="clip") + 1)
        self._rank[indices] = self._seen[symbols] + ranks
        self._above[indices] = np.where(
            ranks > 0, _range_min(rows.lcp, prev_ends, row_ends) + 1, first_lcp[symbols]
        )
        self._below[indices] = np.where(
            is_last, 0, _range_min(rows.lcp, row_ends, next_ends) + 1
        )
        self._waiting[symbols[is_last]] = indices[is_last]

        self._seen += ends - starts
        self._since = np.minimum(self._since, rows.lcp.min())
        self._since[present] = _range_min(
            rows.lcp, order[ends[present] - 1] + 1, np.full_like(present, len(order))
        )

    def longer_suffixes(self) -> _Insertions:
        """Return the next step's insertions. Their positions are not yet offset by the empty suffixes."""
        positions = (np.cumsum(self._seen) - self._seen)[self.symbols] + self._rank
        fields = (
            positions,
            self._pending.suffix - 1,
            np.minimum(self._above, MAX_LCP),
            np.minimum(self._below, MAX_LCP),
        )
        order = np.argsort(self.symbols, kind="stable")
        return _Insertions(*(field[order] for field in fields))


def _range_min(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the minimum of each half-open range.

    An empty range gives `MAX_LCP` at the end of `values` and an unspecified value elsewhere.
    """
    # `reduceat` also reduces from each end to the next start. Reversing the range order avoids that extra work.
    bounds = np.stack([starts[::-1], ends[::-1]], axis=1).ravel()
    return np.minimum.reduceat(np.append(values, values.dtype.type(MAX_LCP)), bounds)[
        -2::-2
    ].astype(np.int64)


class _ColumnFiles:
    """Stores the rows inserted so far, in one sequential file per column."""

    def __init__(self, filesystem: FileSystem, folder: str):
        self._system = filesystem
        self._folder = folder
        self._size = 0

    def _paths(self, size: int) -> list[str]:
        return (
            [f"{self._folder}/{name}-{size}" for name in Rows._fields] if size else []
        )

    def insert(
        self, new: _Insertions, symbols: np.ndarray, chunk_rows: int
    ) -> Iterator[tuple[int, Rows, np.ndarray]]:
        """Merge the new rows into the files, yielding each chunk's start index, rows and mask of inserted rows."""
        old_paths, self._size = self._paths(self._size), self._size + len(symbols)
        with ExitStack() as stack:
            sources = [
                stack.enter_context(self._system.open_input_stream(path, None))
                for path in old_paths
            ]
            outputs = (
                self._system.open_output_stream(path, None)
                for path in self._paths(self._size)
            )
            sinks = list(map(stack.enter_context, outputs))
            for chunk_start in range(0, self._size, chunk_rows):
                size = min(chunk_rows, self._size - chunk_start)
                in_chunk = slice(
                    *np.searchsorted(new.place, [chunk_start, chunk_start + size])
                )
                positions = new.place[in_chunk] - chunk_start
                is_inserted = np.zeros(size, bool)
                is_inserted[positions] = True
                rows, is_existing = Rows(*np.empty((2, size), np.uint8)), ~is_inserted
                for values, source in zip(rows, sources, strict=False):
                    values[is_existing] = np.frombuffer(
                        source.read(size - len(positions)), np.uint8
                    )
                preceding = slice(
                    *np.searchsorted(
                        new.place, [chunk_start - 1, chunk_start + size - 1]
                    )
                )
                rows.lcp[new.place[preceding] + 1 - chunk_start] = new.below[preceding]
                rows.bwt[positions], rows.lcp[positions] = (
                    symbols[in_chunk],
                    new.above[in_chunk],
                )
                for values, sink in zip(rows, sinks, strict=True):
                    sink.write(values)
                yield chunk_start, rows, is_inserted
        for path in old_paths:
            self._system.delete_file(path)


@contextmanager
def _temp_column_files(parent: str) -> Iterator[_ColumnFiles]:
    filesystem, path = FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", parent))
    folder = f"{path}/{uuid.uuid4().hex}"
    filesystem.create_dir(folder)
    try:
        yield _ColumnFiles(filesystem, folder)
    finally:
        filesystem.delete_dir(folder)
