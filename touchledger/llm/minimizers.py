"""Minimizer-based text segmentation: identical windows always fall in segments with the same anchor.

See Roberts et al., "Reducing Storage Requirements for Biological Sequence Comparison" (2004). A window's anchor
(minimizer) is its fixed-length substring with the smallest hash, taking the leftmost on ties, so it depends only on
the window's bytes. A segment is a run of consecutive windows that share the same minimizer.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from touchledger.llm.arrays import splitmix64
from touchledger.llm.text import TextBuffer

_POSITION_MASK = np.uint64(0xFFFFFFFF)


class Segments(NamedTuple):
    """Per-segment arrays: text row index, buffer offset of the first window, window count and anchor hash."""

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray

    def where(self, mask: np.ndarray) -> Segments:
        return Segments(*(column[mask] for column in self))


def split_into_segments(
    texts: TextBuffer, window_bytes: int, anchor_bytes: int
) -> Segments:
    """Group all windows of `window_bytes` bytes into segments, skipping windows that cross a text boundary."""
    if len(texts.data) < window_bytes:
        return Segments(*np.zeros((4, 0), np.int64))
    uint64_view = np.ndarray(
        len(texts.data), np.dtype("<u8"), texts.data + bytes(8), strides=1
    )
    minimizers = _find_window_minimizers(uint64_view, window_bytes, anchor_bytes)

    ends = np.maximum(texts.offsets[1:] - window_bytes + 1, texts.offsets[:-1])
    boundaries = np.zeros(len(texts.data) + 1, bool)
    boundaries[1 : len(minimizers)] = minimizers[1:] != minimizers[:-1]
    boundaries[texts.offsets] = boundaries[ends] = True
    boundaries = np.flatnonzero(boundaries)
    rows = np.searchsorted(texts.offsets, boundaries[:-1], "right") - 1
    within_text = boundaries[:-1] < ends[rows]
    starts = boundaries[:-1][within_text]

    positions = (minimizers[starts] & _POSITION_MASK).astype(np.int64)
    anchors = np.full(len(starts), anchor_bytes, np.uint64)
    for offset in range(0, anchor_bytes, 8):
        anchors = splitmix64(
            anchors
            + (
                uint64_view[positions + offset]
                & _prefix_byte_mask(anchor_bytes - offset)
            )
        )
    return Segments(
        rows[within_text],
        starts,
        np.diff(boundaries)[within_text],
        anchors.view(np.int64),
    )


def _prefix_byte_mask(num_bytes: int) -> np.uint64:
    return np.uint64(2 ** (8 * min(num_bytes, 8)) - 1)


def _find_window_minimizers(
    uint64_view: np.ndarray, window_bytes: int, anchor_bytes: int
) -> np.ndarray:
    """Return each window's minimizer, with its ordering hash in the high 32 bits and its position in the low 32."""
    keys = uint64_view[: len(uint64_view) - anchor_bytes + 1] & _prefix_byte_mask(
        anchor_bytes
    )
    keys *= np.uint64(0x9E3779B97F4A7C15)
    keys &= ~_POSITION_MASK
    keys |= np.arange(len(keys), dtype=np.uint64)
    span = 1
    num_candidates = window_bytes - anchor_bytes + 1
    while span < num_candidates:
        step = min(span, num_candidates - span)
        keys = np.minimum(keys[:-step], keys[step:])
        span = span + step
    return keys
