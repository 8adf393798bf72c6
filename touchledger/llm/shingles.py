"""Word shingle sets, MinHash signatures and Jaccard similarity."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from touchledger.llm.arrays import (
    iter_bounded_slices,
    factorize,
    lengths_to_offsets,
    offsets_to_segment_ids,
    sum_segments,
    concat_ranges,
    find_run_offsets,
    splitmix64,
    make_struct_array,
)
from touchledger.llm.text import SLICE_BYTES, TextBuffer, byte_lengths

MINHASH_TYPE = np.dtype("<u2")
SKETCH_SCHEMA = "n_shingles long, digest binary, signature binary"


def compute_shingle_sets(texts: TextBuffer, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's lowercased `size`-word shingles, and per-text offsets.

    A text with fewer than `size` words yields a single shingle of all its words. A text with no words yields none.
    """
    words = texts.lower().words()
    padded_word_hashes = np.zeros(len(words) + size * (len(texts) + 1), np.uint64)
    padded_word_hashes[np.arange(len(words)) + size * words.rows] = (
        words.vocabulary.hashes()[words.codes]
    )
    hashes = np.zeros(len(padded_word_hashes) - size, np.uint64)
    for position in range(size):
        hashes = (
            hashes * np.uint64(0x9E3779B97F4A7C15)
            + padded_word_hashes[position : position - size]
        )

    counts = np.maximum(words.counts - size + 1, np.minimum(words.counts, 1))
    shingles = splitmix64(
        hashes[concat_ranges(words.offsets[:-1] + size * np.arange(len(texts)), counts)]
    )
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets):
        shingles[start:end].sort()
    distinct_indices = find_run_offsets(offsets_to_segment_ids(offsets), shingles)[:-1]
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def sketch(size: int, minhashes: int, texts: TextBuffer) -> pa.StructArray:
    """Return each text's shingle count, 128-bit shingle set digest and signature of `minhashes` 16-bit values."""
    shingles, offsets = compute_shingle_sets(texts, size)
    counts = np.diff(offsets)
    nonempty_rows = np.flatnonzero(counts)
    hashes32 = shingles.astype(np.uint32)
    min_values = np.zeros((len(texts), minhashes), np.uint32)
    permuted = np.empty_like(hashes32)
    for column, multiplier in enumerate(
        splitmix64(np.arange(1, minhashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
    ):
        min_values[nonempty_rows, column] = np.minimum.reduceat(
            np.multiply(hashes32, multiplier, out=permuted), offsets[nonempty_rows]
        )
    signatures = (min_values ^ (min_values >> 16)).astype(MINHASH_TYPE)
    return make_struct_array(
        n_shingles=counts,
        digest=pa.array(
            [
                xxhash.xxh3_128_digest(shingles[start:end])
                for start, end in pairwise(offsets)
            ],
            pa.binary(),
        ),
        signature=pa.array(
            [signature.tobytes() for signature in signatures], pa.binary()
        ),
    )


def similar_enough(
    size: int, percent: int, pairs: pa.StructArray
) -> Iterator[pa.BooleanArray]:
    """Yield, in batches, whether the Jaccard similarity of each text pair's shingle sets is at least `percent`."""
    text_columns = pairs.flatten()
    for row_slice in iter_bounded_slices(
        sum(map(byte_lengths, text_columns)), SLICE_BYTES
    ):
        dict_encoded = pa.concat_arrays(
            [column[row_slice] for column in text_columns]
        ).dictionary_encode()
        shingles, offsets = compute_shingle_sets(
            TextBuffer.of(dict_encoded.dictionary), size
        )
        shingle_sets, counts = np.split(shingles, offsets[1:-1]), np.diff(offsets)
        left, right = dict_encoded.indices.to_numpy().reshape(2, -1)
        overlaps = np.array(
            [
                len(np.intersect1d(shingle_sets[a], shingle_sets[b], True))
                for a, b in zip(left, right, strict=True)
            ]
        )
        yield pa.array(
            100 * overlaps >= percent * (counts[left] + counts[right] - overlaps)
        )


def find_component_edges(
    size: int, percent: int, tile: pa.RecordBatch
) -> Iterator[tuple[int, int]]:
    """Yield an edge between two `component` values when an `is_probe` row is similar to an `is_target` row.

    Components that are already connected are not compared again, so there are fewer edges than components.
    """
    shingles, offsets = compute_shingle_sets(TextBuffer.of(tile["text"]), size)
    codes = factorize(shingles)
    counts = np.diff(offsets)
    # A text's overlap is bounded by how many of its shingles occur elsewhere in the tile, which prunes most pairs.
    max_overlap = sum_segments(np.bincount(codes)[codes] > 1, offsets)
    is_probe, is_target = (
        tile[column].to_numpy(zero_copy_only=False)
        for column in ("is_probe", "is_target")
    )
    component = tile["component"].to_numpy().copy()
    for probe in np.flatnonzero(is_probe & (100 * max_overlap >= percent * counts)):
        min_overlap = -(-percent * (counts + counts[probe]) // (100 + percent))
        is_candidate = (
            is_target
            & (component != component[probe])
            & (np.minimum(max_overlap, max_overlap[probe]) >= min_overlap)
        )
        if is_candidate.any():
            in_probe = np.zeros(len(codes), bool)
            in_probe[codes[offsets[probe] : offsets[probe + 1]]] = True
            is_shared = in_probe[
                codes[concat_ranges(offsets[:-1][is_candidate], counts[is_candidate])]
            ]
            matched_components = np.unique(
                component[is_candidate][
                    sum_segments(is_shared, lengths_to_offsets(counts[is_candidate]))
                    >= min_overlap[is_candidate]
                ]
            )
            yield from (
                (int(component[probe]), other) for other in matched_components.tolist()
            )
            component[np.isin(component, matched_components)] = component[probe]
