"""NumPy helpers for the flat value arrays and offsets that back Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum integer or boolean values per segment. Segments must cover all of `values`; empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, np.int64)
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.int64)
    return sums


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def ranges_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length `size` that is true inside any of the half-open ranges."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, 1)
    np.add.at(deltas, ends, -1)
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def iter_bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most `limit`. An oversized element gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def find(sorted_keys: np.ndarray, query_keys: np.ndarray) -> np.ndarray:
    """Return the index of each query key in `sorted_keys`, or -1 if it is missing."""
    if not len(sorted_keys):
        return np.full(len(query_keys), -1)
    indices = np.minimum(np.searchsorted(sorted_keys, query_keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == query_keys, indices, -1)


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of non-negative integers. For speed, it radix sorts digits packed with their indices."""
    order = indices = np.arange(len(keys))
    index_bits = len(keys).bit_length()
    digit_bits = 63 - index_bits
    for shift in range(0, int(keys.max(initial=0)).bit_length(), digit_bits):
        digits = keys[order] >> shift & 2**digit_bits - 1
        order = order[np.sort(digits << index_bits | indices) & 2**index_bits - 1]
    return order


def factorize(values: np.ndarray) -> np.ndarray:
    """Encode values as zero-based integer codes, in order of first appearance."""
    return pc.dictionary_encode(pa.array(values)).indices.to_numpy().astype(np.int64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the SplitMix64 finalizer, a bijection with evenly distributed output."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def make_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `key` into batches of about `batch_size` rows, never splitting a key across batches."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        group_offsets = find_run_offsets(buffer[key].to_numpy())
        *complete_slices, last_slice = list(
            iter_bounded_slices(np.diff(group_offsets), batch_size)
        ) or [slice(0, 0)]
        yield from (
            buffer[group_offsets[group_slice.start] : group_offsets[group_slice.stop]]
            for group_slice in complete_slices
        )
        buffer = buffer[group_offsets[last_slice.start] :]
    if buffer:
        yield buffer
