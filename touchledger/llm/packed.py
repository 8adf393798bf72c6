"""Utilities for shuffling integer records as compressed packets instead of one row per record.

One row per n-gram would make the shuffle several times larger than the text. A packet holds all the records from one
input slice for one `target`.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.llm.arrays import find_run_offsets
from touchledger.llm.tables import shuffle_partitions

PACKET_SCHEMA = "target long, packet binary"

_SHAPE_HEADER_BYTES = 16
_MERGE_THRESHOLD_RECORDS = 2_000_000


def pack(columns: Sequence[np.ndarray]) -> bytes:
    """Compress equal-length integer columns. The first is delta-encoded, so it compresses best when sorted."""
    matrix = np.array(columns, "<i8", order="C")
    matrix[0] = np.diff(matrix[0], prepend=0)
    # Group bytes of equal significance into planes, so the high-order bytes compress to almost nothing.
    planes = (
        matrix.view(np.uint8)
        .reshape(*matrix.shape, 8)
        .transpose(0, 2, 1)
        .copy()
        .ravel()
    )
    return np.array(matrix.shape, "<i8").tobytes() + pa.compress(
        planes, "zstd", asbytes=True
    )


def unpack(packet: bytes) -> np.ndarray:
    num_columns, num_records = np.frombuffer(packet, "<i8", 2)
    planes = np.frombuffer(
        pa.decompress(
            packet[_SHAPE_HEADER_BYTES:], 8 * num_columns * num_records, "zstd"
        ),
        np.uint8,
    )
    matrix = np.empty((num_columns, num_records), "<i8")
    # Copying one byte plane at a time is several times faster than transposing them all at once.
    for byte in range(8):
        matrix.view(np.uint8)[:, byte::8] = planes.reshape(num_columns, 8, num_records)[
            :, byte
        ]
    matrix[0] = np.cumsum(matrix[0])
    return matrix


def pack_by_target(targets: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """Pack the records into one packet per target, preserving their order."""
    order = np.argsort(targets, kind="stable")
    run_offsets = find_run_offsets(targets[order])
    packets = [
        pack([column.take(order[start:end]) for column in columns])
        for start, end in pairwise(run_offsets)
    ]
    return pa.record_batch(
        {
            "target": targets[order[run_offsets[:-1]]],
            "packet": pa.array(packets, pa.binary()),
        }
    )


def iter_unpacked(
    batches: Iterable[pa.RecordBatch], *col_names: str
) -> Iterator[tuple]:
    """Yield one tuple per packet: the values of `col_names`, followed by the unpacked records."""
    for batch in batches:
        for *values, packet in zip(
            *(batch[name].to_pylist() for name in col_names),
            batch["packet"],
            strict=True,
        ):
            yield *values, unpack(packet.as_py())


def repartition_by_target(packets: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Distribute targets evenly across partitions and sort each partition by `target`, then `sort_cols`."""
    num_partitions = shuffle_partitions(packets)
    repartitioned = packets.repartitionById(
        num_partitions, F.pmod("target", F.lit(num_partitions)).cast("int")
    )
    return repartitioned.sortWithinPartitions("target", *sort_cols)


def sum_by_key(chunks: Iterable[np.ndarray], keys: int = 1) -> np.ndarray:
    """Group records by the first `keys` columns and sum the other columns, returning them in ascending key order."""
    buffer, num_unmerged = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        num_unmerged += chunk.shape[1]
        if num_unmerged > _MERGE_THRESHOLD_RECORDS:
            buffer = [_sum_by_key(buffer, keys)]
            num_unmerged = 0
    return _sum_by_key(buffer, keys)


def sum_by_target(
    batches: Iterable[pa.RecordBatch], keys: int = 1
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each target with the `sum_by_key` of its records. Expects the output of `repartition_by_target`."""
    for target, packets in groupby(iter_unpacked(batches, "target"), itemgetter(0)):
        yield target, sum_by_key((records for _, records in packets), keys)


def _sum_by_key(chunks: Sequence[np.ndarray], keys: int) -> np.ndarray:
    records = np.concatenate(chunks, axis=1)
    records = records.take(
        np.argsort(records[0]) if keys == 1 else np.lexsort(records[:keys][::-1]),
        axis=1,
    )
    run_starts = find_run_offsets(*records[:keys])[:-1]
    return np.vstack(
        [
            records[:keys].take(run_starts, axis=1),
            np.add.reduceat(records[keys:], run_starts, axis=1),
        ]
    )
