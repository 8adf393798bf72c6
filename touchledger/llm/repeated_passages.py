"""Corpus-wide exact substring deduplication using suffix arrays.

Building one index over whole documents would take an insertion step per byte of the longest document, each a full
pass over the index. Instead, the corpus is partitioned without losing any matches and each part is indexed separately:

1. Split texts into segments by anchor (`minimizers`). Identical windows have the same anchor, so a segment whose
   anchor is unique in the corpus contains no duplicates and does not need indexing.
2. Shuffle the remaining segments by anchor. Identical segments are deduplicated along the way, keeping the earliest
   position, so a passage is indexed once however many copies it has.
3. In each task, index the segments that share an anchor, in blocks (`collection_bwt`). Suffixes with a window-length
   common prefix are adjacent in the suffix array, and the earliest in each run is that window's first occurrence.
4. Remove from each document the indexed windows that were not reported as first occurrences.

Hashes are only used for partitioning. Windows are always compared by their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.llm.arrays import (
    factorize,
    ranges_to_mask,
    make_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    sum_segments,
    concat_ranges,
    find_run_offsets,
    make_struct_array,
    find_true_runs,
    rebatch_by_key,
)
from touchledger.llm.collection_bwt import MAX_LCP, build_suffix_array
from touchledger.llm.minimizers import Segments, split_into_segments
from touchledger.llm.tables import (
    make_batch_udf,
    select_id_and_text,
    shuffle_partitions,
    stage,
    deduplicate_documents,
)
from touchledger.llm.text import TextBuffer, byte_lengths, iter_text_slices
from touchledger.runtime.files import SharedPath
from touchledger.runtime.scratch import create_scratch_folder

Batches = Iterator[pa.RecordBatch]

_SEGMENT_SCHEMA = "anchor long, text binary, doc_id long, start long"
_SLICE_BYTES = 1 << 17


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 100,
    block_segments: int = 20_000,
    anchor_segments: int = 20_000,
) -> DataFrame:
    """Remove every substring of `window` UTF-8 bytes that also occurs at an earlier position in the corpus.

    Positions are ordered by document id, then byte offset. Occurrences may overlap but cannot span documents, and all
    are matched against the original input. This is a corpus-level operation. It returns `doc_id`, `n_bytes`,
    `n_removed`, `spans` (the maximal removed byte ranges), `kept_bytes`, and `text` (`kept_bytes` decoded, with U+FFFD
    where a removal split a character). Nothing is removed from null, empty or short texts. `block_segments` limits the
    segments per index and `anchor_segments` the segments per anchor; neither affects the result.
    """
    if not 2 <= window <= MAX_LCP:
        raise ValueError(f"The window must be 2 to {MAX_LCP} bytes long.")
    texts = select_id_and_text(deduplicate_documents(docs))
    segmenter = _Segmenter(window, anchor_bytes=max(1, window // 3))

    anchors = texts.mapInArrow(
        segmenter.anchors, "anchor long, doc_id long, occurrences int"
    )
    repeated = (
        anchors.groupBy("anchor")
        .agg(F.sum("occurrences").alias("occurrences"))
        .where("occurrences > 1")
    )
    doc_anchors = anchors.join(repeated.hint("merge"), "anchor", "semi")
    doc_anchors = stage(
        doc_anchors.groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors"))
    )

    segments = texts.join(doc_anchors, "doc_id").mapInArrow(
        segmenter.indexed_segments, _SEGMENT_SCHEMA
    )
    blocks = _deduplicate_and_split_segments(
        segments, segmenter, anchor_segments
    ).repartition(shuffle_partitions(docs), "anchor")
    folder = SharedPath(
        docs.sparkSession, create_scratch_folder(docs.sparkSession, "suffixes")
    )
    index_fn = partial(_find_first_occurrences, window, block_segments, folder.uri)
    first_seen = blocks.sortWithinPartitions("anchor").mapInArrow(
        index_fn, "doc_id long, start long, windows long"
    )
    first_seen = stage(
        first_seen.groupBy("doc_id").agg(
            F.collect_list(F.struct("start", "windows")).alias("firsts")
        )
    )

    result_schema = "n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, kept_bytes binary"
    removal_col = make_batch_udf(segmenter.remove, result_schema)(
        F.struct("text", "anchors", "firsts")
    )
    joined_df = texts.join(doc_anchors, "doc_id", "left").join(
        first_seen, "doc_id", "left"
    )
    deduped_df = joined_df.select("doc_id", removal_col.alias("cut"))
    return deduped_df.select(
        "doc_id",
        "cut.*",
        F.make_valid_utf8(F.col("cut.kept_bytes").cast("string")).alias("text"),
    )


def _deduplicate_and_split_segments(
    segments: DataFrame, segmenter: _Segmenter, max_per_anchor: int
) -> DataFrame:
    """Deduplicate segments, keeping the earliest position, and split anchors with more than `max_per_anchor` of them.

    A phrase that appears in many different contexts makes its anchor a hot key. Its segments are split again using
    longer anchors that include some of that context, until they are within the limit or an anchor is a whole window.
    """
    finished_dfs = []
    while True:
        earliest_df = segments.groupBy("anchor", "text").agg(
            F.min(F.struct("doc_id", "start")).alias("place")
        )
        distinct_df = stage(earliest_df.select("anchor", "text", "place.*"))
        hot_anchors = stage(
            distinct_df.groupBy("anchor").count().where(F.col("count") > max_per_anchor)
        )
        if segmenter.anchor_bytes == segmenter.window or hot_anchors.isEmpty():
            return reduce(DataFrame.union, finished_dfs, distinct_df)
        finished_dfs.append(distinct_df.join(hot_anchors, "anchor", "anti"))
        segmenter = replace(
            segmenter, anchor_bytes=(segmenter.anchor_bytes + segmenter.window + 1) // 2
        )
        segments = distinct_df.join(hot_anchors, "anchor", "semi").mapInArrow(
            segmenter.finer_segments, _SEGMENT_SCHEMA
        )


def _find_first_occurrences(
    window: int, block_segments: int, folder: str, batches: Batches
) -> Batches:
    """Yield runs of first-occurrence windows. The input must be distinct segments sorted by anchor."""
    for block in rebatch_by_key(batches, "anchor", block_segments):
        # Many segments with the same anchor differ right next to it. Prefilter using longer anchors, since segments
        # that share a window must also share one of those.
        subsegments = split_into_segments(
            TextBuffer.of(block["text"]), window, window - window // 6
        )
        anchor_ids = factorize(subsegments.anchor)
        is_candidate = np.zeros(len(block), bool)
        is_candidate[subsegments.row[np.bincount(anchor_ids)[anchor_ids] > 1]] = True
        if is_candidate.any():
            yield _find_first_occurrences_by_index(
                block.filter(is_candidate), window, folder
            )
        unique = block.filter(~is_candidate)
        yield unique.select(["doc_id", "start"]).append_column(
            "windows", byte_lengths(unique["text"]) - window + 1
        )


def _find_first_occurrences_by_index(
    block: pa.RecordBatch, window: int, folder: str
) -> pa.RecordBatch:
    # Sort so that the smallest suffix offset among identical windows is the earliest position in the corpus.
    block = block.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    texts = TextBuffer.of(block["text"])
    is_window_start = ranges_to_mask(
        len(texts.data), texts.offsets[:-1], texts.offsets[1:] - window + 1
    )
    suffixes, lcp = build_suffix_array(texts, folder)
    has_full_window = is_window_start[suffixes]
    is_first = np.zeros(len(texts.data), bool)
    is_first[
        np.minimum.reduceat(
            suffixes[has_full_window], np.flatnonzero(lcp[has_full_window] < window)
        )
    ] = True

    starts, ends = find_true_runs(is_first)
    segment_ids = np.searchsorted(texts.offsets, starts, "right") - 1
    doc_offsets = (
        block["start"].to_numpy()[segment_ids] + starts - texts.offsets[segment_ids]
    )
    return pa.record_batch(
        {
            "doc_id": block["doc_id"].take(segment_ids),
            "start": doc_offsets,
            "windows": ends - starts,
        }
    )


@dataclass(frozen=True)
class _Segmenter:
    """Groups the steps that split texts into segments, since they must all use the same parameters."""

    window: int
    anchor_bytes: int

    def anchors(self, batches: Batches) -> Batches:
        """Yield occurrence counts per document and anchor."""
        for batch in batches:
            for rows, texts in iter_text_slices(batch["text"], _SLICE_BYTES):
                segments = split_into_segments(texts, self.window, self.anchor_bytes)
                segments = segments.where(np.argsort(segments.anchor, kind="stable"))
                run_offsets = find_run_offsets(segments.anchor, segments.row)
                distinct = segments.where(run_offsets[:-1])
                occurrences = np.diff(run_offsets).astype(np.int32)
                doc_ids = batch["doc_id"][rows].take(distinct.row)
                yield pa.record_batch(
                    {
                        "anchor": distinct.anchor,
                        "doc_id": doc_ids,
                        "occurrences": occurrences,
                    }
                )

    def indexed_segments(self, batches: Batches) -> Batches:
        """Yield each document's segments whose anchor is in its `anchors` column."""
        for batch in batches:
            for rows, texts in iter_text_slices(batch["text"], _SLICE_BYTES):
                segments = self._listed(texts, batch["anchors"][rows])
                yield self._as_rows(
                    texts,
                    segments,
                    batch["doc_id"][rows],
                    np.zeros(len(texts), np.int64),
                )

    def finer_segments(self, batches: Batches) -> Batches:
        """Subdivide segments that were created with shorter anchors."""
        for batch in batches:
            for rows, texts in iter_text_slices(batch["text"], _SLICE_BYTES):
                segments = split_into_segments(texts, self.window, self.anchor_bytes)
                yield self._as_rows(
                    texts,
                    segments,
                    batch["doc_id"][rows],
                    batch["start"][rows].to_numpy(),
                )

    def remove(self, batch: pa.StructArray) -> Iterator[pa.StructArray]:
        """Remove from each `text` the windows whose anchor is in `anchors`, except first occurrences (`firsts`)."""
        for rows, texts in iter_text_slices(batch.field("text"), _SLICE_BYTES):
            segments = self._listed(texts, batch.field("anchors")[rows])
            is_duplicate = ranges_to_mask(
                len(texts.data), segments.start, segments.start + segments.windows
            )
            first_seen = batch.field("firsts")[rows]
            starts, window_counts = (
                column.to_numpy() for column in first_seen.flatten().flatten()
            )
            row_ids = offsets_to_segment_ids(
                lengths_to_offsets(first_seen.value_lengths().fill_null(0).to_numpy())
            )
            is_duplicate[
                concat_ranges(texts.offsets[row_ids] + starts, window_counts)
            ] = False

            starts, ends = find_true_runs(is_duplicate)
            yield _remove_byte_ranges(texts, starts, ends + self.window - 1)

    def _listed(self, texts: TextBuffer, anchors: pa.ListArray) -> Segments:
        segments = split_into_segments(texts, self.window, self.anchor_bytes)
        return segments.where(
            pc.is_in(segments.anchor, anchors.flatten()).to_numpy(zero_copy_only=False)
        )

    def _as_rows(
        self,
        texts: TextBuffer,
        segments: Segments,
        doc_ids: pa.Array,
        base_offsets: np.ndarray,
    ) -> pa.RecordBatch:
        """Return one row per distinct segment of each text, since periodic texts repeat a few segments many times."""
        first_indices = {}
        ends = segments.start + segments.windows + self.window - 1
        for idx, (row, start, end) in enumerate(
            zip(segments.row, segments.start, ends, strict=True)
        ):
            first_indices.setdefault((row, texts.data[start:end]), idx)
        distinct = segments.where(np.fromiter(first_indices.values(), np.int64))
        return pa.record_batch(
            {
                "anchor": distinct.anchor,
                "text": pa.array(
                    [content for _, content in first_indices], pa.binary()
                ),
                "doc_id": doc_ids.take(distinct.row),
                "start": base_offsets[distinct.row]
                + distinct.start
                - texts.offsets[distinct.row],
            }
        )


def _remove_byte_ranges(
    texts: TextBuffer, starts: np.ndarray, ends: np.ndarray
) -> pa.StructArray:
    """Remove sorted byte ranges from the texts, merging adjacent or overlapping ranges within a text into spans."""
    rows = np.searchsorted(texts.offsets, starts, "right") - 1
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (rows[1:] != rows[:-1])
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]
    base_offsets = texts.offsets[rows[is_boundary[:-1]]]
    span_offsets = np.searchsorted(starts, texts.offsets)
    n_removed = sum_segments(ends - starts, span_offsets)
    gaps = zip([0, *ends], [*starts, len(texts.data)], strict=True)
    retained = TextBuffer(
        b"".join(texts.data[start:end] for start, end in gaps),
        lengths_to_offsets(texts.lengths - n_removed),
    )
    return make_struct_array(
        n_bytes=texts.lengths,
        n_removed=n_removed,
        spans=make_list_array(
            span_offsets,
            make_struct_array(start=starts - base_offsets, end=ends - base_offsets),
        ),
        kept_bytes=retained.to_arrow().cast(pa.binary()),
    )
