"""Detect and remove benchmark contamination in training documents.

Texts are normalised to lower-case alphanumeric words. Each task streams its documents' words through a suffix
automaton of the benchmark items, so the corpus is not shuffled. A benchmark too large for one automaton is split into
shards of bounded size, and the corpus is scanned once per shard.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.llm.arrays import (
    ranges_to_mask,
    make_list_array,
    sum_segments,
    find_run_offsets,
    make_struct_array,
    find_true_runs,
)
from touchledger.llm.suffix_automaton import WindowMatcher
from touchledger.llm.tables import (
    WorkerSingleton,
    make_batch_udf,
    temp_column_name,
    unpack_row,
    pack_row,
    text_or_empty,
    with_struct_fields,
)
from touchledger.llm.text import (
    ALPHANUMERIC,
    TextBuffer,
    TokenizedWords,
    iter_text_slices,
)
from touchledger.operators.ordered import EARLIER, OrderedGroups
from touchledger.runtime.scratch import materialize

_SPANS_SCHEMA = (
    "array<struct<first_word: long, n_words: long, start_byte: long, end_byte: long>>"
)
_FINDINGS_SCHEMA = f"struct<n_words: long, n_hit: long, longest_match: long, spans: {_SPANS_SCHEMA}, item_ids: array<string>>"
_UNKNOWN_WORD_ID = -1


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    max_hit_percent: int = 5,
    shard_bytes: int = 2_000_000,
) -> DataFrame:
    """Annotate each document with its overlap with the items (`item_id`, `text`) of `benchmark`, as a row operator.

    A window is an n-gram of `window` words from an item, or the whole item if it is shorter. A document word is a hit
    if it is part of a matching window. The added columns are `n_words`, `n_hit`, `longest_match` (in words, 0 if there
    are no hits), `spans` (maximal runs of hits), `item_ids` (sorted, distinct strings) and `contaminated`, which is
    true if there is at least one hit and at least `max_hit_percent` percent of the words are hits.

    A null or empty text has no words and is not contaminated. An item without words matches nothing. An item with a
    null id produces hits but is omitted from `item_ids`. At most `shard_bytes` of items, plus one item, are collected
    or broadcast at a time.
    """
    findings_col = temp_column_name()
    scanned = docs.withColumn(findings_col, F.lit(None).cast(_FINDINGS_SCHEMA))
    for shard_index, items in enumerate(_iter_benchmark_shards(benchmark, shard_bytes)):
        matcher = WorkerSingleton(
            docs.sparkSession, partial(_ShardMatcher, items, window)
        )
        scan = make_batch_udf(
            lambda batch, matcher=matcher: matcher.get().scan(batch), _FINDINGS_SCHEMA
        )
        # Materialize the corpus between shards so that only one automaton is in use at a time.
        scanned = materialize(scanned) if shard_index else scanned
        scanned = scanned.withColumn(
            findings_col,
            scan(F.struct(text_or_empty(), F.col(findings_col).alias("earlier"))),
        )
    meets_threshold = 100 * F.col("n_hit") >= max_hit_percent * F.col("n_words")
    annotated = with_struct_fields(scanned, F.col(findings_col)).drop(findings_col)
    return annotated.withColumn("contaminated", (F.col("n_hit") > 0) & meets_threshold)


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, max_span_words: int = 12, **options: int
) -> DataFrame:
    """Drop contaminated documents, and remove matched spans longer than `max_span_words` words from the rest.

    The result has the same columns as `docs`. Texts without such a span, including nulls, are unchanged. `options` are
    passed to `find_contamination`.
    """
    annotated = find_contamination(pack_row(docs), benchmark, **options)
    long_spans = F.filter("spans", lambda span: span["n_words"] > max_span_words)
    return unpack_row(
        annotated.where(~F.col("contaminated")),
        _remove_spans(F.col("text"), long_spans),
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    data = text.cast("binary")
    starts = F.array_prepend(spans["end_byte"], F.lit(0).cast("long"))
    ends = F.array_append(spans["start_byte"], F.octet_length(text).cast("long"))
    segments = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
    )
    return F.when(F.size(spans) > 0, F.array_join(segments, "")).otherwise(text)


def _iter_benchmark_shards(
    benchmark: DataFrame, shard_bytes: int
) -> Iterator[pa.Table]:
    """Yield the deduplicated items in shards of bounded size, or a single empty shard if there are no items."""
    items = benchmark.select(
        F.col("item_id").cast("string"), text_or_empty()
    ).distinct()
    items = materialize(items.withColumn("order", F.xxhash64("item_id", "text")))
    item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text"))
    with_offsets = (
        OrderedGroups.of(items, [], ["order"])
        .annotate(before=EARLIER.sum(item_bytes))
        .rows
    )
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 1
    for shard_start in range(0, total_bytes, shard_bytes):
        shard = with_offsets.where(
            F.col("before").between(shard_start, shard_start + shard_bytes - 1)
        ).toArrow()
        if len(shard) or not shard_start:
            yield shard


class _ShardMatcher:
    """Matches documents against one benchmark shard, using its suffix automaton and word-to-id mapping."""

    def __init__(self, items: pa.Table, window: int):
        words = _tokenize_normalised(TextBuffer.of(items["text"].combine_chunks()))
        self._item_ids = items["item_id"].to_pylist()
        self._numbers = {word: word_id for word_id, word in enumerate(words.vocabulary)}
        self._shortest = words.counts[words.counts > 0].min(initial=window)
        self._matcher = WindowMatcher(
            make_list_array(words.offsets, words.codes).to_pylist(), window
        )

    def scan(self, batch: pa.StructArray) -> Iterator[pa.StructArray]:
        """Scan each `text` against this shard and merge the findings with those of previous shards in `earlier`."""
        for rows, texts in iter_text_slices(batch.field("text")):
            yield self._findings(
                _tokenize_normalised(texts), batch.field("earlier")[rows].to_pylist()
            )

    def _findings(
        self, words: TokenizedWords, prior_findings: Sequence[dict | None]
    ) -> pa.StructArray:
        ends, lengths, windows = self._occurrences(words)
        rows = words.rows[ends - 1]
        hit_mask = ranges_to_mask(len(words), ends - lengths, ends)
        longest_match = np.zeros(len(prior_findings), np.int64)
        np.maximum.at(longest_match, rows, lengths)
        item_ids = [set() for _ in prior_findings]
        for row, window in set(zip(rows.tolist(), windows.tolist(), strict=True)):
            item_ids[row].update(
                self._item_ids[item_index]
                for item_index in self._matcher.holders[window]
            )

        for row, prior in enumerate(prior_findings):
            if prior:
                item_ids[row].update(prior["item_ids"])
                longest_match[row] = max(longest_match[row], prior["longest_match"])
                for span in prior["spans"]:
                    hit_mask[words.offsets[row] + span["first_word"] :][
                        : span["n_words"]
                    ] = True
        return make_struct_array(
            n_words=words.counts,
            n_hit=sum_segments(hit_mask, words.offsets),
            longest_match=longest_match,
            spans=_spans(words, hit_mask),
            item_ids=pa.array(
                [sorted(ids - {None}) for ids in item_ids], pa.list_(pa.string())
            ),
        )

    def _occurrences(
        self, words: TokenizedWords
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the exclusive end index, match length and window of each match in `words`."""
        word_ids = np.array(
            [self._numbers.get(word, _UNKNOWN_WORD_ID) for word in words.vocabulary],
            np.int64,
        )
        # An out-of-vocabulary word resets the automaton, so one is inserted as a separator between texts.
        # Runs of known words that are too short to match are skipped.
        stream = np.insert(word_ids[words.codes], words.offsets[1:], _UNKNOWN_WORD_ID)
        word_indices = np.insert(
            np.arange(len(words)), words.offsets[1:], _UNKNOWN_WORD_ID
        )
        starts, ends = find_true_runs(stream != _UNKNOWN_WORD_ID)
        long_enough = ends - starts >= self._shortest
        scan_indices = np.flatnonzero(
            ranges_to_mask(len(stream), starts[long_enough], ends[long_enough] + 1)
        )
        matches = np.fromiter(
            self._matcher.occurrences(stream[scan_indices].tolist()), (np.int64, 3)
        )
        return (
            word_indices[scan_indices[matches[:, 0] - 1]] + 1,
            matches[:, 1],
            matches[:, 2],
        )


def _tokenize_normalised(texts: TextBuffer) -> TokenizedWords:
    return texts.lower().words(ALPHANUMERIC)


def _spans(words: TokenizedWords, hit_mask: np.ndarray) -> pa.ListArray:
    run_offsets = find_run_offsets(words.rows, hit_mask)
    starts = run_offsets[:-1][hit_mask[run_offsets[:-1]]]
    ends = run_offsets[1:][hit_mask[run_offsets[:-1]]]
    rows = words.rows[starts]
    spans = make_struct_array(
        first_word=starts - words.offsets[rows],
        n_words=ends - starts,
        start_byte=words.starts[starts] - words.texts.offsets[rows],
        end_byte=words.ends[ends - 1] - words.texts.offsets[rows],
    )
    return make_list_array(np.searchsorted(starts, words.offsets), spans)
