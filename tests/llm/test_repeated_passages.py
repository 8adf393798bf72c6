"""Test column-wise suffix array construction, minimizer-based segmentation and repeated passage removal."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    to_texts,
    documents,
    property_test_settings,
    prose,
    with_conflicting_columns,
    with_duplicate_and_null_ids,
)
from tests.support import assert_same_rows
from touchledger.llm.collection_bwt import MAX_LCP, build_suffix_array
from touchledger.llm.minimizers import split_into_segments
from touchledger.llm.repeated_passages import remove_repeated_passages

short_bytes_strategy = st.lists(st.sampled_from(b"ab\0\xff"), max_size=14).map(bytes)


@property_test_settings
@given(
    strings=st.lists(short_bytes_strategy, max_size=8),
    chunk_rows=st.sampled_from([2, 7, 1000]),
)
@example(strings=[b"a" * 300, b"a" * 280], chunk_rows=1000)
def test_suffix_and_lcp_arrays_match_naive_sort(tmp_path_factory, strings, chunk_rows):
    texts = to_texts(strings)
    index_dir = tmp_path_factory.mktemp("index")
    starts, lcp = build_suffix_array(texts, str(index_dir), chunk_rows)
    ends = texts.offsets[np.searchsorted(texts.offsets, starts, "right")]
    expected = sorted(
        string[start:] for string in strings for start in range(len(string))
    )
    assert [
        texts.data[start:end] for start, end in zip(starts, ends, strict=True)
    ] == expected
    prefix_lengths = [
        len(os.path.commonprefix(pair))
        for pair in zip([b"", *expected], expected, strict=False)
    ]
    assert lcp.tolist() == [min(length, MAX_LCP) for length in prefix_lengths]
    assert not list(index_dir.iterdir())


@property_test_settings
@given(
    st.lists(st.text("ab", max_size=40), max_size=6),
    st.integers(2, 12),
    st.integers(1, 12),
)
def test_segments_cover_each_window_once_and_equal_windows_share_anchor(
    strings, window, anchor_bytes
):
    texts = to_texts(strings)
    segments = split_into_segments(texts, window, min(anchor_bytes, window))
    window_positions, anchor_by_window = [], {}
    for row, segment_start, window_count, anchor in zip(*segments, strict=True):
        for start in range(segment_start, segment_start + window_count):
            window_positions.append((row, start - texts.offsets[row]))
            assert (
                anchor_by_window.setdefault(texts.data[start : start + window], anchor)
                == anchor
            )
    assert window_positions == [
        (row, start)
        for row, string in enumerate(strings)
        for start in range(len(string) - window + 1)
    ]


def assert_matches_brute_force(docs, texts, window=100, **limits):
    cleaned_df = remove_repeated_passages(docs, window, **limits)
    expected = brute_force.remove_repeated_substrings(texts, window)
    assert_same_rows(
        cleaned_df.selectExpr(
            "doc_id", "n_bytes", "n_removed", "size(spans)", "kept_bytes"
        ),
        [(doc_id, *result) for doc_id, result in expected.items()],
    )


def test_handles_duplicates_overlaps_and_edge_cases(spark):
    passage = prose(0)
    samples = [
        *EDGE_CASE_TEXTS,
        "a" * 99 + "é",
        "a" * 99 + "ü",
        passage[:60],
        passage[60:120],
        passage,
        passage,
        prose(1) + passage + prose(2) + passage,
        "spam " * 200,
        LONG_TEXT + LONG_TEXT[5000:9000],
    ]
    texts = {10 - 3 * index: text for index, text in enumerate(samples)} | {99: passage}
    assert_matches_brute_force(
        with_conflicting_columns(
            documents(spark, with_duplicate_and_null_ids(texts)), "anchors"
        ),
        texts,
    )


def test_frequent_phrase_is_split_across_small_index_blocks(spark):
    rng = random.Random(0)
    texts = {
        n: "the same phrase".join("".join(rng.choices("ab", k=12)) for _ in range(3))
        for n in range(150)
    }
    assert_matches_brute_force(
        documents(spark, texts),
        texts,
        window=20,
        block_segments=200,
        anchor_segments=20,
    )


def test_handles_empty_input_and_rejects_unsupported_window(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="window"):
        remove_repeated_passages(documents(spark, []), window=256)
