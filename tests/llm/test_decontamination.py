"""Tests for the suffix automaton and benchmark decontamination, checked against a brute-force n-gram search."""

from __future__ import annotations

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    property_test_settings,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan
from touchledger.llm.decontamination import decontaminate, find_contamination
from touchledger.llm.suffix_automaton import SuffixAutomaton, WindowMatcher

QUESTION = " ".join(f"q{i}é" for i in range(20))
BENCHMARK_ITEMS = [
    (9, QUESTION),
    (10, f"{QUESTION} too"),
    (10, "short item"),
    (11, "item"),
]
BENCHMARK_ITEMS += [(None, "a b c d"), (12, None), (13, "?!")]

word_ids_strategy = st.lists(st.integers(0, 2), max_size=10)


def benchmark(spark, items):
    return table(spark, items, item_id=pa.int64(), text=pa.string())


@property_test_settings
@given(
    st.lists(word_ids_strategy, max_size=5),
    st.lists(st.integers(0, 3), max_size=25),
    st.integers(1, 5),
)
def test_automaton_finds_longest_matches_and_all_ngrams(items, tokens, window):
    substrings = {
        tuple(item[start:end])
        for item in items
        for end in range(len(item) + 1)
        for start in range(end)
    } | {()}
    expected_lengths = [
        max(
            end - start
            for start in range(end + 1)
            if tuple(tokens[start:end]) in substrings
        )
        for end in range(len(tokens) + 1)
    ]
    assert [
        length for _, length in SuffixAutomaton(items).matches(tokens)
    ] == expected_lengths[1:]

    matcher = WindowMatcher(items, window)
    occurrences = matcher.occurrences(tokens)
    matches = {
        (end, min(size, window), item_idx)
        for end, size, key in occurrences
        for item_idx in matcher.holders[key]
    }
    assert matches == {
        (start + len(ngram), len(ngram), item_idx)
        for item_idx, item in enumerate(items)
        for start, ngram in enumerate(
            brute_force.windows(tokens, min(window, len(item)))
        )
        if ngram and ngram in brute_force.windows(item, len(ngram))
    }


@pytest.mark.parametrize(
    "shard_bytes", [2_000_000, 60], ids=["one automaton", "several"]
)
def test_find_contamination_matches_brute_force_on_edge_cases(spark, shard_bytes):
    words = QUESTION.split()
    overlapping_texts = [
        " ".join(words[:12]),
        " ".join(words[12:]),
        "--".join(words[3:16]).replace("q", "Q"),
        f"{prose(0, 247)} {' '.join(words[:13])}",
        f"{prose(0, 248)} {' '.join(words[:13])}",
        f"{QUESTION} too, a SHORT_item",
        f"{LONG_TEXT} {QUESTION}",
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *overlapping_texts]),
        (None, QUESTION),
        (0, None),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "spans", "contaminated", "item_id"
    )
    result_df = find_contamination(
        docs_df,
        benchmark(spark, BENCHMARK_ITEMS + BENCHMARK_ITEMS[:1]),
        shard_bytes=shard_bytes,
    )
    expected = zip(
        rows,
        brute_force.compute_contamination([text for _, text in rows], BENCHMARK_ITEMS),
        strict=True,
    )
    assert "Exchange" not in get_physical_plan(result_df)
    assert_same_rows(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated"),
        [(doc_id, *result) for (doc_id, _), result in expected],
    )


def test_drops_contaminated_documents_and_removes_long_spans_from_others(spark):
    before, after = prose(1, 500), prose(2, 500)
    texts = {
        1: QUESTION,
        2: f"{before} {QUESTION}; {after} {QUESTION}",
        3: f"{before} short item",
        4: None,
    }
    docs_df = with_conflicting_columns(documents(spark, texts), "spans")
    cleaned_df = decontaminate(docs_df, benchmark(spark, BENCHMARK_ITEMS))
    assert cleaned_df.dtypes == docs_df.dtypes
    assert_same_rows(
        cleaned_df.select("doc_id", "text"),
        [(2, f"{before} ; {after} "), (3, texts[3]), (4, None)],
    )


def test_handles_empty_documents_or_benchmark_table(spark):
    assert decontaminate(
        documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
    ).isEmpty()
    assert_same_rows(
        decontaminate(documents(spark, {1: QUESTION}), benchmark(spark, [])),
        [(1, QUESTION)],
    )
