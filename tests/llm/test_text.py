"""Test the flat text arrays shared by all operators."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpus import to_texts, property_test_settings
from touchledger.llm import secret_scan, shingles, text_statistics, toxicity
from touchledger.llm.arrays import rebatch_by_key
from touchledger.llm.crf import LinearChainCRF
from touchledger.llm.text import iter_text_slices

short_texts_strategy = st.lists(st.none() | st.text("ab é\n", max_size=25), max_size=8)


@property_test_settings
@given(short_texts_strategy, st.integers(1, 30))
def test_words_respect_text_boundaries_for_any_slice_size(strings, slice_size):
    actual = []
    for _, texts in iter_text_slices(
        pa.array(["skipped", *strings], pa.string())[1:], slice_size
    ):
        words = texts.words()
        codes_by_text = np.split(words.codes, words.offsets[1:-1])
        actual += [
            [words.vocabulary[code].decode() for code in codes]
            for codes in codes_by_text
        ]
    assert actual == list(map(brute_force.words_of, strings))


@property_test_settings
@given(short_texts_strategy)
def test_base_counts_respect_text_boundaries(strings):
    counts = [
        tuple(row.values())[:5]
        for row in text_statistics.count_texts(to_texts(strings)).to_pylist()
    ]
    assert counts == [
        brute_force.compute_base_statistics(string)[:5] for string in strings
    ]


@property_test_settings
@given(
    st.lists(st.integers(0, 5), max_size=30).map(sorted),
    st.integers(1, 7),
    st.integers(1, 9),
)
def test_rebatch_by_key_does_not_split_groups(
    keys, input_batch_size, output_batch_size
):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(input_batch_size)
    groups = [
        batch["key"].to_pylist()
        for batch in rebatch_by_key(batches, "key", output_batch_size)
    ]
    assert sum(groups, []) == keys and sum(len(set(group)) for group in groups) == len(
        set(keys)
    )
    assert all(
        len(group) <= output_batch_size or len(set(group)) == 1 for group in groups
    )


@pytest.mark.parametrize("strings", [[None], ["", " "]])
def test_slice_without_words_returns_one_result_per_text(strings):
    untrained_crf = LinearChainCRF(
        np.zeros((secret_scan.FEATURE_COUNT, 3)), np.zeros((3, 3))
    )
    operators = [
        partial(shingles.sketch, 5, 8),
        partial(toxicity.dense_features, toxicity.Lexicon()),
        partial(secret_scan.scan_texts, untrained_crf, "?"),
    ]
    assert [len(operator(to_texts(strings))) for operator in operators] == [
        len(strings)
    ] * len(operators)
