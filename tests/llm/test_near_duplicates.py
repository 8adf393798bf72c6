"""Test near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    to_texts,
    documents,
    mutate_text,
    prose,
    with_conflicting_columns,
    with_duplicate_and_null_ids,
)
from tests.support import assert_same_rows
from touchledger.llm import shingles
from touchledger.llm.lsh_forest import LSHForest
from touchledger.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)


def make_numbered_words(prefix: str, count: int) -> str:
    return " ".join(f"{prefix}{number}" for number in range(count))


def test_minhash_agreement_estimates_jaccard_similarity():
    pairs = [
        make_numbered_words(f"w{pair}-", count)
        for pair in range(200)
        for count in (44, 34)
    ]
    signatures = shingles.sketch(5, 256, to_texts(pairs)).field("signature").to_pylist()
    minhashes = np.frombuffer(b"".join(signatures), shingles.MINHASH_TYPE).reshape(
        200, 2, 256
    )
    agreement = (minhashes[:, 0] == minhashes[:, 1]).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.75, abs=0.01) and agreement.std() < 0.033


def test_handles_transitive_matches_threshold_boundary_and_edge_cases(spark):
    chain = [prose(0, 200)]
    for step in range(8):
        chain.append(mutate_text(chain[-1], step, 4))
    at_threshold = [
        make_numbered_words(f"a{pair}-", count)
        for pair in range(30)
        for count in (44, 34)
    ]
    below_threshold = [
        make_numbered_words(f"b{pair}-", count)
        for pair in range(30)
        for count in (45, 34)
    ]
    samples = [
        *EDGE_CASE_TEXTS,
        None,
        "",
        *chain,
        *at_threshold,
        *below_threshold,
        LONG_TEXT,
        LONG_TEXT[:-5000],
        prose(5),
        prose(5),
    ]
    texts = {(index * 37) % 211 - 20: text for index, text in enumerate(samples)}
    docs = with_conflicting_columns(
        documents(spark, with_duplicate_and_null_ids(texts)), "component_id", "other"
    )
    assert_same_rows(
        find_near_duplicate_groups(docs), brute_force.near_duplicates(texts)
    )


def test_small_leaf_size_preserves_large_groups_and_shared_template_matches(spark):
    base, template = prose(1, 150), prose(2, 100)
    samples = [base] * 60 + [
        mutate_text(base, seed, 1 + seed % 6) for seed in range(120)
    ]
    samples += [
        f"{template} {make_numbered_words(f't{n}-', 8 + n % 50)}" for n in range(120)
    ]
    texts = dict(enumerate(reversed(samples)))
    groups = find_near_duplicate_groups(
        documents(spark, texts), forest=LSHForest(leaf_size=8, tile_shingles=600)
    )
    assert_same_rows(groups, brute_force.near_duplicates(texts))


def test_star_graph_larger_than_leaf_size_keeps_all_edges(spark):
    # Each copy has a Jaccard similarity of exactly 0.75 to the original. The original comes last,
    # so it is never the smallest shingle set in an LSH region.
    original = make_numbered_words("w", 179)
    rng = np.random.default_rng(0)
    copies = []
    for copy_index in range(400):
        words = original.split()
        for position in rng.choice(np.arange(4, 175, 5), 5, replace=False):
            words[position] = f"c{copy_index}-{position}"
        copies.append(" ".join(words))
    texts = dict(enumerate([*copies, original]))
    groups = find_near_duplicate_groups(
        documents(spark, texts), forest=LSHForest(leaf_size=8, tile_shingles=10_000)
    )
    assert groups.where("kept").count() == 1
    assert_same_rows(groups, brute_force.near_duplicates(texts))


def test_empty_input_preserves_columns(spark):
    docs = with_conflicting_columns(documents(spark, []))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns and deduplicated_df.isEmpty()
