"""Test text statistics, rule learning and rule evaluation as Spark expressions. The corrupted texts are synthetic."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan
from touchledger.llm.decision_list import DecisionList, learn_decision_list
from touchledger.llm.quality_rules import (
    apply_quality_rules,
    drop_low_quality,
    learn_quality_rules,
)

BASE_STAT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def test_base_statistics_match_brute_force_on_edge_cases(spark):
    at_threshold = " ".join(map(str, [*range(13), *range(100, 126), *range(13)]))
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, LONG_TEXT, at_threshold, at_threshold + " 100"]),
        (3, "one"),
        (None, prose(1)),
    ]
    result_df = apply_quality_rules(
        with_conflicting_columns(documents(spark, rows), "n_words", "KEPT"),
        DecisionList(),
    )
    expected = [
        (doc_id, *brute_force.compute_base_statistics(text)) for doc_id, text in rows
    ]
    assert_same_rows(
        result_df.select("doc_id", *BASE_STAT_COLUMNS, "kept", "row"),
        [(*row, not row[-1], "mine") for row in expected],
    )


def test_learns_conjunctions_from_noisy_labels(spark):
    rng = np.random.default_rng(0)
    features = {name: rng.random(6000) for name in "abcd"}
    true_labels = ((features["a"] > 0.7) & (features["b"] <= 0.5)) | (
        features["c"] <= 0.1
    )
    noisy_labels = true_labels ^ (rng.random(6000) < 0.03)
    rules = learn_decision_list(
        {name: column[:4000] for name, column in features.items()}, noisy_labels[:4000]
    )
    assert sorted(
        sorted(condition.feature for condition in rule.tests)
        for rule in rules.rules[:2]
    ) == [["a", "b"], ["c"]]

    held_out_df = spark.createDataFrame(
        pa.table({**features, "truth": true_labels}).slice(4000)
    )
    assert (
        held_out_df.where(rules.first_match().isNotNull() != F.col("truth")).count()
        < 20
    )


def test_constant_feature_yields_no_rules():
    for labels in ([], [True] * 4, [False] * 4, [True, False] * 2):
        assert (
            learn_decision_list({"a": np.ones(len(labels))}, np.array(labels, bool))
            == DecisionList()
        )


def test_learned_rules_drop_unlabelled_low_quality_rows_and_preserve_clean_rows(spark):
    transforms = [str, str, str.upper, lambda text: text.replace(" ", " | ")]
    docs = with_conflicting_columns(
        documents(spark, {n: transforms[n % 4](prose(n)) for n in range(240)}), "kept"
    )
    labels = [(n, int(n % 4 < 2)) for n in range(120)] + [
        (121, None),
        (None, 0),
        (0, 1),
        (999, 0),
    ]
    rules = learn_quality_rules(
        docs,
        table(spark, labels, doc_id=pa.int64(), quality=pa.int32()),
        max_examples=100,
    )
    filtered_df = drop_low_quality(docs, rules)
    assert filtered_df.columns == docs.columns and "Exchange" not in get_physical_plan(
        filtered_df
    )
    assert_same_rows(filtered_df, docs.where("doc_id % 4 < 2"))


def test_learning_and_filtering_handle_empty_input(spark):
    docs = documents(spark, [])
    assert drop_low_quality(
        docs, learn_quality_rules(docs, docs.withColumn("quality", F.lit(1)))
    ).isEmpty()
