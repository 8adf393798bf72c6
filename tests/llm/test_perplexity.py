"""Test the sharded Kneser-Ney model against the textbook recursion, and the per-language perplexity thresholds."""

from __future__ import annotations

import math
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_texts,
    documents,
    prose,
    with_conflicting_columns,
    with_duplicate_and_null_ids,
)
from touchledger.llm import kneser_ney, packed
from touchledger.llm.arrays import stable_argsort
from touchledger.llm.kneser_ney import train_trigram_model
from touchledger.llm.perplexity import GRID_STEP, filter_by_perplexity
from touchledger.runtime.scratch import get_scratch_root


def tokens(text: str | None) -> list[str]:
    return re.findall(
        r"[0-9a-z\x80-\U0010FFFF]+|[^0-9a-z\x80-\U0010FFFF\x20\x09-\x0D]+",
        brute_force.lower(text),
    )


def test_packed_int64_round_trip_and_sum_by_key():
    columns = np.array([[-(2**63), 2**63 - 1, 0, 5], [7, -1, 2**40, 0]])
    assert (packed.unpack(packed.pack(columns)) == columns).all()
    assert packed.sum_by_key(
        [np.array([[3, 1], [1, 2]]), np.array([[3], [5]])]
    ).tolist() == [[1, 3], [2, 6]]


@pytest.mark.parametrize(
    ("size", "bits"), [(0, 63), (1, 63), (1024, 0), (1024, 63), (5000, 8), (5000, 63)]
)
def test_stable_argsort_matches_numpy(size, bits):
    rng = np.random.default_rng(0)
    keys = rng.choice(rng.integers(2**bits, size=50), size) ^ rng.integers(
        1 + bits, size=size
    )
    assert stable_argsort(keys).tolist() == np.argsort(keys, kind="stable").tolist()


def test_perplexities_and_thresholds_match_brute_force(spark, monkeypatch):
    train_texts = [*(prose(n) for n in range(60)), prose(0), None, ""]
    model = train_trigram_model(
        documents(spark, enumerate(train_texts)), vocabulary_size=120, shard_words=40
    )
    counts = Counter(word for text in train_texts for word in tokens(text))
    in_vocabulary = np.isin(
        to_texts(counts).hashes().view(np.int64), model.vocabulary.hashes
    )
    vocabulary = {
        word for word, flag in zip(counts, in_vocabulary, strict=True) if flag
    }
    assert sorted(counts[word] for word in vocabulary) == sorted(counts.values())[-120:]
    reference = brute_force.KneserNey(list(map(tokens, train_texts)), set(counts))
    for context in (("<S>", "<S>"), ("ba", "ba"), ("<UNK>", "baba")):
        assert sum(
            reference.probability((*context, word))
            for word in (*counts, "<UNK>", "</S>")
        ) == pytest.approx(1)

    # Sample every document so that the hot shards, which get the most lookups from the long text, are replicated.
    monkeypatch.setattr(kneser_ney, "_LOAD_SAMPLE", 1.0)
    monkeypatch.setattr(kneser_ney, "shuffle_partitions", lambda _: 200)
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(prose(n // 2) for n in range(100, 160)),
                prose(7, 20_000),
            ],
            start=-5,
        )
    )
    docs = with_conflicting_columns(
        documents(spark, with_duplicate_and_null_ids(texts)), "perplexity"
    )
    docs = docs.withColumn(
        "lang",
        F.expr("element_at(array('en', 'null', NULL), int(pmod(doc_id, 3)) + 1)"),
    )
    rows = filter_by_perplexity(docs, model, keep_share=0.6).collect()
    expected = {
        doc_id: reference.perplexity(tokens(text)) for doc_id, text in texts.items()
    }
    assert len(rows) == len(texts) and {
        row.doc_id: row.perplexity for row in rows
    } == pytest.approx(expected)
    for row in rows:
        lang_perplexities = sorted(
            other.perplexity
            for other in rows
            if other.lang == row.lang and other.n_tokens
        )
        assert (
            0
            <= math.log(
                row.threshold
                / lang_perplexities[math.ceil(0.6 * len(lang_perplexities)) - 1]
            )
            <= GRID_STEP
        )
        assert row.kept == (row.n_tokens > 0 and row.perplexity <= row.threshold)


@pytest.mark.parametrize("vocabulary_size", [0, 10])
def test_words_beyond_vocabulary_size_keep_separate_counts(spark, vocabulary_size):
    train_texts = [*(prose(n) for n in range(20)), "seldom seen words"]
    model = train_trigram_model(
        documents(spark, enumerate(train_texts)), vocabulary_size, shard_words=200
    )
    texts = dict(
        enumerate(
            [
                "seldom seen words",
                "words seldom seldom",
                "never met before",
                prose(3),
                prose(99),
            ]
        )
    )
    docs = documents(spark, texts).withColumn("lang", F.lit("en"))
    actual = {
        row.doc_id: row.perplexity
        for row in filter_by_perplexity(docs, model).collect()
    }
    assert actual[0] < actual[1] and actual[0] < actual[2]
    reference = brute_force.KneserNey(
        list(map(tokens, train_texts)),
        {word for text in train_texts for word in tokens(text)},
    )
    assert actual == pytest.approx(
        {doc_id: reference.perplexity(tokens(text)) for doc_id, text in texts.items()}
    )


def test_empty_training_set_gives_equal_perplexities_and_handles_empty_input(spark):
    model = train_trigram_model(documents(spark, []))
    docs = documents(spark, {1: "a b", 2: "c"}).withColumn("lang", F.lit("en"))
    rows = filter_by_perplexity(docs, model).collect()
    assert [(row.perplexity, row.kept) for row in rows] == [
        (pytest.approx(2), True)
    ] * 2
    assert filter_by_perplexity(docs.limit(0), model).isEmpty()


def test_scoring_leaves_no_per_token_scratch_files(spark):
    docs = documents(spark, {n: prose(n) for n in range(6)})
    model = train_trigram_model(docs, vocabulary_size=10)
    scratch_dir = Path(get_scratch_root(spark))
    existing_files = set(scratch_dir.rglob("*.parquet"))
    assert kneser_ney.compute_log_probabilities(docs, model).count() == 6
    new_file_schemas = {
        tuple(pq.read_schema(path).names)
        for path in set(scratch_dir.rglob("*.parquet")) - existing_files
    }
    assert new_file_schemas == {("doc_id", "n_tokens", "surprise")}


def test_scoring_broadcasts_vocabulary_once(spark):
    # The synthetic vocabulary is large enough that Spark broadcasts any closure that captures it.
    model = train_trigram_model(
        documents(spark, {1: " ".join(f"w{n}" for n in range(150_000))})
    )
    vocabulary_bytes = (
        model.vocabulary.hashes.nbytes
        + model.vocabulary.bounds.nbytes
        + model.unigrams.nbytes
    )
    broadcast_dir = Path(spark.sparkContext._temp_dir)
    existing_files = set(broadcast_dir.iterdir())
    assert (
        kneser_ney.compute_log_probabilities(documents(spark, {1: "w1 w2 w3"}), model)
        .first()
        .n_tokens
        == 4
    )
    assert (
        vocabulary_bytes
        <= sum(
            path.stat().st_size
            for path in set(broadcast_dir.iterdir()) - existing_files
        )
        < 1.5 * vocabulary_bytes
    )


def test_trained_model_counts_are_materialized(spark, capsys):
    train_trigram_model(documents(spark, {1: prose(1)})).counts.explain()
    plan = capsys.readouterr().out
    assert "FileScan parquet" in plan and "MapInArrow" not in plan
