"""Test toxicity features and held-out accuracy. The insults are synthetic nonsense words."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    to_texts,
    documents,
    prose,
    table,
    with_conflicting_columns,
)
from touchledger.llm.toxicity import (
    FEATURES,
    Lexicon,
    dense_features,
    fit_toxicity,
    score_toxicity,
)

INSULTS = ["grobnik", "zottel", "snarfle", "snarfling", "snarfed"]


def labels(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


def generate_text(seed: int) -> str:
    rng = random.Random(seed)
    words = prose(seed).split()
    for _ in range(rng.randint(2, 5) if seed % 5 == 0 else 0):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def test_features_detect_obfuscation_and_respect_text_boundaries():
    texts = ["You GR0BNIK!! a b c d e snarfler", "", "you", "grobnik"]
    rows = dense_features(
        Lexicon({b"grobnik": 1.0}, {b"snarf": 1.0}), to_texts(texts)
    ).to_pylist()
    first, empty, _, last = (dict(zip(FEATURES, row, strict=True)) for row in rows)
    assert (
        first["lexicon_word_density"],
        first["lexicon_stems"],
        first["aimed_hit_share"],
    ) == (1 / 8, 1, 1 / 2)
    assert (
        first["obfuscated_hits"],
        first["shouted_word_share"],
        first["emphasis_per_word"],
    ) == (1, 1 / 8, 2 / 8)
    assert not any(empty.values()) and last["aimed_hit_share"] == 0


def test_scores_held_out_documents_and_edge_cases_from_text_only(spark):
    label_rows = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (401, None),
        (None, 1),
        (0, 1),
    ]
    model = fit_toxicity(
        documents(spark, {n: generate_text(n) for n in range(600)}),
        labels(spark, label_rows),
        trees=5,
    )
    calibrated_scores = model.calibration.predictions.toArray().tolist()
    assert calibrated_scores == sorted(calibrated_scores)

    clean_rows = [
        *((1, text) for text in (*EDGE_CASE_TEXTS, LONG_TEXT)),
        (None, prose(1)),
    ]
    toxic_rows = [(0, f"{LONG_TEXT} Z0TTEL gr0bn1k $narfed")]
    rows = [*((n, generate_text(n)) for n in range(400, 600)), *clean_rows, *toxic_rows]
    scored_rows = score_toxicity(
        with_conflicting_columns(documents(spark, rows), "score", "prediction"), model
    ).collect()
    assert len(scored_rows) == len(rows) and {row.features for row in scored_rows} == {
        "mine"
    }
    for row in scored_rows:
        assert 0 <= row.score <= 1 and row.predicted == (
            row.doc_id is not None and row.doc_id % 5 == 0
        )


@pytest.mark.parametrize(
    ("known", "score"), [([], 0.0), ([(1, 0)], 0.0), ([(1, 1), (2, 0)], 0.5)]
)
def test_falls_back_to_base_rate_with_too_few_labels(spark, known, score):
    docs = documents(spark, {1: "a", 2: None})
    model = fit_toxicity(docs, labels(spark, known))
    assert [row.score for row in score_toxicity(docs, model).collect()] == [score] * 2
    assert score_toxicity(docs.limit(0), model).isEmpty()
