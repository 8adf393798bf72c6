"""Test the CRF tagger, regex-based secret detection and redaction. All credentials are synthetic."""

from __future__ import annotations

from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from touchledger.llm.crf import OUTSIDE, TAGS, LinearChainCRF
from touchledger.llm.secret_examples import generate_synthetic_examples
from touchledger.llm.secret_scan import (
    TAGGED,
    find_secrets,
    fit_secret_tagger,
    redact_secrets,
)


def compute_path_scores(
    model: LinearChainCRF, emissions: np.ndarray
) -> dict[tuple, float]:
    return {
        path: emissions[range(len(path)), path].sum()
        + sum(model.transitions[transition] for transition in pairwise((0, *path, 0)))
        for path in product(TAGS, repeat=len(emissions))
    }


@pytest.mark.parametrize("seed", range(20))
def test_viterbi_and_forward_backward_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    model = LinearChainCRF(np.zeros((0, 3)), rng.normal(size=(3, 3)))
    emissions = rng.normal(size=(7, 3))
    emissions[:, OUTSIDE] += rng.choice([0, 0, 3, 9], 7)
    scores = compute_path_scores(model, emissions)
    assert tuple(model.decode(emissions)) == max(scores, key=scores.get)
    path_weights = np.exp(list(scores.values()))
    assert model.marginals(emissions[None])[0][0] == pytest.approx(
        np.average(np.eye(3)[list(scores)], 0, path_weights)
    )


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_secret_tagger(
        generate_synthetic_examples(documents(spark, {n: prose(n) for n in range(200)}))
    )


def test_reports_all_regex_matches_with_code_point_offsets(spark, tagger):
    samples = [
        "😀 é API_KEY\" : 'abc.DEF-1' token=short secret:secret:abcdef token:token:abcdef",
        "ſecret=abcdefg toKen=abcdefg passwd =" + "0f" * 12,
        "AKIA" + "A1" * 8 + " AKIA" + "B" * 15 + " " + "a" * 23 + " z" + "9" * 24,
        LONG_TEXT + " apikey=abcdef",
    ]
    rows = [*enumerate([*EDGE_CASE_TEXTS, *samples]), (None, samples[0]), (0, None)]
    actual = find_secrets(
        with_conflicting_columns(documents(spark, rows), "secrets"), tagger
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert [
            tuple(span) for span in row.secrets if span.kind != TAGGED
        ] == brute_force.find_secrets_by_regex(row.text)
        assert (row.redacted == row.text) == (not row.secrets)


def test_reports_full_assignment_but_redacts_only_value(spark, tagger):
    (row,) = find_secrets(
        documents(spark, {1: "é token = '" + "0f" * 12 + "'"}), tagger
    ).collect()
    assert [tuple(span) for span in row.findings] == [
        ("assign", 2, 35),
        ("hex", 11, 35),
    ]
    assert row.redacted == "é token = '<SECRET>'"


def test_tagger_has_high_precision_and_recall_on_held_out_data(spark, tagger):
    held_out_df = generate_synthetic_examples(
        documents(spark, {n: prose(n) for n in range(500, 600)}), examples=600, seed=1
    )
    n_expected = n_predicted = n_correct = 0
    for row in find_secrets(held_out_df, tagger).collect():
        expected = {
            offset for span in row.spans for offset in range(span.start, span.end)
        }
        predicted = {
            offset for span in row.secrets for offset in range(span.start, span.end)
        }
        n_expected = n_expected + len(expected)
        n_predicted = n_predicted + len(predicted)
        n_correct = n_correct + len(expected & predicted)
    assert n_correct > 0.97 * n_expected and n_correct > 0.97 * n_predicted


def test_redacts_secrets_missed_by_regex_and_preserves_non_secrets(spark, tagger):
    expected_by_input = {
        "é use ghp_a8Kd93jfKd8s7Hs6Gd5fD4s3A2q1W0e9R8t7 here": "é use <SECRET> here",
        "log in with pwd: hunter22 today": "log in with pwd: <SECRET> today",
        'token = "' + "0a1b" * 10 + '"': 'token = "<SECRET>"',
        "mail bo.12@mail7.example.com or 10.0.12.7": "mail bo.12@mail7.example.com or 10.0.12.7",
        None: None,
    }
    docs = with_conflicting_columns(
        documents(spark, enumerate(expected_by_input)), "redacted"
    )
    docs = docs.selectExpr("*", "length(text) AS n_chars")
    redacted_df = redact_secrets(docs, tagger)
    assert redacted_df.dtypes == docs.dtypes
    expected = [
        (text, text and len(text), "mine") for text in expected_by_input.values()
    ]
    assert_same_rows(redacted_df.select("text", "n_chars", "redacted"), expected)


def test_fits_tagger_on_empty_input(spark):
    docs = documents(spark, [])
    assert find_secrets(
        docs, fit_secret_tagger(generate_synthetic_examples(docs, examples=50))
    ).isEmpty()
