"""Tests for assigning sessions to journeys and for numbering and flagging journey steps."""

from __future__ import annotations

import pytest

from tests.small_shop import EQUAL_REPORT, EQUAL_WEIGHTS
from tests.support import assert_same_rows, conversion, create_df, collect_rows, session
from touchledger.attribution.equal import compute_equal_weights
from touchledger.functions.metrics import with_efficiency_metrics
from touchledger.functions.times import with_session_timestamp
from touchledger.journeys.build import JOURNEY_COLUMNS, customer_journeys
from touchledger.reporting.daily import build_channel_report, equal_split_report
from touchledger.sources.schemas import CONVERSIONS, COSTS, SESSIONS, WEIGHTS


def test_journey_includes_all_prior_sessions_and_flags_latest(shop):
    shared_sessions = {
        "e1": ("2023-09-01 09:00:00", "Email", 1, 0),
        "e2": ("2023-09-02 10:00:00", "Search", 0, 0),
        "e3": ("2023-09-02 10:00:00", "Email", 0, 2),
    }
    assert_same_rows(
        customer_journeys(shop.sessions, shop.conversions),
        [
            ("k1", "e1", *shared_sessions["e1"], 0, 0, 1),
            ("k1", "e2", *shared_sessions["e2"], 1, 0, 2),
            ("k1", "e3", *shared_sessions["e3"], 0, -1, 3),
            ("k2", "e1", *shared_sessions["e1"], 0, 0, 1),
            ("k2", "e2", *shared_sessions["e2"], 0, 0, 2),
            ("k2", "e3", *shared_sessions["e3"], 0, -1, 3),
            ("k2", "e4", "2023-09-02 12:00:00", "Search", 0, 0, 1, 0, 4),
        ],
    )


def test_empty_journeys_have_all_columns(shop):
    journeys = customer_journeys(shop.sessions, shop.conversions.limit(0))
    assert journeys.columns == [*JOURNEY_COLUMNS, "step_no"]
    assert journeys.isEmpty()


def test_equal_weights_are_reciprocal_of_journey_size(shop):
    assert_same_rows(
        compute_equal_weights(shop.sessions, shop.conversions), EQUAL_WEIGHTS
    )


def test_report_is_identical_with_and_without_precomputed_weights(spark, shop):
    inputs = (shop.sessions, shop.costs, shop.conversions)
    assert_same_rows(with_efficiency_metrics(equal_split_report(*inputs)), EQUAL_REPORT)
    assert_same_rows(
        with_efficiency_metrics(
            build_channel_report(*inputs, create_df(spark, WEIGHTS, EQUAL_WEIGHTS))
        ),
        EQUAL_REPORT,
    )


def test_post_conversion_session_adds_cost_but_no_credit(spark):
    session_rows = [
        session("early", "u", "2024-05-05 08:00:00"),
        session("late", "u", "2024-05-05 20:00:00"),
    ]
    report = equal_split_report(
        create_df(spark, SESSIONS, session_rows),
        create_df(spark, COSTS, [("early", 3.0), ("late", 5.0)]),
        create_df(
            spark, CONVERSIONS, [conversion("c", "u", "2024-05-05 09:00:00", 24.0)]
        ),
    )
    assert collect_rows(report) == [("Email", "2024-05-05", 8.0, 1.0, 24.0)]


def test_only_valid_timestamps_are_parsed(spark):
    expected = {
        "1970-01-01 00:00:00": 0,
        "1969-12-31 23:59:59": -1,
        "2024-02-29 12:00:00": 1_709_208_000,
        "2023-02-29 12:00:00": None,
        "2024-2-09 12:00:00": None,
        "2024-02-09 24:00:00": None,
        "2024-02-09 12:00": None,
        "2024-02-09\n 12:00:00": None,
    }
    sessions = create_df(
        spark, SESSIONS, [session(timestamp, "u", timestamp) for timestamp in expected]
    )
    assert (
        dict(collect_rows(with_session_timestamp(sessions).select("session_id", "at")))
        == expected
    )
