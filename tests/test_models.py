"""Tests for attribution and statistical model edge cases that typical data does not cover."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import date, timedelta
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, conversion, create_df, collect_rows, session
from touchledger.attribution.by_channel import compute_shapley_credit
from touchledger.attribution.decay import compute_time_decay_credit
from touchledger.attribution.markov import compute_removal_effect_credit
from touchledger.audience import sketches
from touchledger.journeys.timing import estimate_conversion_lag_quantiles
from touchledger.learning.incrementality import incremental_orders
from touchledger.learning.logistic import compute_odds_ratio_credit
from touchledger.learning.propensity import build_labelled_sessions
from touchledger.learning.ridge import NotConvergedError, fit_ridge
from touchledger.learning.segments import segment_journeys
from touchledger.reporting.returns import reallocate_budget
from touchledger.runtime.scratch import materialize
from touchledger.sources.schemas import CONVERSIONS, COSTS, REPORT, SESSIONS


def create_journey_dfs(spark, *paths: str):
    """Create session and conversion DataFrames with one user per channel path.

    Each letter is a session on that channel, and a trailing "!" adds a conversion.
    """
    sessions, conversions = [], []
    for user_index, path in enumerate(paths):
        for step, channel in enumerate(path.rstrip("!")):
            sessions.append(
                session(
                    f"s{user_index}-{step}",
                    f"u{user_index}",
                    f"2025-01-01 10:00:{step:02}",
                    channel,
                )
            )
        if path.endswith("!"):
            conversions.append(
                conversion(f"c{user_index}", f"u{user_index}", "2025-01-01 11:00:00")
            )
    return create_df(spark, SESSIONS, sessions), create_df(
        spark, CONVERSIONS, conversions
    )


def test_shapley_credit_is_mean_marginal_contribution_over_all_permutations(spark):
    paths = ["A", "ABA", "BC", "CCCD", "ABCD", "BA"]
    expected = Counter()
    for permutation in permutations("ABCD"):
        coalition_values = [
            sum(set(path) <= set(permutation[:size]) for path in paths)
            for size in range(5)
        ]
        expected.update(
            {
                channel: (coalition_values[i + 1] - coalition_values[i]) / 24
                for i, channel in enumerate(permutation)
            }
        )
    credit = compute_shapley_credit(
        *create_journey_dfs(spark, *(f"{path}!" for path in paths))
    )
    assert_same_rows(credit.select("channel_name", "ihc"), expected.items())


def test_markov_removal_effect_is_zero_for_non_converting_channel(spark):
    inputs = create_journey_dfs(spark, "AB!", "ABA!", "B!", "ADD", "D", "C!", "C")
    effects = {
        row[0]: row[3:] for row in collect_rows(compute_removal_effect_credit(*inputs))
    }
    assert effects["D"] == (0.0, 0.0) and effects["C"][0] == pytest.approx(1 / 4)


def test_channels_get_no_credit_without_conversions(spark):
    inputs = create_journey_dfs(spark, "AB", "A")
    assert_same_rows(
        compute_removal_effect_credit(*inputs),
        [(channel, 0.0, 0.0, 0.0, 0.0) for channel in "AB"],
    )
    assert_same_rows(
        compute_odds_ratio_credit(*inputs),
        [(channel, 1.0, 0.0, 0.0) for channel in "AB"],
    )


def test_time_decay_is_numerically_stable_over_forty_years_of_weekly_sessions(spark):
    days = [str(date(1965, 1, 4) + timedelta(weeks=week)) for week in range(2100)]
    journey_sizes = [1, 261, 262, 802, 803, 1500, 2100]
    sessions = create_df(
        spark, SESSIONS, [session(day, "u", f"{day} 00:00:00") for day in days]
    )
    conversions = create_df(
        spark,
        CONVERSIONS,
        [conversion(f"c{n}", "u", f"{days[n - 1]} 00:00:01") for n in journey_sizes],
    )
    credit = dict(
        collect_rows(
            compute_time_decay_credit(sessions, conversions).select("date", "ihc")
        )
    )
    for step, day in enumerate(days):
        expected = sum(2**step / (2**size - 1) for size in journey_sizes if step < size)
        assert math.isclose(credit[day], expected, rel_tol=1e-12, abs_tol=1e-300), day


def test_lag_quantiles_stay_within_error_bound_for_high_volume_user(spark):
    rng = random.Random(0)
    session_times, conversion_times = (
        [int(86_399 * rng.random() ** 2) for _ in range(count)]
        for count in (3000, 6000)
    )

    def format_timestamp(second: int) -> str:
        return f"2025-01-01 {second // 3600:02}:{second // 60 % 60:02}:{second % 60:02}"

    sessions = create_df(
        spark,
        SESSIONS,
        [
            session(f"s{n}", "u", format_timestamp(second))
            for n, second in enumerate(session_times)
        ],
    )
    conversions = create_df(
        spark,
        CONVERSIONS,
        [
            conversion(f"c{n}", "u", format_timestamp(second))
            for n, second in enumerate(conversion_times)
        ],
    )
    time_diffs = np.subtract.outer(conversion_times, session_times)
    lags = time_diffs[time_diffs > 0]
    ((_, pair_count, *estimates),) = collect_rows(
        estimate_conversion_lag_quantiles(sessions, conversions)
    )
    assert pair_count == len(lags)
    for probability, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
        low, high = np.quantile(
            lags, [probability - 0.002, probability + 0.002], method="inverted_cdf"
        )
        assert low <= estimate <= high


def test_sketches_stay_within_error_bounds_at_high_cardinality(spark):
    row_id = F.col("id")
    on_first_channel = row_id < 200_000
    user_id = F.when(on_first_channel, row_id).otherwise(row_id - 80_000).cast("string")
    sessions = spark.range(400_000).select(
        F.when(row_id % 97 == 0, "robot").otherwise(user_id).alias("user_id"),
        F.when(on_first_channel, "A").otherwise("B").alias("channel_name"),
        F.lit("2025-01-01").alias("event_date"),
    )
    non_bot_fraction = 96 / 97
    reach = sketches.estimate_reach_by_period(
        sketches.build_daily_reach_sketches(sessions)
    ).collect()
    assert [row.users for row in reach] == pytest.approx(
        [200_000 * non_bot_fraction] * 6, rel=0.03
    )
    ((_, _, union_size, intersection_size),) = sketches.estimate_audience_overlap(
        sessions
    ).collect()
    assert (union_size, intersection_size) == pytest.approx(
        (320_000 * non_bot_fraction, 80_000 * non_bot_fraction**2), abs=0.03 * 320_000
    )
    heavy_hitters = sketches.heavy_users(sessions).collect()
    assert [(row.user_id, row.sessions) for row in heavy_hitters] == [
        ("robot", pytest.approx(200_000 / 97, abs=200))
    ] * 2


@pytest.mark.parametrize(
    ("channels", "proposed"),
    [
        ([("only", 10.0, 3.0)], [10.0]),
        ([("poor", 10.0, 1.0), ("rich", 10.0, 1e9)], [5.0, 15.0]),
        ([("a", 10.0, 20.0), ("b", 30.0, 60.0), ("free", 0.0, 5.0)], [10.0, 30.0]),
        ([("a", 100.0, 300.0), ("b", 100.0, 400.0)], [72.0, 128.0]),
    ],
)
def test_budget_reallocation_equalizes_marginal_returns_within_limits(
    spark, channels, proposed
):
    report = create_df(
        spark,
        REPORT,
        [(name, "2025-01-01", cost, 1.0, revenue) for name, cost, revenue in channels],
    )
    assert [
        row.proposed_cost for row in sorted(reallocate_budget(report).collect())
    ] == pytest.approx(proposed)


def test_high_dimensional_ridge_matches_closed_form_and_raises_if_not_converged(spark):
    rng = np.random.default_rng(0)
    design_matrix = rng.random((4, 5000))
    labels = rng.random(4)
    rows = [
        (label, list(enumerate(values)))
        for label, values in zip(labels.tolist(), design_matrix.tolist(), strict=True)
    ]
    schema = "label double, entries array<struct<position: int, value: double>>"
    training_df = materialize(spark.createDataFrame(rows, schema))
    centred = design_matrix - design_matrix.mean(axis=0)
    expected = centred.T @ np.linalg.solve(
        centred @ centred.T + np.eye(4), labels - labels.mean()
    )
    assert fit_ridge(training_df, 5000, 1.0)[0] == pytest.approx(
        expected, rel=1e-7, abs=1e-12
    )
    with pytest.raises(NotConvergedError):
        fit_ridge(training_df, 5000, 1.0, max_steps=1)


def test_fewer_than_five_distinct_feature_vectors_get_one_segment_each(spark):
    result = segment_journeys(
        *create_journey_dfs(spark, "AB!", "BABA!", "A!", "C!", "D")
    )
    segments = {
        row.conv_id: row.segment
        for row in result.journeys.collect()
        if row.distance == 0
    }
    assert segments["c0"] == segments["c1"]
    assert sorted(segments[conv_id] for conv_id in ("c1", "c2", "c3")) == [0, 1, 2]
    assert_same_rows(
        result.profiles.where(F.col("segment") == segments["c0"]).drop("segment"),
        [("A", 0.5), ("B", 0.5)],
    )


def test_propensity_features_do_not_leak_same_second_or_future_events(spark):
    base_sessions = [
        session("a", "u", "2025-01-01 10:00:00"),
        session("m", "u", "2025-01-02 10:00:00"),
    ]
    extra_sessions = [
        session("b", "u", "2025-01-02 10:00:00"),
        session("z", "u", "2025-01-03 10:00:00"),
    ]
    extra_conversions = [
        conversion("c1", "u", "2025-01-02 10:00:00"),
        conversion("c2", "u", "2025-01-09 10:00:00"),
    ]
    baseline, with_extra_events = (
        build_labelled_sessions(
            create_df(spark, SESSIONS, session_rows),
            create_df(spark, CONVERSIONS, conversion_rows),
        )
        .where("session_id = 'm'")
        .first()
        for session_rows, conversion_rows in (
            (base_sessions, []),
            (base_sessions + extra_sessions, extra_conversions),
        )
    )
    assert not baseline.converted
    assert with_extra_events.asDict() == {**baseline.asDict(), "converted": True}


def test_incrementality_recovers_known_effect_without_false_positives(spark):
    conversions_by_path = {"F": 10, "FP": 30, "FQ": 10}
    paths = [
        path + "!" * (i < conversion_count)
        for path, conversion_count in conversions_by_path.items()
        for i in range(100)
    ]
    sessions, conversions = create_journey_dfs(spark, *paths)
    costs = sessions.where("channel_name <> 'F'").select(
        "session_id", F.lit(2.0).alias("cost")
    )
    estimates = {
        row.channel_name: row
        for row in incremental_orders(sessions, costs, conversions).collect()
    }
    assert (
        estimates["P"].incremental_orders,
        estimates["P"].cost_per_incremental_order,
    ) == pytest.approx((20, 10))
    assert (
        estimates["Q"].incremental_low < 0 < estimates["Q"].incremental_high
        and estimates["P"].incremental_low > 0
    )
    assert (estimates["F"].incremental_orders, estimates["F"].unidentified_orders) == (
        0,
        50,
    )


@pytest.mark.parametrize(
    "order_days", [(28, 28), (1, 28)], ids=["after the visits", "at any time"]
)
def test_incrementality_finds_no_effect_when_conversions_are_independent_of_channels(
    spark, order_days
):
    rng = random.Random(0)
    session_rows = []
    conversion_rows = []
    for user_id in map(str, range(20_000)):
        for session_index in range(rng.randint(1, 4)):
            timestamp = f"2025-01-{rng.randint(1, 27):02} 10:00:00"
            session_rows.append(
                session(
                    f"{user_id}-{session_index}", user_id, timestamp, rng.choice("ABCD")
                )
            )
        if rng.random() < 0.2:
            conversion_rows.append(
                conversion(
                    user_id, user_id, f"2025-01-{rng.randint(*order_days):02} 12:00:00"
                )
            )
    estimates = incremental_orders(
        create_df(spark, SESSIONS, session_rows),
        COSTS.empty(spark),
        create_df(spark, CONVERSIONS, conversion_rows),
    )
    for row in estimates.collect():
        assert abs(row.incremental_orders) < min(
            3 * row.standard_error, 0.1 * row.orders
        )
