"""Holdout tests, in which a random subset of an audience is withheld from one channel for a fixed period.

A test is identified by its channel, start and end. Assignments containing nulls are ignored, as are sessions and
conversions without a valid timestamp. Users are deduplicated per test, and count in neither arm if assigned to both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.functions.metrics import or_zero, total, sum_columns
from touchledger.functions.times import (
    SECONDS_PER_DAY,
    with_conversion_timestamp,
    with_session_timestamp,
    filter_valid_timestamps,
)
from touchledger.journeys.timeline import Timeline
from touchledger.operators.skew import salted_join
from touchledger.runtime.scratch import materialize

TEST_KEY = ["channel_name", "starts_at", "ends_at"]
_MEMBER_KEY = [*TEST_KEY, "user_id"]


def audit_holdout_assignments(
    assignments: DataFrame,
    sessions: DataFrame,
    conversions: DataFrame,
    prior_days: int = 28,
) -> DataFrame:
    """Return the size, number of exposed users and pre-test orders per user for both arms of each test.

    The arms' pre-test orders per user should differ by no more than about twice `prior_standard_error`.
    """
    members = _deduplicate_assignments(assignments)
    valid_sessions = filter_valid_timestamps(with_session_timestamp(sessions)).select(
        "user_id", "channel_name", "at"
    )
    exposures = salted_join(valid_sessions, members, ["user_id", "channel_name"]).where(
        _is_in_test_period()
    )
    exposures = exposures.select(*_MEMBER_KEY, F.lit(True).alias("met")).distinct()
    age_micros = F.unix_micros("starts_at") - F.col("at") * 1_000_000
    orders = filter_valid_timestamps(with_conversion_timestamp(conversions)).select(
        "user_id", "at"
    )
    prior_orders = salted_join(orders, members, ["user_id"]).where(
        age_micros.between(1, prior_days * SECONDS_PER_DAY * 1_000_000)
    )
    member_stats = members.join(exposures, _MEMBER_KEY, "left").join(
        prior_orders.groupBy(*_MEMBER_KEY).count(), _MEMBER_KEY, "left"
    )

    is_served = ~F.col("withheld")
    is_withheld = F.col("withheld")
    prior_order_count = or_zero("count")
    return member_stats.groupBy(*TEST_KEY).agg(
        F.count_if(is_served).alias("served_users"),
        F.count_if(is_withheld).alias("withheld_users"),
        F.count_if(is_withheld.isNull()).alias("conflicting_users"),
        F.count_if(is_served & F.col("met")).alias("reached_users"),
        F.count_if(is_withheld & F.col("met")).alias("leaked_users"),
        F.avg(F.when(is_served, prior_order_count)).alias("served_prior"),
        F.avg(F.when(is_withheld, prior_order_count)).alias("withheld_prior"),
        _standard_error_of_difference(prior_order_count).alias("prior_standard_error"),
    )


def compute_holdout_lift(
    assignments: DataFrame, sessions: DataFrame, conversions: DataFrame
) -> DataFrame:
    """Return the channel's incremental and attributed orders for each test with at least two users per arm.

    `lift` is the served arm's orders during the test minus those expected at the withheld arm's rate, and is reported
    with a `standard_error`. `credit` is the channel's equal-split attribution of the served arm's orders.
    """
    members = _deduplicate_assignments(assignments).where(F.col("withheld").isNotNull())
    timeline = Timeline.of(sessions, conversions)
    orders = materialize(
        timeline.with_journey_sizes()
        .conversions()
        .select("conv_id", "user_id", "at", "sessions")
    )
    test_orders = salted_join(
        orders.withColumnRenamed("sessions", "journey"), members, ["user_id"]
    ).where(_is_in_test_period())
    # With the timeline keyed by user and channel, the sessions before an order are its touchpoints in that channel.
    channel_timeline = Timeline.of_timed(
        with_session_timestamp(sessions),
        materialize(test_orders),
        ["user_id", "channel_name"],
        timeline,
    )
    outcomes = channel_timeline.with_journey_sizes().conversions().groupBy(*_MEMBER_KEY)
    outcomes = outcomes.agg(
        F.count("*").alias("orders"),
        total(F.try_divide("sessions", "journey")).alias("credit"),
    )

    is_served = ~F.col("withheld")
    is_withheld = F.col("withheld")
    test_stats = members.join(outcomes, _MEMBER_KEY, "left").groupBy(*TEST_KEY)
    test_stats = test_stats.agg(
        F.count_if(is_served).alias("served_users"),
        F.count_if(is_withheld).alias("withheld_users"),
        total("orders", where=is_served).alias("served_orders"),
        total("orders", where=is_withheld).alias("withheld_orders"),
        total("credit", where=is_served).alias("credit"),
        (
            F.count_if(is_served) * _standard_error_of_difference(or_zero("orders"))
        ).alias("standard_error"),
    )
    lift = F.expr(
        "served_orders - withheld_orders * try_divide(served_users, withheld_users)"
    )
    return test_stats.where(F.least("served_users", "withheld_users") >= 2).withColumn(
        "lift", lift
    )


def calibrate_report(report: DataFrame, lifts: DataFrame) -> DataFrame:
    """Scale each channel's credit by the ratio of total lift to total credit across its tests, floored at 0.

    A channel with no tests, or no credit in its tests, gets a null `factor` and is left unscaled.
    """
    factors = (
        lifts.groupBy("channel_name")
        .agg(*sum_columns("lift", "credit"))
        .where(F.col("credit") > 0)
    )
    factors = factors.select(
        "channel_name",
        F.greatest(F.try_divide("lift", "credit"), F.lit(0.0)).alias("factor"),
    )
    factor = F.coalesce("factor", F.lit(1.0))
    calibrated_columns = {
        "calibrated_ihc": F.col("ihc") * factor,
        "calibrated_revenue": F.col("ihc_revenue") * factor,
    }
    return report.join(factors, "channel_name", "left").withColumns(calibrated_columns)


def _deduplicate_assignments(assignments: DataFrame) -> DataFrame:
    """Materialize one row per test and user, with `withheld` set to null for users assigned to both arms."""
    arm = F.when(F.min("withheld") == F.max("withheld"), F.min("withheld"))
    return materialize(
        assignments.dropna().groupBy(*_MEMBER_KEY).agg(arm.alias("withheld"))
    )


def _is_in_test_period() -> Column:
    event_time = F.timestamp_seconds("at")
    return (event_time >= F.col("starts_at")) & (event_time < F.col("ends_at"))


def _standard_error_of_difference(value: Column) -> Column:
    """Return the standard error of the difference in arm means, or null if an arm has fewer than two users."""
    arms = (F.col("withheld"), ~F.col("withheld"))
    return F.sqrt(
        sum(
            F.try_divide(F.var_samp(F.when(arm, value)), F.count_if(arm))
            for arm in arms
        )
    )
