"""The daily channel report: spend and attributed credit per channel and day.

The report has one row per channel and raw date string with at least one session. Spend covers all sessions,
credited or not. Credit is aggregated before it is joined to spend, so the cost of a session that appears in
several journeys is counted only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.attribution.equal import (
    aggregate_daily_credit,
    compute_equal_session_credit,
)
from touchledger.functions.metrics import sum_credit, or_zero, sum_columns
from touchledger.operators.sieve import may_be_among
from touchledger.operators.skew import SkewedGroups, salted_join

CHANNEL_DAY_KEY = ["channel_name", "date"]


def costed_sessions(sessions: DataFrame, costs: DataFrame) -> DataFrame:
    """Add `cost` to each session, defaulting to 0 if missing or null. Costs with no matching session are ignored."""
    return sessions.join(costs, "session_id", "left").withColumn(
        "cost", or_zero("cost")
    )


def sum_by_channel_day(sessions: DataFrame, *columns: str) -> DataFrame:
    return sessions.groupBy("channel_name", F.col("event_date").alias("date")).agg(
        *sum_columns(*columns)
    )


def get_channel_days(sessions: DataFrame) -> DataFrame:
    """Return the distinct report keys (`channel_name`, `date`) of the sessions."""
    return sessions.select("channel_name", F.col("event_date").alias("date")).distinct()


def filter_sessions_by_channel_days(
    sessions: DataFrame, channel_days: DataFrame
) -> DataFrame:
    """Filter sessions to `channel_days`, which should be materialized so that the optimizer knows its size."""
    filter_keys = channel_days.withColumnRenamed("date", "event_date")
    return sessions.join(filter_keys, ["channel_name", "event_date"], "left_semi")


def daily_spend(sessions: DataFrame, costs: DataFrame) -> DataFrame:
    return sum_by_channel_day(costed_sessions(sessions, costs), "cost")


def channel_spend(sessions: DataFrame, costs: DataFrame) -> DataFrame:
    return (
        costed_sessions(sessions, costs)
        .groupBy("channel_name")
        .agg(*sum_columns("cost"))
    )


def with_credit(spend: DataFrame, credit: DataFrame, join_keys: list[str]) -> DataFrame:
    """Left join `credit` onto `spend`, filling missing credit values with 0."""
    measures = [name for name in credit.columns if name not in join_keys]
    return spend.join(credit, join_keys, "left").withColumns(
        {name: or_zero(name) for name in measures}
    )


def _with_revenue(
    weights: DataFrame,
    conversions: DataFrame,
    skewed_journeys: SkewedGroups | None = None,
) -> DataFrame:
    return salted_join(
        weights,
        conversions.select("conv_id", "revenue"),
        ["conv_id"],
        heavy=skewed_journeys,
    )


def build_touchpoints(
    sessions: DataFrame, conversions: DataFrame, weights: DataFrame
) -> DataFrame:
    """Return each weight that has a matching session and conversion, with its channel, date and revenue."""
    session_days = sessions.select(
        "session_id", "channel_name", F.col("event_date").alias("date")
    )
    skewed_sessions = SkewedGroups.find(weights, ["session_id"])
    touchpoints = salted_join(
        _with_revenue(weights, conversions),
        session_days,
        ["session_id"],
        heavy=skewed_sessions,
    )
    ihc_revenue = (F.col("ihc") * F.col("revenue")).alias("ihc_revenue")
    return touchpoints.select(
        "conv_id", "session_id", *CHANNEL_DAY_KEY, "revenue", "ihc", ihc_revenue
    )


def build_session_ledger(
    sessions: DataFrame,
    costs: DataFrame,
    conversions: DataFrame,
    weights: DataFrame,
    skewed_journeys: SkewedGroups | None = None,
) -> DataFrame:
    """Add `cost` and the total `ihc` and `ihc_revenue` from `weights` to every session.

    Both joins use the session id as the join key, so the sessions are shuffled once. Passing `skewed_journeys`,
    the skewed `conv_id` groups in `weights`, avoids an extra scan of the weights.
    """
    credit = (
        _with_revenue(weights, conversions, skewed_journeys)
        .groupBy("session_id")
        .agg(*sum_credit())
    )
    return with_credit(costed_sessions(sessions, costs), credit, ["session_id"])


def build_channel_report(
    sessions: DataFrame,
    costs: DataFrame,
    conversions: DataFrame,
    weights: DataFrame,
    skewed_journeys: SkewedGroups | None = None,
) -> DataFrame:
    """Build the report from any model's weights, ignoring weights with no matching session or conversion."""
    ledger = build_session_ledger(
        sessions, costs, conversions, weights, skewed_journeys
    )
    return sum_by_channel_day(ledger, "cost", "ihc", "ihc_revenue")


def build_report_for_days(
    channel_days: DataFrame,
    sessions: DataFrame,
    costs: DataFrame,
    conversions: DataFrame,
    weights: DataFrame,
    session_versions: DataFrame | None = None,
    skewed_journeys: SkewedGroups | None = None,
) -> DataFrame:
    """Build the report rows for `channel_days`, which should be materialized.

    Unless those days cover most sessions, the inputs are prefiltered by session id before any join. The prefilter is
    built from `session_versions` if given, which can be any superset of `sessions` that is cheaper to read.
    """
    versions = sessions if session_versions is None else session_versions
    prefilter = may_be_among(
        filter_sessions_by_channel_days(versions, channel_days),
        "session_id",
        out_of=versions,
    )
    sessions, costs, weights = (
        df.where(prefilter) for df in (sessions, costs, weights)
    )
    return build_channel_report(
        filter_sessions_by_channel_days(sessions, channel_days),
        costs,
        conversions,
        weights,
        skewed_journeys,
    )


def build_equal_split_ledger(
    sessions: DataFrame, costs: DataFrame, conversions: DataFrame
) -> DataFrame:
    """Like `build_session_ledger`, but use equal-split credit instead of weights and add a `journeys` count."""
    credit = compute_equal_session_credit(sessions, conversions).select(
        "session_id", "journeys", "ihc", "ihc_revenue"
    )
    return with_credit(costed_sessions(sessions, costs), credit, ["session_id"])


def equal_split_report(
    sessions: DataFrame, costs: DataFrame, conversions: DataFrame
) -> DataFrame:
    """Build the equal-split report directly from the inputs, in time linear in their size."""
    credit = aggregate_daily_credit(compute_equal_session_credit(sessions, conversions))
    return with_credit(daily_spend(sessions, costs), credit, CHANNEL_DAY_KEY)
