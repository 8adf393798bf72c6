"""Breakdowns of spend and credit by order date, engagement, cohort and attribution model."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchledger.functions.metrics import (
    sum_credit,
    total,
    sum_columns,
    with_efficiency_metrics,
)
from touchledger.functions.times import (
    with_conversion_timestamp,
    with_session_timestamp,
    to_utc_date,
    filter_valid_timestamps,
)
from touchledger.journeys.mix import compute_channel_mix, equal_share
from touchledger.journeys.timeline import Timeline
from touchledger.operators.skew import salted_join
from touchledger.reporting.daily import costed_sessions, build_touchpoints
from touchledger.runtime.scratch import materialize


def credit_by_order_date(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Aggregate equal-split credit by order date, order type (first or repeat) and channel."""
    order_type = F.when(F.col("order_no") == 1, "first").otherwise("repeat")
    return (
        compute_channel_mix(Timeline.of(sessions, conversions), "conv_date")
        .withColumn("ihc", equal_share())
        .groupBy("conv_date", order_type.alias("order_type"), "channel_name")
        .agg(F.count("*").alias("journeys"), *sum_credit())
    )


def engagement_cube(ledger: DataFrame) -> DataFrame:
    """Aggregate a session ledger by every combination of channel and the three engagement flags.

    A flag is true only if it equals 1. Sessions are pre-aggregated to the finest grain before the cube is computed.
    """
    flags = {
        "holder": "holder_engagement",
        "closer": "closer_engagement",
        "impression": "impression_interaction",
    }
    measures = ("sessions", "cost", "ihc", "ihc_revenue")
    pre_aggregated = (
        ledger.withColumns(
            {
                "sessions": F.lit(1),
                **{name: F.col(source_col) == 1 for name, source_col in flags.items()},
            }
        )
        .groupBy("channel_name", *flags)
        .agg(*sum_columns(*measures))
    )
    return with_efficiency_metrics(
        pre_aggregated.cube("channel_name", *flags).agg(*sum_columns(*measures))
    )


def compare_with_equal_split(
    sessions: DataFrame, conversions: DataFrame, weights: DataFrame
) -> DataFrame:
    """Compare each channel's credit from `weights` with its equal-split credit, for conversions that have both."""
    stored_credit = (
        build_touchpoints(sessions, conversions, weights)
        .groupBy("conv_id", "channel_name", "revenue")
        .agg(F.sum("ihc").alias("stored"))
    )
    channel_mix = compute_channel_mix(Timeline.of(sessions, conversions))
    equal_credit = channel_mix.select(
        "conv_id", "channel_name", "revenue", equal_share().alias("equal")
    )
    conversion_window = Window.partitionBy("conv_id")
    models = ("stored", "equal")
    return (
        stored_credit.unionByName(equal_credit, allowMissingColumns=True)
        .withColumn(
            "has_both",
            F.least(*(F.count(model).over(conversion_window) for model in models)) > 0,
        )
        .where("has_both")
        .groupBy("channel_name")
        .agg(
            *(total(model).alias(f"{model}_ihc") for model in models),
            *(
                total(F.col(model) * F.col("revenue")).alias(f"{model}_revenue")
                for model in models
            ),
        )
    )


def cohort_payback(
    sessions: DataFrame, costs: DataFrame, conversions: DataFrame
) -> DataFrame:
    """Compute cumulative cost and revenue by week for each acquisition cohort.

    A cohort is defined by the channel and week (starting Monday) of a user's first session. Later sessions
    count regardless of channel, as do orders placed strictly after that first session.
    """
    week = F.trunc(to_utc_date(F.col("at")), "week").alias("week")
    user_weeks = materialize(
        costed_sessions(
            filter_valid_timestamps(with_session_timestamp(sessions)), costs
        )
        .groupBy("user_id", week)
        .agg(
            *sum_columns("cost"),
            F.min(F.struct("at", "session_id", "channel_name")).alias("first"),
        )
    )
    user_cohorts = user_weeks.groupBy("user_id").agg(
        F.min("first").alias("first"), F.min("week").alias("cohort_week")
    )
    orders = with_conversion_timestamp(conversions).select(
        "user_id", week, "conv_id", "at", "revenue"
    )
    activity = user_weeks.drop("first").unionByName(orders, allowMissingColumns=True)
    is_order = F.col("conv_id").isNotNull()
    weekly_totals = (
        salted_join(activity, user_cohorts, ["user_id"])
        .where(~is_order | (F.col("at") > F.col("first.at")))
        .withColumn("week_no", (F.datediff("week", "cohort_week") / 7).cast("int"))
        .groupBy("first.channel_name", "cohort_week", "week_no")
        .agg(
            F.count_if(~is_order).alias("visitors"),
            F.count_distinct(F.when(is_order, F.col("user_id"))).alias("buyers"),
            *sum_columns("cost", "revenue"),
        )
    )
    cumulative_window = Window.partitionBy("channel_name", "cohort_week").orderBy(
        "week_no"
    )
    return weekly_totals.select(
        "channel_name",
        "cohort_week",
        "week_no",
        F.first("visitors").over(cumulative_window).alias("cohort_users"),
        "buyers",
        F.sum("cost").over(cumulative_window).alias("total_cost"),
        F.sum("revenue").over(cumulative_window).alias("total_revenue"),
    )
