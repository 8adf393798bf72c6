"""Timing metrics: gaps between consecutive sessions and session-to-conversion lag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchledger.functions.times import with_session_timestamp, filter_valid_timestamps
from touchledger.journeys.mix import compute_channel_mix
from touchledger.journeys.timeline import Timeline
from touchledger.operators.ordered import (
    EARLIER,
    OVERALL,
    OrderedGroups,
    with_row_number,
)
from touchledger.operators.quantiles import weighted_quantiles
from touchledger.operators.skew import SkewedGroups, shuffle_join
from touchledger.runtime.scratch import materialize

LAG_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def aggregate_channel_transitions(sessions: DataFrame) -> DataFrame:
    """Return the count, distinct users, probability and median gap for each pair of consecutive session channels."""
    valid_df = filter_valid_timestamps(with_session_timestamp(sessions))
    user_sessions = OrderedGroups.of(
        valid_df,
        ["user_id"],
        ["at", "session_id"],
        SkewedGroups.find(sessions, ["user_id"]),
    )
    transitions_df = materialize(
        user_sessions.annotate(
            previous=EARLIER.max(F.struct("at", "session_id", "channel_name"))
        )
        .rows.where(F.col("previous").isNotNull())
        .select(
            F.col("previous.channel_name").alias("from_channel"),
            F.col("channel_name").alias("to_channel"),
            "user_id",
            (F.col("at") - F.col("previous.at")).alias("gap"),
        )
    )
    group_keys = ["from_channel", "to_channel"]
    weighted_df = transitions_df.withColumn("transitions", F.lit(1))
    gaps_df = weighted_quantiles(
        weighted_df, group_keys, "gap", "transitions", {"median_gap_seconds": 0.5}
    )
    user_counts_df = transitions_df.groupBy(*group_keys).agg(
        F.count_distinct("user_id").alias("users")
    )
    probability = F.col("transitions") / F.sum("transitions").over(
        Window.partitionBy("from_channel")
    )
    return gaps_df.join(user_counts_df, group_keys).select(
        *group_keys,
        "transitions",
        "users",
        probability.alias("probability"),
        "median_gap_seconds",
    )


def estimate_conversion_lag_quantiles(
    sessions: DataFrame, conversions: DataFrame, rank_error: float = 0.005
) -> DataFrame:
    """Estimate per-channel quantiles of the lag from a session to each order whose journey contains it.

    Every session-order pair is counted, but as in a quantile sketch, long sorted sequences are split into buckets, each
    represented by its midpoint weighted by the bucket size. This applies to a channel's sessions in a journey and to a
    user's orders, so even a user with millions of both yields a bounded number of lags. Results are exact for typical
    users, and the worst-case rank error for quantiles at or above the median is `rank_error`.
    """
    group_keys = ["user_id", "channel_name"]
    timeline = Timeline.of(sessions, conversions)
    mix_df = materialize(
        compute_channel_mix(timeline, "at").select(
            *group_keys, "order_no", "at", "touches"
        )
    )

    # Orders share a bucket only if their touch counts differ by less than a factor of two. Their error is then
    # amplified by at most 3x, which leaves a third of the error budget for the sessions.
    bands = OrderedGroups.of(
        mix_df.withColumn("band", F.floor(F.log2("touches"))),
        [*group_keys, "band"],
        ["order_no"],
    )
    ranked_orders = bands.annotate(place=EARLIER.count(), alike=OVERALL.count())
    stride = _max_bucket_size("alike", rank_error / 5)
    midpoint, order_weight = _bucket_midpoint_and_size(
        F.col("place") - F.col("place") % stride, stride, "alike"
    )
    sampled_orders_df = ranked_orders.rows.where(F.col("place") == midpoint).withColumn(
        "orders", order_weight
    )

    stride = _max_bucket_size("touches", rank_error / 3)
    midpoint, session_weight = _bucket_midpoint_and_size(
        F.col("start"), stride, "touches"
    )
    samples_df = sampled_orders_df.withColumn(
        "start", F.explode(F.sequence(F.lit(0), F.col("touches") - 1, stride))
    ).select(
        *group_keys,
        (midpoint + 1).alias("touch_no"),
        "at",
        (F.col("orders") * session_weight).alias("weight"),
    )
    valid_sessions_df = filter_valid_timestamps(with_session_timestamp(sessions))
    numbered_sessions_df = with_row_number(
        valid_sessions_df, "touch_no", ["at", "session_id"], by=group_keys
    )
    touches_df = numbered_sessions_df.select(
        *group_keys, "touch_no", F.col("at").alias("touch_at")
    )
    lags_df = shuffle_join(
        samples_df, touches_df, [*group_keys, "touch_no"]
    ).withColumn("lag", F.col("at") - F.col("touch_at"))

    quantiles_df = weighted_quantiles(
        lags_df, ["channel_name"], "lag", "weight", LAG_QUANTILES
    ).drop("weight")
    return (
        mix_df.groupBy("channel_name")
        .agg(F.sum("touches").alias("pairs"))
        .join(quantiles_df, "channel_name")
    )


def _max_bucket_size(count_column: str, rank_error: float) -> Column:
    """Return the largest bucket size that keeps every row within `rank_error * count_column` ranks of the midpoint."""
    return 2 * F.floor(rank_error * F.col(count_column)) + 1


def _bucket_midpoint_and_size(
    start: Column, stride: Column, count_column: str
) -> tuple[Column, Column]:
    """Return the midpoint index and size of the bucket that begins at the zero-based index `start`."""
    bucket_size = F.least(stride, F.col(count_column) - start)
    return start + F.floor((bucket_size - 1) / 2), bucket_size
