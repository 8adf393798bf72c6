"""Coverage checks for spend and revenue that cannot be attributed.

Whether a journey exists depends only on a user's first session and last order, so no journeys are built here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.functions.metrics import sum_columns
from touchledger.functions.times import (
    with_conversion_timestamp,
    with_session_timestamp,
)
from touchledger.operators.skew import salted_join

BUCKETS = (
    "cost_without_session",
    "cost_invalid_time",
    "cost_credited",
    "cost_uncredited",
    "revenue_invalid_time",
    "revenue_credited",
    "revenue_uncredited",
)


def _with_uncredited_reason(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Add a `reason` column explaining why a conversion has no journey, or null if it has one."""
    first_sessions = (
        with_session_timestamp(sessions)
        .groupBy("user_id")
        .agg(F.min("at").alias("first_at"))
    )
    known_users = first_sessions.withColumn("known", F.lit(True))
    reason = (
        F.when(F.col("at").isNull(), "invalid_time")
        .when(F.col("known").isNull(), "unknown_user")
        .when(F.col("first_at").isNull(), "no_valid_session")
        .when(F.col("first_at") >= F.col("at"), "no_earlier_session")
    )
    return salted_join(
        with_conversion_timestamp(conversions), known_users, ["user_id"], "left"
    ).withColumn("reason", reason)


def find_uncredited_conversions(
    sessions: DataFrame, conversions: DataFrame
) -> DataFrame:
    """Return the conversions that have no journey, with the reason. Their revenue appears in no report."""
    with_reason = _with_uncredited_reason(sessions, conversions)
    return with_reason.where(F.col("reason").isNotNull()).select(
        "conv_id", "user_id", "revenue", "reason"
    )


def reconcile(
    sessions: DataFrame, costs: DataFrame, conversions: DataFrame
) -> DataFrame:
    """Assign each cost row and conversion to one of `BUCKETS` and aggregate by bucket, including empty buckets."""
    last_orders = (
        with_conversion_timestamp(conversions)
        .groupBy("user_id")
        .agg(F.max("at").alias("last_order_at"))
    )
    timestamped_sessions = with_session_timestamp(sessions).select(
        "session_id", "user_id", "at"
    )
    session_bucket = (
        F.when(F.col("at").isNull(), "cost_invalid_time")
        .when(F.col("at") < F.col("last_order_at"), "cost_credited")
        .otherwise("cost_uncredited")
    )
    with_last_order = salted_join(
        timestamped_sessions, last_orders, ["user_id"], "left"
    )
    spend = costs.join(
        with_last_order.select("session_id", session_bucket.alias("bucket")),
        "session_id",
        "left",
    ).select(F.coalesce("bucket", F.lit("cost_without_session")), F.lit(1), "cost")
    revenue_bucket = (
        F.when(F.col("reason").isNull(), "revenue_credited")
        .when(F.col("reason") == "invalid_time", "revenue_invalid_time")
        .otherwise("revenue_uncredited")
    )
    revenue = _with_uncredited_reason(sessions, conversions).select(
        revenue_bucket, F.lit(1), "revenue"
    )
    single_row = sessions.sparkSession.range(1, numPartitions=1)
    empty_buckets = single_row.select(
        F.explode(F.lit(list(BUCKETS))), F.lit(0), F.lit(0.0)
    )
    entries = (
        spend.union(revenue).union(empty_buckets).toDF("bucket", "row_count", "amount")
    )
    return entries.groupBy("bucket").agg(*sum_columns("row_count", "amount"))
