"""Incremental orders per channel, estimated by comparing exposed users with users who saw only their other channels.

See Dalessandro et al., "Causally Motivated Attribution for Online Advertising" (2012).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.functions.metrics import total, sum_columns
from touchledger.functions.times import (
    with_conversion_timestamp,
    with_session_timestamp,
    filter_valid_timestamps,
)
from touchledger.reporting.daily import channel_spend
from touchledger.runtime.scratch import materialize


def incremental_orders(
    sessions: DataFrame, costs: DataFrame, conversions: DataFrame, z: float = 1.96
) -> DataFrame:
    """Estimate each channel's incremental orders, with a confidence interval of +/- `z` standard errors.

    A user's control group is the users exposed to the same channel set minus the channel in question. There is no
    control group if the user has no other channel, or if nobody has exactly the remaining set. Such users' orders are
    reported as `unidentified_orders` and excluded from both the estimate and its interval.

    Full user histories are compared, because paths truncated at an order would be shorter for converters. The estimate
    is still observational: high-intent users and past buyers see more channels, which biases it upward. The interval
    covers sampling error only; `holdouts.compute_holdout_lift` has no such bias.
    """
    channel_sets = materialize(_aggregate_by_channel_set(sessions, conversions))
    controls = channel_sets.select("channels", "rate", "variance").toDF(
        "others", "control_rate", "control_variance"
    )
    comparisons = (
        channel_sets.withColumn("channel_name", F.explode("channels"))
        .withColumn("others", F.array_remove("channels", F.col("channel_name")))
        .join(controls, "others", "left")
    )
    user_count = F.col("users")
    is_unmatched = F.col("control_rate").isNull()
    channel_stats = comparisons.groupBy("channel_name").agg(
        *sum_columns("users", "orders"),
        total(user_count, where=is_unmatched).alias("unidentified_users"),
        total("orders", where=is_unmatched).alias("unidentified_orders"),
        total(user_count * (F.col("rate") - F.col("control_rate"))).alias(
            "incremental_orders"
        ),
        F.sqrt(
            total(user_count**2 * (F.col("variance") + F.col("control_variance")))
        ).alias("standard_error"),
    )
    estimate = F.col("incremental_orders")
    margin = z * F.col("standard_error")
    return channel_stats.join(
        channel_spend(sessions, costs), "channel_name"
    ).withColumns(
        {
            "incremental_low": estimate - margin,
            "incremental_high": estimate + margin,
            "cost_per_incremental_order": F.when(
                estimate > 0, F.col("cost") / estimate
            ),
        }
    )


def _aggregate_by_channel_set(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Return `users`, `orders`, the `rate` of orders per user and its `variance` for each set of `channels`."""
    valid_sessions = filter_valid_timestamps(with_session_timestamp(sessions)).select(
        "user_id", "channel_name", F.lit(0).alias("orders")
    )
    orders = filter_valid_timestamps(with_conversion_timestamp(conversions)).select(
        "user_id", F.lit(None), F.lit(1)
    )
    channels = F.sort_array(F.collect_set("channel_name")).alias("channels")
    users = (
        valid_sessions.union(orders)
        .groupBy("user_id")
        .agg(channels, *sum_columns("orders"))
        .where(F.size("channels") > 0)
    )
    # Smooth the variance so that a small group with identical order counts does not get a variance of zero.
    variance_sql = "(sum(orders * orders) + 0.5D) / (count(*) + 1) - pow(sum(orders) / (count(*) + 1), 2)"
    return users.groupBy("channels").agg(
        F.count("*").alias("users"),
        *sum_columns("orders"),
        F.avg("orders").alias("rate"),
        F.expr(f"({variance_sql}) / count(*)").alias("variance"),
    )
