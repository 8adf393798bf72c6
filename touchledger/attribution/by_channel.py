"""Attribution models that depend only on a journey's channel mix, not on session order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchledger.functions.metrics import sum_credit, sum_columns
from touchledger.functions.times import with_session_timestamp, filter_valid_timestamps
from touchledger.journeys.mix import (
    JOURNEY_KEY,
    compute_channel_mix,
    over_journey_window,
)
from touchledger.journeys.timeline import Timeline
from touchledger.runtime.scratch import materialize


def compute_shapley_credit(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Compute exact Shapley values, valuing a coalition of channels by the journeys that use only those channels.

    This game decomposes into one unanimity game per journey, in which all of the journey's channels are required.
    A journey with k channels therefore gives each 1/k, and there is no need to enumerate coalitions.
    """
    return (
        compute_channel_mix(Timeline.of(sessions, conversions))
        .withColumn("ihc", 1.0 / over_journey_window(F.count("*")))
        .groupBy("channel_name")
        .agg(F.count("*").alias("journeys"), *sum_credit())
    )


def aggregate_by_channel_mix(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Aggregate journeys that have identical session counts per channel.

    Returns a materialized DataFrame with one row per `mix_id` and channel, containing the channel's `touches`
    and the mix's total `journeys` and `revenue`.
    """
    return materialize(
        compute_channel_mix(Timeline.of(sessions, conversions))
        .groupBy(*JOURNEY_KEY, "revenue")
        .agg(
            F.sort_array(F.collect_list(F.struct("channel_name", "touches"))).alias(
                "mix"
            ),
            F.min("conv_id").alias("id"),
        )
        .groupBy("mix")
        .agg(
            F.min("id").alias("mix_id"),
            F.count("*").alias("journeys"),
            *sum_columns("revenue"),
        )
        .select("mix_id", "journeys", "revenue", F.inline("mix"))
    )


def allocate_proportional_credit(
    mixes: DataFrame, channels: DataFrame, score_col: str
) -> DataFrame:
    """Allocate each journey's credit to its sessions in proportion to their channel's `score_col`.

    `channels` must be materialized. Returns it with `ihc` and `ihc_revenue` added, both 0 for channels that
    appear in no journey.
    """
    weighted_touches = F.col("touches") * F.col(score_col)
    share = weighted_touches / F.sum(weighted_touches).over(
        Window.partitionBy("mix_id")
    )
    credit = mixes.join(channels, "channel_name").select(
        *channels.columns,
        (share * F.col("journeys")).alias("ihc"),
        (share * F.col("revenue")).alias("ihc_revenue"),
    )
    all_channel_credit = credit.unionByName(channels, allowMissingColumns=True)
    return all_channel_credit.groupBy(*channels.columns).agg(
        *sum_columns("ihc", "ihc_revenue")
    )


def compute_iterative_rate_credit(
    sessions: DataFrame, conversions: DataFrame, iterations: int = 10
) -> DataFrame:
    """Credit sessions by their channel's conversion rate, iteratively re-estimating the rates from that credit.

    Rates start at 1. Each iteration sets a channel's rate to its credit per session with a valid timestamp.
    """
    if iterations < 1:
        raise ValueError("At least one iteration is needed.")
    mixes = aggregate_by_channel_mix(sessions, conversions)
    valid_sessions = filter_valid_timestamps(with_session_timestamp(sessions))
    channels = valid_sessions.groupBy("channel_name").agg(
        F.count("*").alias("sessions"), F.lit(1.0).alias("rate")
    )
    for _ in range(iterations):
        rates = materialize(channels.select("channel_name", "sessions", "rate"))
        channels = allocate_proportional_credit(mixes, rates, "rate").withColumn(
            "rate", F.col("ihc") / F.col("sessions")
        )
    return channels
