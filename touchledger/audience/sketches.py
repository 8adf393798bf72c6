"""Audience size estimates from fixed-size sketches, which avoid shuffling every user id as exact counts would.

User ids are hashed first because the distinct-count sketches ignore empty strings.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from touchledger.functions.metrics import sum_columns
from touchledger.functions.times import try_parse_date
from touchledger.operators.ordered import with_row_number
from touchledger.operators.skew import shuffle_join
from touchledger.runtime.scratch import materialize
from touchledger.sources.schemas import Table

# Sketches with 2^14 entries have a standard error of 0.8%.
SKETCH_LG_K = 14

_MERGE_BUCKETS = 512

REACH_SKETCHES = Table(
    "reach_sketches",
    {
        "channel_name": "string",
        "date": "string",
        "sessions": "bigint",
        "users": "binary",
    },
    key=("channel_name", "date"),
)


def _group_by_salted_channel(sessions: DataFrame) -> GroupedData:
    """Group by channel and salt for partial aggregation, so no task merges a large sketch from every input partition."""
    return sessions.withColumn("part", F.spark_partition_id() % _MERGE_BUCKETS).groupBy(
        "channel_name", "part"
    )


def build_daily_reach_sketches(sessions: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of users for each channel and valid date."""
    return (
        sessions.groupBy("channel_name", F.col("event_date").alias("date"))
        .agg(
            F.count("*").alias("sessions"),
            F.hll_sketch_agg(F.xxhash64("user_id"), SKETCH_LG_K).alias("users"),
        )
        .where(try_parse_date("date").isNotNull())
    )


def estimate_reach_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate each channel's distinct users per day, per month and overall using only the daily sketches."""
    periods = F.array("date", F.substring("date", 1, 7), F.lit("all"))
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("channel_name", "period")
        .agg(
            *sum_columns("sessions"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users"),
        )
    )


def estimate_audience_overlap(sessions: DataFrame) -> DataFrame:
    """Estimate the size of the user union and intersection for each channel pair using theta sketches."""
    sketch = F.theta_sketch_agg(F.xxhash64("user_id"), SKETCH_LG_K)
    partial_sketches = _group_by_salted_channel(sessions).agg(sketch.alias("users"))
    sketches = materialize(
        partial_sketches.groupBy("channel_name").agg(
            F.theta_union_agg("users", SKETCH_LG_K).alias("users")
        )
    )
    channels = with_row_number(sketches, "place", ["channel_name"])
    channels_b = channels.where(F.col("place") > 1).withColumn(
        "place", F.explode(F.sequence(F.lit(1), F.col("place") - 1))
    )
    channels_a = channels.toDF("channel_a", "users_a", "place")
    pairs = shuffle_join(
        channels_b.toDF("channel_b", "users_b", "place"), channels_a, ["place"]
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("users_a", "users_b", SKETCH_LG_K)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("users_a", "users_b")
    )
    estimates = {
        "either_users": union_size,
        "shared_users": F.least(intersection_size, union_size),
    }
    return pairs.withColumns(estimates).select("channel_a", "channel_b", *estimates)


def heavy_users(sessions: DataFrame, share: float = 0.01) -> DataFrame:
    """Return all users with at least `share` of a channel's sessions, and none with less than half that share.

    The frequent-items sketch is sized so that its worst-case error is well below a quarter of `share`.
    """
    num_candidates = F.lit(math.ceil(2 / share))
    max_items_tracked = F.lit(math.ceil(60 / share))
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("user_id"), max_items_tracked
    )
    top_users = F.call_function(
        "approx_top_k_estimate",
        F.call_function("approx_top_k_combine", F.col("sketch")),
        num_candidates,
    )
    return (
        _group_by_salted_channel(sessions)
        .agg(sketch.alias("sketch"), F.count("*").alias("channel_sessions"))
        .groupBy("channel_name")
        .agg(top_users.alias("top"), *sum_columns("channel_sessions"))
        .select(
            "channel_name",
            F.inline("top").alias("user_id", "sessions"),
            "channel_sessions",
        )
        .where(F.col("sessions") >= 0.75 * share * F.col("channel_sessions"))
    )
