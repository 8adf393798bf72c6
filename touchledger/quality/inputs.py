"""Data-quality checks for issues in sessions, costs and conversions that silently distort the report."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchledger.functions.metrics import total, sum_columns
from touchledger.functions.times import (
    try_parse_date,
    try_parse_timestamp,
    parse_instant,
)
from touchledger.operators.ordered import OVERALL, OrderedGroups
from touchledger.reporting.daily import costed_sessions
from touchledger.runtime.scratch import materialize

# Sessions that match on all of these columns are duplicates.
_SESSION_DEDUP_KEY = ("user_id", "event_date", "event_time", "channel_name")


def _union_raw_timestamps(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Union sessions and conversions into rows of `kind`, `id`, `date_text` and `time_text`."""
    session_times = sessions.select(
        F.lit("session"), "session_id", "event_date", "event_time"
    )
    conversion_times = conversions.select(
        F.lit("conversion"), "conv_id", "conv_date", "conv_time"
    )
    return session_times.union(conversion_times).toDF(
        "kind", "id", "date_text", "time_text"
    )


def parse_timestamps(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Return the raw time string and parsed UTC timestamp (null if invalid) of every session and conversion."""
    return _union_raw_timestamps(sessions, conversions).select(
        "kind",
        "id",
        F.concat("date_text", F.lit(" "), "time_text").alias("raw_text"),
        F.timestamp_seconds(try_parse_timestamp("date_text", "time_text")).alias(
            "moment"
        ),
    )


def find_invalid_timestamps(
    sessions: DataFrame, conversions: DataFrame, start: str, end: str
) -> DataFrame:
    """Return the rows whose date or time cannot be parsed or falls outside the range [`start`, `end`)."""
    timestamp = try_parse_timestamp("date_text", "time_text")
    reason = (
        F.when(try_parse_date("date_text").isNull(), "bad_date")
        .when(timestamp.isNull(), "bad_time")
        .when(timestamp < parse_instant(start), "too_early")
        .when(timestamp >= parse_instant(end), "too_late")
    )
    return (
        _union_raw_timestamps(sessions, conversions)
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
    )


def find_duplicate_sessions(sessions: DataFrame, costs: DataFrame) -> DataFrame:
    """Return duplicate sessions by user, time and channel. The smallest id in each group is the one to keep."""
    dedup_groups = OrderedGroups.of(sessions, _SESSION_DEDUP_KEY, ["session_id"])
    annotated = dedup_groups.annotate(
        kept_session_id=OVERALL.min("session_id"), group_size=OVERALL.count()
    ).rows
    duplicates = annotated.where(F.col("session_id") != F.col("kept_session_id"))
    return costed_sessions(
        duplicates.select("session_id", "kept_session_id", "group_size"), costs
    )


def estimate_missing_costs(sessions: DataFrame, costs: DataFrame) -> DataFrame:
    """Count the sessions with a missing cost per paid channel and day, and estimate the missing spend.

    A channel is paid if most of its sessions cost more than 0. The estimate uses the day's mean cost,
    falling back to the channel's mean if the day has no known costs.
    """
    daily_stats = (
        sessions.join(costs.withColumn("has_row", F.lit(True)), "session_id", "left")
        .groupBy("channel_name", F.col("event_date").alias("date"))
        .agg(
            F.count("*").alias("sessions"),
            F.count("has_row").alias("with_row"),
            F.count("cost").alias("with_cost"),
            F.count_if(F.col("cost") > 0).alias("paid"),
            *sum_columns("cost"),
        )
    )
    channel_window = Window.partitionBy("channel_name")
    channel_totals = {
        name: F.sum(name).over(channel_window)
        for name in ("sessions", "with_cost", "paid", "cost")
    }
    mean_cost = F.coalesce(
        F.try_divide("cost", "with_cost"),
        F.try_divide(channel_totals["cost"], channel_totals["with_cost"]),
    )
    return (
        daily_stats.withColumns(
            {
                "is_paid": 2 * channel_totals["paid"] > channel_totals["sessions"],
                "mean_cost": mean_cost,
            }
        )
        .where("is_paid")
        .select(
            "channel_name",
            "date",
            "sessions",
            (F.col("sessions") - F.col("with_row")).alias("without_row"),
            (F.col("with_row") - F.col("with_cost")).alias("null_costs"),
            ((F.col("sessions") - F.col("with_cost")) * F.col("mean_cost")).alias(
                "estimated_missing_cost"
            ),
        )
    )


def find_label_variants(sessions: DataFrame, costs: DataFrame) -> DataFrame:
    """Map each channel label to its most frequent variant after normalizing ASCII case and whitespace."""
    lowercase_label = F.translate(
        "channel_name", string.ascii_uppercase, string.ascii_lowercase
    )
    labels = materialize(
        costed_sessions(sessions, costs)
        .groupBy("channel_name")
        .agg(F.count("*").alias("sessions"), total("cost").alias("cost"))
        .withColumn(
            "folded", F.trim(F.regexp_replace(lowercase_label, r"[ \t\r\n]+", " "))
        )
    )
    most_frequent = F.min_by(
        "channel_name", F.struct(-F.col("sessions"), "channel_name")
    )
    canonical_labels = labels.groupBy("folded").agg(most_frequent.alias("main_label"))
    return labels.join(canonical_labels, "folded").select(
        "channel_name", "folded", "main_label", "sessions", "cost"
    )


def clean_sessions(sessions: DataFrame, costs: DataFrame) -> DataFrame:
    """Replace channel labels with their canonical variant, then deduplicate sessions, keeping the smallest id."""
    canonical_labels = materialize(
        find_label_variants(sessions, costs).select("channel_name", "main_label")
    )
    relabelled = sessions.join(canonical_labels, "channel_name").withColumn(
        "channel_name", F.col("main_label")
    )
    return materialize(
        relabelled.groupBy(*_SESSION_DEDUP_KEY).agg(
            F.min("session_id").alias("session_id")
        )
    )
