"""Windowed counts for monitoring the session feed and the scorer."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchledger.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    with_session_timestamp,
)
from touchledger.scoring.replies import MIN_ERROR_STATUS
from touchledger.scoring.sending import TRANSIENT_STATUSES
from touchledger.sources.folder import SourceFolder
from touchledger.sources.schemas import REPLIES, SESSION_FEED, Table
from touchledger.streaming.runner import StreamRunner

HOURLY_TRAFFIC = Table(
    "hourly_traffic",
    {
        "channel_name": "string",
        "hour_start": "timestamp",
        "on_time": "bigint",
        "late": "bigint",
    },
    key=("channel_name", "hour_start"),
)

SCORER_HEALTH = Table(
    "scorer_health",
    {
        "window_start": "timestamp",
        "attempts": "bigint",
        "retries": "bigint",
        "timeouts": "bigint",
        "transient_errors": "bigint",
        "other_errors": "bigint",
    },
    key=("window_start",),
)


def watch_traffic(
    source: SourceFolder, runner: StreamRunner, late_after: int = SECONDS_PER_DAY
) -> list[StreamingQuery]:
    """Count on-time and late session deliveries per channel and event hour. Late means over `late_after` seconds."""
    is_late = F.col("arrived_at") > F.timestamp_seconds(F.col("at") + late_after)
    hour_start = F.timestamp_seconds(
        F.col("at") - F.pmod("at", F.lit(SECONDS_PER_HOUR))
    )
    counts_df = (
        with_session_timestamp(source.stream(SESSION_FEED))
        .select(
            "delivery_id",
            "channel_name",
            hour_start.alias("hour_start"),
            is_late.alias("is_late"),
        )
        .dropna()
        .dropDuplicates(["delivery_id"])
        .groupBy("channel_name", "hour_start")
        .agg(
            F.count_if(~F.col("is_late")).alias("on_time"),
            F.count_if("is_late").alias("late"),
        )
    )
    return [runner.keep_table(HOURLY_TRAFFIC, counts_df)]


def watch_scorer(source: SourceFolder, runner: StreamRunner) -> list[StreamingQuery]:
    """Count the scorer's attempts, retries, timeouts and errors over a one-hour window that slides every 15 minutes."""
    status = F.col("http_status")
    is_transient = status.isin(*TRANSIENT_STATUSES)
    counts_df = (
        source.stream(REPLIES)
        .select("response_id", "received_at", "attempt", "http_status")
        .dropDuplicates(["response_id"])
        .groupBy(F.window("received_at", "1 hour", "15 minutes"))
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(F.col("attempt") > 1).alias("retries"),
            F.count_if(status.isNull()).alias("timeouts"),
            F.count_if(is_transient).alias("transient_errors"),
            F.count_if((status >= MIN_ERROR_STATUS) & ~is_transient).alias(
                "other_errors"
            ),
        )
        .withColumn("window_start", F.col("window.start"))
    )
    return [runner.keep_table(SCORER_HEALTH, counts_df)]
