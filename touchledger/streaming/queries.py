"""Entry points that run each streaming job over all available data in an input folder, writing to a temporary store."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from touchledger.functions.metrics import with_efficiency_metrics
from touchledger.sources.folder import SourceFolder
from touchledger.sources.schemas import REPORT, WEIGHTS
from touchledger.sources.store import TableStore
from touchledger.streaming import landing, live_reports, monitors, visitors
from touchledger.streaming.runner import StreamRunner, await_all


def _run_available_now(
    spark: SparkSession,
    data_dir: str,
    job: Callable[[SourceFolder, StreamRunner], list[StreamingQuery]],
) -> TableStore:
    store = TableStore.temporary(spark)
    await_all(job(SourceFolder(spark, data_dir), StreamRunner(store)))
    return store


def stream_land_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the session feed and return the deduplicated deliveries, with a rejection reason for quarantined rows."""
    deliveries_df = landing.read_deliveries(
        _run_available_now(spark, data_dir, landing.land_deliveries)
    )
    return deliveries_df.select(
        "delivery_id", "arrival_date", "session_id", "rejected_for"
    )


def stream_channel_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily channel spend, computed incrementally from the session and cost feeds."""
    return _run_available_now(spark, data_dir, live_reports.track_spend).read(
        live_reports.CHANNEL_SPEND
    )


def stream_conversion_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return equal-split weights for the latest version of each order in the conversion feed."""
    return _run_available_now(spark, data_dir, live_reports.attribute_orders).read(
        WEIGHTS
    )


def stream_channel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the equal-split channel report, computed incrementally from streamed sessions, costs and orders."""
    return with_efficiency_metrics(
        _run_available_now(spark, data_dir, live_reports.track_report).read(REPORT)
    )


def stream_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session delivery counts per channel and hour, counting those over a day late separately."""
    return _run_available_now(spark, data_dir, monitors.watch_traffic).read(
        monitors.HOURLY_TRAFFIC
    )


def stream_scorer_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scorer's retry, timeout and error counts over a one-hour sliding window."""
    return _run_available_now(spark, data_dir, monitors.watch_scorer).read(
        monitors.SCORER_HEALTH
    )


def stream_open_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's sessions since their last order, maintained incrementally as a retargeting audience."""
    return _run_available_now(spark, data_dir, visitors.track_open_journeys).read(
        visitors.OPEN_JOURNEYS
    )


def stream_session_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bursts of three or more sessions by one user on one channel, a sign of duplicate or fraudulent clicks."""
    return _run_available_now(spark, data_dir, visitors.detect_bursts).read(
        visitors.BURSTS
    )
