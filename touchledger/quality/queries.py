"""Data-quality queries over a folder of input tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.functions.metrics import with_efficiency_metrics
from touchledger.quality import constraints, coverage, inputs
from touchledger.reporting.daily import equal_split_report
from touchledger.sources.folder import SourceFolder
from touchledger.sources.schemas import FEEDS


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each feed that violate the target table's required-column or key constraints."""
    source = SourceFolder(spark, data_dir)
    feed_violations = []
    for feed in FEEDS:
        violations = constraints.count_violations(
            source.read(feed), feed.target, stored=source.read(feed.target)
        )
        feed_violations.append(
            violations.select(F.lit(feed.name).alias("table_name"), "*")
        )
    return reduce(DataFrame.union, feed_violations)


def event_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UTC timestamp of every session and conversion, or null where it cannot be parsed."""
    source = SourceFolder(spark, data_dir)
    return inputs.parse_timestamps(source.sessions, source.conversions)


def unusual_timestamps(
    spark: SparkSession,
    data_dir: str,
    start: str = "2020-01-01",
    end: str = "2025-05-01",
) -> DataFrame:
    """Return sessions and conversions whose timestamp cannot be parsed or is outside the expected range."""
    source = SourceFolder(spark, data_dir)
    return inputs.find_invalid_timestamps(
        source.sessions, source.conversions, start, end
    )


def duplicate_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate sessions recorded under a different id, with their costs."""
    source = SourceFolder(spark, data_dir)
    return inputs.find_duplicate_sessions(source.sessions, source.costs)


def missing_cost_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions with a missing cost per paid channel and day, and estimate the unreported spend."""
    source = SourceFolder(spark, data_dir)
    return inputs.estimate_missing_costs(source.sessions, source.costs)


def channel_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map channel labels to a canonical label, exposing case or whitespace variants that split report rows."""
    source = SourceFolder(spark, data_dir)
    return inputs.find_label_variants(source.sessions, source.costs)


def cleaned_channel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily equal-split report after merging label variants and deduplicating sessions."""
    source = SourceFolder(spark, data_dir)
    sessions = inputs.clean_sessions(source.sessions, source.costs)
    return with_efficiency_metrics(
        equal_split_report(sessions, source.costs, source.conversions)
    )


def conversions_without_journey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conversions that cannot be attributed to any channel, with the reason."""
    source = SourceFolder(spark, data_dir)
    return coverage.find_uncredited_conversions(source.sessions, source.conversions)


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down all spend and revenue by whether the equal-split report credits it, leaves it uncredited or drops it."""
    source = SourceFolder(spark, data_dir)
    return coverage.reconcile(source.sessions, source.costs, source.conversions)
