"""Audience queries over a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchledger.audience import identity, sampling, sketches
from touchledger.functions.metrics import with_efficiency_metrics
from touchledger.reporting.daily import equal_split_report
from touchledger.runtime.scratch import materialize
from touchledger.sources.folder import SourceFolder
from touchledger.sources.schemas import INPUT_TABLES, SESSION_FEED, SESSIONS
from touchledger.sources.store import TableStore


def stitch_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link user ids that belong to the same person, based on sessions that a correction reassigned between ids."""
    source = SourceFolder(spark, data_dir)
    return identity.resolve_identities(
        source.sessions.union(SESSIONS.conform(source.read(SESSION_FEED)))
    )


def stitched_channel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily equal-split report, with each journey spanning all of the customer's stitched user ids."""
    source = SourceFolder(spark, data_dir)
    identity_map = materialize(stitch_user_ids(spark, data_dir))
    sessions = materialize(
        identity.replace_with_person_ids(source.sessions, identity_map)
    )
    conversions = materialize(
        identity.replace_with_person_ids(source.conversions, identity_map)
    )
    return with_efficiency_metrics(
        equal_split_report(sessions, source.costs, conversions)
    )


def approx_channel_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each channel's distinct users per day, per month and overall from stored daily sketches."""
    daily_sketches = sketches.build_daily_reach_sketches(
        SourceFolder(spark, data_dir).sessions
    )
    return sketches.estimate_reach_by_period(
        TableStore.temporary(spark).replace(sketches.REACH_SKETCHES, daily_sketches)
    )


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the user overlap for each channel pair, to identify duplicate spend on the same audience."""
    return sketches.estimate_audience_overlap(SourceFolder(spark, data_dir).sessions)


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user ids that account for at least 1% of a channel's sessions, such as shared ids and click bots."""
    return sketches.heavy_users(SourceFolder(spark, data_dir).sessions)


def sample_whole_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deterministic 10% sample of users with all their rows, and return each sampled user's totals."""
    sample_store = TableStore.temporary(spark)
    sampling.write_sample(SourceFolder(spark, data_dir), sample_store)
    return sampling.aggregate_user_totals(*map(sample_store.read, INPUT_TABLES))
