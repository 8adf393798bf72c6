"""Journey queries over a directory of input tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.journeys import build, patterns, timing
from touchledger.sources.folder import SourceFolder

DEFAULT_WINDOWS = {}


def build_customer_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all journeys as numbered scorer input rows, flagging each journey's latest session as converting."""
    source = SourceFolder(spark, data_dir)
    return build.customer_journeys(source.sessions, source.conversions)


def journey_fanout_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 users by journey row count, which drives scoring cost."""
    source = SourceFolder(spark, data_dir)
    return patterns.rank_users_by_fanout(source.sessions, source.conversions)


def journey_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of sessions per journey, with the median time to conversion."""
    source = SourceFolder(spark, data_dir)
    return patterns.compute_length_distribution(source.sessions, source.conversions)


def conversion_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversions and revenue per channel path, with channels ordered by first touch."""
    source = SourceFolder(spark, data_dir)
    return patterns.rank_channel_paths(source.sessions, source.conversions)


def frequent_channel_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sets of channels that co-occur in at least 2% of journeys, with their lift."""
    source = SourceFolder(spark, data_dir)
    return patterns.find_frequent_itemsets(source.sessions, source.conversions)


def channel_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return channel-to-channel transition counts, probabilities and median time between sessions."""
    return timing.aggregate_channel_transitions(SourceFolder(spark, data_dir).sessions)


def approx_conversion_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate session-to-conversion lag quantiles per channel, to help choose a lookback window."""
    source = SourceFolder(spark, data_dir)
    return timing.estimate_conversion_lag_quantiles(source.sessions, source.conversions)
