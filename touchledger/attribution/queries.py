"""Attribution queries over a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchledger.attribution import by_channel, decay, equal, markov, positional
from touchledger.sources.folder import SourceFolder


def equal_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one equal-split weight per conversion and journey session."""
    source = SourceFolder(spark, data_dir)
    return equal.compute_equal_weights(source.sessions, source.conversions)


def attribution_since_previous_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return equal-split weights, with each session counting only toward its user's next order."""
    source = SourceFolder(spark, data_dir)
    return equal.compute_next_order_weights(source.sessions, source.conversions)


def lookback_window_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return equal-split channel credit for lookback windows of 1, 7 and 30 days."""
    source = SourceFolder(spark, data_dir)
    return equal.compute_lookback_credit(source.sessions, source.conversions)


def position_based_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily channel credit with 40% for a journey's first session, 40% for its last and 20% for the rest."""
    source = SourceFolder(spark, data_dir)
    return positional.compute_position_based_credit(source.sessions, source.conversions)


def first_last_assist_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return first-touch, last-touch and assisted conversions and revenue per channel."""
    source = SourceFolder(spark, data_dir)
    return positional.aggregate_channel_roles(source.sessions, source.conversions)


def last_paid_click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each order to its last paid click, as ad platforms do, falling back to its last session."""
    source = SourceFolder(spark, data_dir)
    return positional.attribute_to_last_paid_click(
        source.sessions, source.costs, source.conversions
    )


def time_decay_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily time-decay credit per channel with a seven-day half-life."""
    source = SourceFolder(spark, data_dir)
    return decay.compute_time_decay_credit(source.sessions, source.conversions)


def shapley_channel_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's exact Shapley value. Repeat sessions on a channel add no credit."""
    source = SourceFolder(spark, data_dir)
    return by_channel.compute_shapley_credit(source.sessions, source.conversions)


def iterative_rate_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return channel credit proportional to conversion rates, re-estimated from that credit over ten iterations."""
    source = SourceFolder(spark, data_dir)
    return by_channel.compute_iterative_rate_credit(source.sessions, source.conversions)


def markov_removal_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return channel credit based on the drop in conversion probability when the channel is removed."""
    source = SourceFolder(spark, data_dir)
    return markov.compute_removal_effect_credit(source.sessions, source.conversions)
