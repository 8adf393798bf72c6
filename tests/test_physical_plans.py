"""Tests for the physical plan properties that jobs rely on to scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tests.support import get_physical_plan, settings
from touchledger.attribution.equal import (
    compute_equal_session_credit,
    compute_equal_weights,
)
from touchledger.journeys.build import compute_journey_sizes
from touchledger.reporting.daily import build_channel_report, equal_split_report
from touchledger.scoring.replies import explode_reply_items
from touchledger.sources.folder import SourceFolder
from touchledger.sources.schemas import CONVERSIONS, COSTS, SESSIONS


@pytest.fixture
def data(spark, awkward_data):
    """Yield the input tables with automatic broadcast joins disabled, so they are planned like large tables."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield SourceFolder(spark, awkward_data)


def test_journey_sizes_use_one_shuffle_and_prune_unused_columns(data):
    plan = get_physical_plan(compute_journey_sizes(data.sessions, data.conversions))
    assert plan.count("hashpartitioning(") == 1
    assert (
        "struct<session_id:string,user_id:string,event_date:string,event_time:string>"
        in plan
    )


def test_session_credit_uses_one_shuffle_and_no_join(data):
    plan = get_physical_plan(
        compute_equal_session_credit(data.sessions, data.conversions)
    )
    assert plan.count("hashpartitioning(") == 1
    assert "Join" not in plan


@pytest.mark.usefixtures("split_groups")
def test_skew_handling_does_not_rescan_sessions(data):
    plan = get_physical_plan(
        compute_equal_session_credit(data.sessions, data.conversions)
    )
    assert "BroadcastHashJoin" in plan and plan.count("session_sources.parquet") == 1


def test_report_scans_sessions_once(data):
    plan = get_physical_plan(
        build_channel_report(data.sessions, data.costs, data.conversions, data.weights)
    )
    assert plan.count("session_sources.parquet") == 1


@pytest.mark.usefixtures("split_groups")
def test_weights_avoid_python_udfs_nested_loop_joins_and_single_partition(data):
    plan = get_physical_plan(compute_equal_weights(data.sessions, data.conversions))
    assert not re.search("Python|InArrow|Cartesian|NestedLoop|SinglePartition", plan)


def test_each_reply_is_parsed_once(data):
    assert get_physical_plan(explode_reply_items(data.replies)).count("parseJson") == 1


def create_single_user_df(
    spark, table, row_count: int, step_seconds: int, first: int = 0
):
    seconds = first + F.col("id") * step_seconds
    day = F.date_from_unix_date((20_000 + seconds / 86_400).cast("int")).cast("string")
    time = F.format_string(
        "%02d:%02d:%02d",
        F.floor(seconds / 3600) % 24,
        F.floor(seconds / 60) % 60,
        seconds % 60,
    )
    df = spark.range(1, row_count + 1).select(
        F.col("id").cast("string"), F.lit("shared"), day, time
    )
    return df.toDF(*table.columns[:4])


def test_high_fan_out_weights_are_spread_across_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "40"}):
        conversions = create_single_user_df(spark, CONVERSIONS, 20_000, 1, first=2_000)
        weights = compute_equal_weights(
            create_single_user_df(spark, SESSIONS, 1_500, 1), conversions
        )
        partition_sizes = dict(
            weights.groupBy(F.spark_partition_id()).count().collect()
        )
    assert (
        sum(partition_sizes.values()) == 30_000_000
        and max(partition_sizes.values()) < 3_000_000
    )


def test_report_handles_user_with_billions_of_journey_rows_without_materializing_them(
    spark,
):
    sessions = create_single_user_df(spark, SESSIONS, 150_000, 1).withColumn(
        "channel_name", F.lit("A")
    )
    conversions = create_single_user_df(spark, CONVERSIONS, 50_000, 3).withColumn(
        "revenue", F.lit(2.0)
    )
    report = equal_split_report(sessions, COSTS.empty(spark), conversions)
    assert tuple(
        report.select(F.sum("ihc"), F.sum("ihc_revenue")).first()
    ) == pytest.approx((50_000, 100_000))
