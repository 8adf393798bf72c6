"""Reporting queries over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchledger.functions.metrics import sum_columns, with_efficiency_metrics
from touchledger.reporting import breakdowns, daily, returns, trends
from touchledger.sources.folder import SourceFolder


def session_cost_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every session with the cost used for it in the report."""
    source = SourceFolder(spark, data_dir)
    return daily.costed_sessions(source.sessions, source.costs)


def channel_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend by channel and day over all sessions, credited or not."""
    source = SourceFolder(spark, data_dir)
    return daily.daily_spend(source.sessions, source.costs)


def channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate attributed orders and revenue by channel and day using the stored weights."""
    source = SourceFolder(spark, data_dir)
    touchpoints = daily.build_touchpoints(
        source.sessions, source.conversions, source.weights
    )
    return touchpoints.groupBy(*daily.CHANNEL_DAY_KEY).agg(
        *sum_columns("ihc", "ihc_revenue")
    )


def equal_split_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily equal-split channel report directly from the inputs, without storing weights."""
    source = SourceFolder(spark, data_dir)
    return with_efficiency_metrics(
        daily.equal_split_report(source.sessions, source.costs, source.conversions)
    )


def session_total_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's cost and equal-split credit across all later orders, as feedback for bidding."""
    source = SourceFolder(spark, data_dir)
    ledger = daily.build_equal_split_ledger(
        source.sessions, source.costs, source.conversions
    )
    return ledger.select("session_id", "cost", "journeys", "ihc", "ihc_revenue")


def report_period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the report for the stored weights by week, by month and overall, with totals across channels."""
    source = SourceFolder(spark, data_dir)
    return trends.period_rollup(
        daily.build_channel_report(
            source.sessions, source.costs, source.conversions, source.weights
        )
    )


def rolling_channel_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's rolling seven-day cost per order and ROAS, with the previous week's ROAS."""
    source = SourceFolder(spark, data_dir)
    return trends.rolling_efficiency(
        daily.equal_split_report(source.sessions, source.costs, source.conversions)
    )


def spend_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return channel days whose spend is over twice or under half the channel's median for the previous 28 days."""
    source = SourceFolder(spark, data_dir)
    return trends.find_spend_anomalies(daily.daily_spend(source.sessions, source.costs))


def roas_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel day's cumulative revenue within 1, 7 and 30 days of its sessions."""
    source = SourceFolder(spark, data_dir)
    return returns.revenue_maturity(source.sessions, source.costs, source.conversions)


def roas_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each paid channel's ROAS with a 95% confidence interval."""
    source = SourceFolder(spark, data_dir)
    return returns.roas_intervals(source.sessions, source.costs, source.conversions)


def budget_reallocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reallocate the current budget across paid channels to maximize revenue under diminishing returns."""
    source = SourceFolder(spark, data_dir)
    return returns.reallocate_budget(
        daily.equal_split_report(source.sessions, source.costs, source.conversions)
    )


def report_by_conversion_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate channel credit for first and repeat orders by order date, so that it reconciles with sales records."""
    source = SourceFolder(spark, data_dir)
    return breakdowns.credit_by_order_date(source.sessions, source.conversions)


def engagement_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend and stored credit by channel and the three engagement flags, with all subtotals."""
    source = SourceFolder(spark, data_dir)
    return breakdowns.engagement_cube(
        daily.build_session_ledger(
            source.sessions, source.costs, source.conversions, source.weights
        )
    )


def stored_versus_equal_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each channel's stored credit with its equal-split credit for the same conversions."""
    source = SourceFolder(spark, data_dir)
    return breakdowns.compare_with_equal_split(
        source.sessions, source.conversions, source.weights
    )


def acquisition_cohort_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative cost and revenue by week for each channel's acquisition cohorts."""
    source = SourceFolder(spark, data_dir)
    return breakdowns.cohort_payback(source.sessions, source.costs, source.conversions)
