"""Time-series analyses of the daily report: period rollups, rolling metrics and spend anomalies.

Window functions here run over one row per channel and calendar day, so the number of days bounds each partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from touchledger.functions.metrics import (
    return_on_ad_spend,
    sum_columns,
    with_efficiency_metrics,
)
from touchledger.functions.times import try_parse_date
from touchledger.reporting.daily import CHANNEL_DAY_KEY

MEASURES = ("cost", "ihc", "ihc_revenue")


def filter_valid_dates(df: DataFrame) -> DataFrame:
    """Keep the rows with a valid `date` and add `day_no`, the number of days since the Unix epoch."""
    return df.withColumn("day_no", F.unix_date(try_parse_date("date"))).where(
        F.col("day_no").isNotNull()
    )


def _trailing_window(max_days_back: int, min_days_back: int) -> WindowSpec:
    return (
        Window.partitionBy("channel_name")
        .orderBy("day_no")
        .rangeBetween(-max_days_back, -min_days_back)
    )


def period_rollup(report: DataFrame) -> DataFrame:
    """Roll up the report by week, by month and overall, per channel and across channels (null `channel_name`).

    Weeks are labelled by their Monday. Invalid dates are assigned to the period 'unknown'.
    """
    parsed_date = try_parse_date("date")
    periods = {
        "week": F.trunc(parsed_date, "week").cast("string"),
        "month": parsed_date.cast("string").substr(1, 7),
        "all": F.lit("all"),
    }
    period_labels = [
        F.struct(
            F.lit(grain).alias("grain"),
            F.coalesce(period, F.lit("unknown")).alias("period"),
        )
        for grain, period in periods.items()
    ]
    group_keys = ["grain", "period", "channel_name"]
    exploded = report.select("*", F.inline(F.array(*period_labels)))
    return with_efficiency_metrics(
        exploded.groupingSets([group_keys, group_keys[:2]], *group_keys).agg(
            *sum_columns(*MEASURES)
        )
    )


def rolling_efficiency(report: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute each channel's totals and ratios over the last `window_days` calendar days, plus the prior period's ROAS."""
    current_window = _trailing_window(window_days - 1, 0)
    previous_window = _trailing_window(2 * window_days - 1, window_days)
    rolling_totals = filter_valid_dates(report).select(
        *CHANNEL_DAY_KEY,
        *(F.sum(name).over(current_window).alias(name) for name in MEASURES),
        F.sum("cost").over(previous_window).alias("previous_cost"),
        F.sum("ihc_revenue").over(previous_window).alias("previous_revenue"),
    )
    previous_roas = return_on_ad_spend("previous_revenue", "previous_cost")
    return with_efficiency_metrics(rolling_totals).select(
        *CHANNEL_DAY_KEY, *MEASURES, "cpo", "roas", previous_roas.alias("previous_roas")
    )


def find_spend_anomalies(
    spend: DataFrame,
    lookback_days: int = 28,
    min_history_days: int = 7,
    factor: float = 2.0,
) -> DataFrame:
    """Return the channel days whose cost is more than `factor` times higher or lower than the trailing median.

    Only days with sessions count as history, and a day is evaluated only if it has at least `min_history_days` of them.
    """
    cost = F.col("cost")
    median_cost = F.col("usual_cost")
    return (
        filter_valid_dates(spend)
        .withColumn("cost", F.round("cost", 3))
        .withColumn(
            "earlier",
            F.sort_array(
                F.collect_list("cost").over(_trailing_window(lookback_days, 1))
            ),
        )
        .withColumn("history_days", F.size("earlier"))
        .withColumn(
            "usual_cost",
            F.get("earlier", ((F.col("history_days") - 1) / 2).cast("int")),
        )
        .withColumn(
            "direction",
            F.when(cost > median_cost * factor, "high").when(
                cost < median_cost / factor, "low"
            ),
        )
        .where(
            (F.col("history_days") >= min_history_days)
            & (median_cost > 0)
            & F.col("direction").isNotNull()
        )
        .select(*CHANNEL_DAY_KEY, "cost", "usual_cost", "history_days", "direction")
    )
