"""Daily spend models: media mix regression, response curves and spend forecasting."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchledger.functions.metrics import grand_total, or_zero, sum_columns
from touchledger.functions.times import SECONDS_PER_DAY, parse_instant
from touchledger.learning.ridge import fit_ridge
from touchledger.learning.vectors import ChannelVectorizer
from touchledger.reporting.daily import costed_sessions, sum_by_channel_day
from touchledger.reporting.trends import filter_valid_dates
from touchledger.runtime.scratch import materialize


def fit_media_mix(
    sessions: DataFrame,
    costs: DataFrame,
    conversions: DataFrame,
    l2_penalty: float = 1.0,
) -> DataFrame:
    """Regress daily revenue on same-day spend per channel, without using journeys.

    The fit minimizes the squared errors plus `l2_penalty` times the squared coefficients. The intercept (`baseline`)
    is not penalized.
    """
    session_costs = costed_sessions(sessions, costs).withColumn(
        "priced", (F.col("cost") != 0).cast("int")
    )
    all_spend = materialize(
        filter_valid_dates(sum_by_channel_day(session_costs, "cost", "priced"))
    )
    spend = all_spend.where(F.col("priced") > 0)
    session_days = all_spend.select("date", F.lit(0.0).alias("revenue"))
    revenue_rows = session_days.union(conversions.select("conv_date", "revenue"))
    daily_revenue = filter_valid_dates(
        revenue_rows.groupBy("date").agg(F.sum("revenue").alias("label"))
    )

    vectorizer = ChannelVectorizer(spend)
    examples = materialize(
        daily_revenue.join(
            vectorizer.entries(spend, ["date"], F.col("cost")), "date", "left"
        )
    )
    coefficients, intercept, num_days = fit_ridge(examples, vectorizer.size, l2_penalty)

    channel_costs = spend.groupBy("channel_name").agg(*sum_columns("cost"))
    channel_coefficients = channel_costs.join(
        vectorizer.as_rows(coefficients, "coefficient"), "channel_name"
    )
    return channel_coefficients.withColumns(
        {
            "baseline": F.lit(intercept).cast("double"),
            "days": F.lit(num_days).cast("long"),
        }
    )


def fit_response_curves(
    report: DataFrame, min_days: int = 10, threshold: float = 0.0001
) -> DataFrame:
    """Fit daily revenue = multiplier * cost ^ elasticity per channel. An elasticity below 1 means diminishing returns.

    Only days whose cost and revenue exceed `threshold` are used, and their cost range must also exceed `threshold`.
    """
    log_revenue = F.log("ihc_revenue")
    log_cost = F.log("cost")
    return (
        report.where((F.col("cost") > threshold) & (F.col("ihc_revenue") > threshold))
        .groupBy("channel_name")
        .agg(
            F.count("*").alias("days"),
            F.exp(F.regr_intercept(log_revenue, log_cost)).alias("multiplier"),
            F.regr_slope(log_revenue, log_cost).alias("elasticity"),
            (F.max("cost") - F.min("cost")).alias("cost_range"),
        )
        .where((F.col("days") >= min_days) & (F.col("cost_range") > threshold))
        .drop("cost_range")
    )


def forecast_spend(
    spend: DataFrame,
    start: str,
    days: int = 14,
    level_weeks: int = 4,
    seasonality_weeks: int = 10,
) -> DataFrame:
    """Forecast each channel's spend for `days` days from `start` using only earlier data, alongside the actual `cost`.

    The forecast is the channel's recent mean times a day-of-week factor. The factors are pooled across channels,
    because per-channel estimates are too noisy.
    """
    spend = materialize(filter_valid_dates(spend))
    start_day = parse_instant(start) // SECONDS_PER_DAY
    age_days = start_day - F.col("day_no")
    weekday = F.pmod("day_no", F.lit(7))
    history = spend.where(age_days > 0)

    recent_cost = F.when(age_days <= 7 * level_weeks, F.col("cost"))
    levels = history.groupBy("channel_name").agg(
        (or_zero(F.sum(recent_cost)) / (7 * level_weeks)).alias("level")
    )
    # Compare daily cost with the channel's median in log space, which limits the influence of price spikes.
    paid_days = history.where((age_days <= 7 * seasonality_weeks) & (F.col("cost") > 0))
    paid_days = paid_days.withColumn(
        "usual", F.median("cost").over(Window.partitionBy("channel_name"))
    )
    geometric_mean = F.expr("exp(sum(usual * log(cost / usual)) / sum(usual))").alias(
        "cost"
    )
    weekday_ratios = materialize(
        paid_days.groupBy(weekday.alias("weekday")).agg(geometric_mean)
    )
    factor = F.try_divide(
        F.col("cost") * grand_total(weekday_ratios, F.lit(1)),
        grand_total(weekday_ratios, "cost"),
    )

    return (
        levels.withColumn(
            "day_no",
            F.explode(F.sequence(F.lit(start_day), F.lit(start_day + days - 1))),
        )
        .withColumn("weekday", weekday)
        .join(
            weekday_ratios.select("weekday", factor.alias("factor")), "weekday", "left"
        )
        .join(spend, ["channel_name", "day_no"], "left")
        .select(
            "channel_name",
            F.date_from_unix_date("day_no").cast("string").alias("date"),
            or_zero("cost").alias("cost"),
            (F.greatest("level", F.lit(0.0)) * F.coalesce("factor", F.lit(1.0))).alias(
                "forecast"
            ),
        )
    )
