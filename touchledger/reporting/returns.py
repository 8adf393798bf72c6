"""Return on ad spend (ROAS) analyses: revenue maturity, confidence intervals and budget reallocation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.attribution.equal import equal_session_weight
from touchledger.functions.metrics import return_on_ad_spend, total, sum_columns
from touchledger.functions.times import SECONDS_PER_DAY, with_session_timestamp
from touchledger.journeys.mix import compute_channel_mix, equal_share
from touchledger.journeys.timeline import Timeline
from touchledger.operators.ordered import LATER, OVERALL, OrderedGroups
from touchledger.reporting.daily import (
    CHANNEL_DAY_KEY,
    channel_spend,
    daily_spend,
    sum_by_channel_day,
    with_credit,
)
from touchledger.runtime.scratch import materialize

MATURITY_DAYS = (1, 7, 30)


def revenue_maturity(
    sessions: DataFrame, costs: DataFrame, conversions: DataFrame
) -> DataFrame:
    """Compute each channel day's equal-split revenue from orders within 1, 7 and 30 days of the session, and overall.

    Each window is a reverse cumulative sum: an order adds its per-session share, and a marker row placed
    that many days earlier subtracts it again.
    """
    timeline = Timeline.of(sessions, conversions)
    journeys = timeline.with_journey_sizes().journeys()
    shares = journeys.select(
        "user_id",
        "conv_id",
        "at",
        (equal_session_weight() * F.col("revenue")).alias("share"),
    )
    markers = (
        materialize(shares)
        .withColumn("days_back", F.explode(F.lit([0, *MATURITY_DAYS])))
        .withColumn("at", F.col("at") - F.col("days_back") * SECONDS_PER_DAY)
    )
    is_order = F.col("days_back") == 0
    measures = {"ihc_revenue": LATER.sum(F.when(is_order, F.col("share")))}
    window_revenue = {}
    for days in MATURITY_DAYS:
        sign = F.when(is_order, 1).when(F.col("days_back") == days, -1)
        measures[f"orders_{days}d"] = LATER.sum(sign)
        measures[f"shares_{days}d"] = LATER.sum(sign * F.col("share"))
        # With no orders in the window, discard any floating-point residue so that revenue is exactly 0.
        window_revenue[f"revenue_{days}d"] = F.when(
            F.col(f"orders_{days}d") > 0, F.col(f"shares_{days}d")
        )

    timestamped_sessions = with_session_timestamp(sessions)
    credited_timeline = Timeline.of_timed(
        timestamped_sessions, markers, derived_from=timeline
    ).annotate(**measures)
    credit = sum_by_channel_day(
        credited_timeline.sessions().withColumns(window_revenue),
        *window_revenue,
        "ihc_revenue",
    )
    report = with_credit(daily_spend(sessions, costs), credit, CHANNEL_DAY_KEY)
    return report.withColumns(
        {"roas_7d": return_on_ad_spend("revenue_7d"), "roas": return_on_ad_spend()}
    )


def roas_intervals(
    sessions: DataFrame, costs: DataFrame, conversions: DataFrame, z: float = 1.96
) -> DataFrame:
    """Compute each paid channel's equal-split ROAS with a confidence interval of plus or minus `z` standard errors.

    Orders are treated as independent arrivals, so the revenue variance is the sum of squares of the channel's
    attributed revenue per order. A ROAS driven by a few large orders gets a wide interval.
    """
    revenue_stats = (
        compute_channel_mix(Timeline.of(sessions, conversions))
        .withColumn("take", equal_share() * F.col("revenue"))
        .groupBy("channel_name")
        .agg(
            F.count("*").alias("journeys"),
            total("take").alias("ihc_revenue"),
            total(F.col("take") * F.col("take")).alias("variance"),
        )
    )
    paid_channels = channel_spend(sessions, costs).where(F.col("cost") > 0)
    roas = return_on_ad_spend()
    standard_error = F.sqrt("variance") / F.col("cost")
    return with_credit(paid_channels, revenue_stats, ["channel_name"]).select(
        "channel_name",
        "cost",
        "journeys",
        roas.alias("roas"),
        standard_error.alias("standard_error"),
        (roas - z * standard_error).alias("roas_low"),
        (roas + z * standard_error).alias("roas_high"),
    )


def reallocate_budget(
    report: DataFrame, min_factor: float = 0.5, max_factor: float = 1.5
) -> DataFrame:
    """Reallocate the paid channels' budget to maximize revenue, assuming revenue scales with the square root of spend.

    Each channel's spend stays between `min_factor` and `max_factor` times its current cost. At the optimum, all
    channels strictly within those bounds have the same marginal return, so a channel's scaling factor is a
    shared multiplier times its squared ROAS.
    """
    if not 0 <= min_factor < 1 < max_factor:
        raise ValueError("The limits must lie on either side of 1.")
    channels = materialize(
        report.groupBy("channel_name")
        .agg(*sum_columns("cost", "ihc_revenue"))
        .where((F.col("cost") > 0) & (F.col("ihc_revenue") > 0))
        .withColumn("appetite", return_on_ad_spend() ** 2)
    )
    unclamped_factor = _solve_budget_multiplier(
        channels, min_factor, max_factor
    ) * F.col("appetite")
    return channels.withColumn(
        "factor",
        F.greatest(F.lit(min_factor), F.least(F.lit(max_factor), unclamped_factor)),
    ).select(
        "channel_name",
        "cost",
        "ihc_revenue",
        (F.col("cost") * F.col("factor")).alias("proposed_cost"),
        (F.col("ihc_revenue") * F.sqrt("factor")).alias("expected_revenue"),
    )


def _solve_budget_multiplier(
    channels: DataFrame, min_factor: float, max_factor: float
) -> Column:
    """Return the multiplier (`level`) at which total spend equals the budget.

    Spend is piecewise linear in the multiplier, with a breakpoint wherever a channel leaves its lower bound or reaches
    its upper bound. It is evaluated at every breakpoint and interpolated between the two that bracket the budget.
    """
    cost, multiplier = F.col("cost"), F.col("level")
    bounds = F.array(
        F.struct(F.lit(min_factor).alias("limit"), F.lit(-1).alias("sign")),
        F.struct(F.lit(max_factor).alias("limit"), F.lit(1).alias("sign")),
    )
    breakpoints = channels.select("*", F.inline(bounds)).withColumn(
        "level", F.col("limit") / F.col("appetite")
    )
    running_totals = OrderedGroups.of(
        breakpoints, [], ["level", "channel_name"]
    ).annotate(
        budget=OVERALL.sum(cost / 2),
        slope=LATER.sum(F.col("sign") * cost * F.col("appetite")),
        below_highest=LATER.sum(F.col("sign") * cost * F.col("limit")),
    )
    excess_spend = (
        (max_factor - 1) * F.col("budget")
        - F.col("below_highest")
        + multiplier * F.col("slope")
    )
    point = F.struct(multiplier, excess_spend.alias("excess"))
    bracket = running_totals.rows.select(
        F.max(F.when(excess_spend <= 0, point)).alias("under"),
        F.min(F.when(excess_spend > 0, point)).alias("over"),
    )
    lower, upper = F.col("under"), F.col("over")
    fraction = lower["excess"] / (lower["excess"] - upper["excess"])
    return bracket.select(
        lower["level"] + fraction * (upper["level"] - lower["level"])
    ).scalar()
