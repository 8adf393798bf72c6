"""Equal-split (linear) attribution: each of a journey's n sessions gets weight 1/n."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchledger.functions.metrics import sum_credit, total, sum_columns
from touchledger.functions.times import (
    SECONDS_PER_DAY,
    with_conversion_timestamp,
    with_session_timestamp,
)
from touchledger.journeys.build import Journeys
from touchledger.journeys.mix import compute_channel_mix
from touchledger.journeys.timeline import Timeline, has_journey, is_conversion
from touchledger.operators.ordered import EARLIER, LATER


def compute_equal_weights(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Return `conv_id`, `session_id` and the unrounded weight `ihc` for every session of every journey."""
    return split_credit_equally(Journeys.of(sessions, conversions, ids_only=True))


def split_credit_equally(journeys: Journeys) -> DataFrame:
    return journeys.expand().select(
        "conv_id", "session_id", (1.0 / F.col("sessions")).alias("ihc")
    )


def equal_session_weight() -> Column:
    """Return the weight a conversion assigns to each preceding session. Requires a timeline with journey sizes."""
    return F.when(has_journey(), 1.0 / F.col("sessions"))


def compute_equal_session_credit(
    sessions: DataFrame, conversions: DataFrame
) -> DataFrame:
    """Sum each session's weights across all its journeys without materializing the individual weights.

    Sessions that belong to no journey are excluded.
    """
    weight = equal_session_weight()
    with_credit = (
        Timeline.of(sessions, conversions)
        .with_journey_sizes()
        .annotate(
            journeys=LATER.count(is_conversion()),
            ihc=LATER.sum(weight),
            ihc_revenue=LATER.sum(weight * F.col("revenue")),
        )
    )
    journey_sessions = with_credit.sessions().where(F.col("journeys") > 0)
    return journey_sessions.select(
        "session_id", "channel_name", "event_date", "journeys", "ihc", "ihc_revenue"
    )


def aggregate_daily_credit(session_credit: DataFrame) -> DataFrame:
    """Sum `ihc` and `ihc_revenue` by channel and day, using the session date rather than the order date."""
    return session_credit.groupBy(
        "channel_name", F.col("event_date").alias("date")
    ).agg(*sum_columns("ihc", "ihc_revenue"))


def compute_next_order_weights(
    sessions: DataFrame, conversions: DataFrame
) -> DataFrame:
    """Assign each session only to its user's next order, and split that order's credit equally across its sessions."""
    order_struct = F.when(
        is_conversion(), F.struct("earlier_orders", "id", "sessions", "revenue")
    )
    assigned_sessions = (
        Timeline.of(sessions, conversions)
        .with_journey_sizes(earlier_orders=EARLIER.count(is_conversion()))
        .annotate(
            already_used=EARLIER.max(F.when(is_conversion(), F.col("sessions"))),
            next_order=LATER.min(order_struct),
        )
        .sessions()
        .where(F.col("next_order").isNotNull())
    )
    weight = 1.0 / (F.col("next_order.sessions") - F.coalesce("already_used", F.lit(0)))
    return assigned_sessions.select(
        "session_id",
        F.col("next_order.id").alias("conv_id"),
        (F.col("next_order.earlier_orders") + 1).alias("order_no"),
        weight.alias("ihc"),
        (weight * F.col("next_order.revenue")).alias("ihc_revenue"),
    )


def compute_lookback_credit(
    sessions: DataFrame, conversions: DataFrame, lookbacks: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Compute channel credit for each lookback window in `lookbacks`, given in days.

    The session count within d days of an order is the count before the order minus the count before a copy of
    the order shifted d days earlier.
    """
    shifted_conversions = (
        with_conversion_timestamp(conversions)
        .withColumn("days_back", F.explode(F.lit(sorted({0, *lookbacks}))))
        .withColumn(
            "at", F.col("at") - F.col("days_back").cast("long") * SECONDS_PER_DAY
        )
    )
    timestamped_sessions = with_session_timestamp(sessions)
    channel_mix = compute_channel_mix(
        Timeline.of_timed(timestamped_sessions, shifted_conversions), "days_back"
    )

    def count_touches_before(days: int) -> Column:
        return total("touches", where=F.col("days_back") == days)

    lookback_counts = [
        F.struct(
            F.lit(days).alias("lookback_days"),
            (count_touches_before(0) - count_touches_before(days)).alias("touches"),
        )
        for days in lookbacks
    ]
    journey_window = Window.partitionBy("conv_id", "lookback_days")
    return (
        channel_mix.groupBy("conv_id", "revenue", "channel_name")
        .agg(F.array(*lookback_counts).alias("within"))
        .select("conv_id", "revenue", "channel_name", F.inline("within"))
        .where(F.col("touches") > 0)
        .withColumn("ihc", F.col("touches") / F.sum("touches").over(journey_window))
        .groupBy("lookback_days", "channel_name")
        .agg(F.count("*").alias("journeys"), *sum_credit())
    )
