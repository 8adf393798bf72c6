"""Time-decay attribution: a session's weight halves for every half-life between the session and the order.

The order's timestamp cancels out within a journey, so a session at time t has the raw weight 2^(t / half-life),
which is normalized by the journey's total. Both the journey totals and each session's credit can then be computed
as running sums. Raw weights would overflow a double over decades, so time is bucketed into epochs (the `era`
column) and each raw weight is scaled relative to the end of an epoch. A journey uses the epoch of its latest session.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.attribution.equal import aggregate_daily_credit
from touchledger.functions.times import SECONDS_PER_WEEK
from touchledger.journeys.timeline import Timeline, is_conversion, is_session
from touchledger.operators.ordered import EARLIER, LATER
from touchledger.runtime.scratch import materialize

# Epoch length in half-lives. One epoch fits well within a double's range; weights two full epochs back underflow to 0.
_EPOCH_HALF_LIVES = 540

# Raw weights this small are lost to rounding in a sum of at least 1, regardless of how many there are.
_NEGLIGIBLE_WEIGHT = 2.0**-128


def compute_time_decay_credit(
    sessions: DataFrame, conversions: DataFrame, half_life: int = SECONDS_PER_WEEK
) -> DataFrame:
    """Compute daily time-decay credit per channel, with `half_life` in seconds."""
    epoch_seconds = _EPOCH_HALF_LIVES * half_life
    timeline = Timeline.of(sessions, conversions)
    reference_time = F.when(is_session(), F.col("at")).otherwise(
        F.col("last_session_at")
    )
    events = materialize(
        timeline.journey_members(
            last_session_at=EARLIER.max(F.when(is_session(), F.col("at")))
        )
        .withColumn("era", F.floor(reference_time / epoch_seconds))
        .select(
            "user_id",
            "era",
            "at",
            "is_session",
            "id",
            "channel_name",
            "event_date",
            "revenue",
        )
    )
    touches = events.where(is_session())
    orders = events.where(is_conversion())
    raw_weight = F.pow(
        2.0, (F.col("at") - (F.col("era") + 1) * epoch_seconds) / half_life
    )

    journey_totals = materialize(
        _with_journey_weight_totals(timeline, touches, orders, raw_weight)
    )
    return aggregate_daily_credit(
        _compute_session_credit(timeline, touches, journey_totals, raw_weight)
    )


def _with_journey_weight_totals(
    timeline: Timeline, touches: DataFrame, orders: DataFrame, raw_weight: Column
) -> DataFrame:
    """Add each journey's total raw weight, including sessions carried over from the end of the previous epoch."""
    carried_over = touches.where(raw_weight > _NEGLIGIBLE_WEIGHT).withColumn(
        "era", F.col("era") + 1
    )
    epoch_timeline = Timeline.of_timed(
        touches.union(carried_over), orders, ["user_id", "era"], derived_from=timeline
    )
    with_totals = epoch_timeline.annotate(
        journey_mass=EARLIER.sum(F.when(is_session(), raw_weight))
    )
    return with_totals.conversions().select(
        "user_id", "era", "at", "conv_id", "revenue", "journey_mass"
    )


def _compute_session_credit(
    timeline: Timeline, touches: DataFrame, orders: DataFrame, raw_weight: Column
) -> DataFrame:
    """Multiply each session's raw weight by the summed normalization factors of later orders, rescaled to its epoch."""
    # Apply the scale factor in two steps so that it doesn't underflow to 0 before the rate itself does.
    sqrt_scale = F.pow(2.0, -F.col("eras_back") * _EPOCH_HALF_LIVES / 2)
    rates = orders.withColumn("eras_back", F.explode(F.lit([0, 1, 2]))).withColumns(
        {
            "era": F.col("era") - F.col("eras_back"),
            "rate": sqrt_scale / F.col("journey_mass") * sqrt_scale,
        }
    )
    with_rates = Timeline.of_timed(
        touches, rates, ["user_id", "era"], derived_from=timeline
    ).annotate(
        rates=LATER.sum("rate"),
        revenue_rates=LATER.sum(F.col("rate") * F.col("revenue")),
    )
    return with_rates.sessions().withColumns(
        {
            "ihc": raw_weight * F.col("rates"),
            "ihc_revenue": raw_weight * F.col("revenue_rates"),
        }
    )
