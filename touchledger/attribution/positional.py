"""Attribution models that credit a session by its position in the journey."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.attribution.equal import aggregate_daily_credit
from touchledger.functions.metrics import total
from touchledger.functions.times import (
    with_conversion_timestamp,
    with_session_timestamp,
)
from touchledger.journeys.mix import compute_channel_mix
from touchledger.journeys.timeline import (
    Timeline,
    first_touch,
    has_journey,
    is_conversion,
    is_session,
    last_touch,
)
from touchledger.operators.ordered import EARLIER, LATER
from touchledger.runtime.scratch import materialize


def compute_position_based_credit(
    sessions: DataFrame, conversions: DataFrame, end_weight: float = 0.4
) -> DataFrame:
    """Compute daily channel credit, giving `end_weight` to both the first and the last session of each journey.

    The middle sessions split the remainder equally. Journeys with one or two sessions are split equally.
    """
    session_struct = F.when(
        is_session(), F.struct("at", "id", "channel_name", "event_date")
    )
    has_middle_sessions = F.col("sessions") > 2
    middle_weight = F.when(
        is_conversion() & has_middle_sessions,
        (1 - 2 * end_weight) / (F.col("sessions") - 2),
    )
    timeline = (
        Timeline.of(sessions, conversions)
        .with_journey_sizes(
            first_step=EARLIER.min(session_struct),
            previous_step=EARLIER.max(session_struct),
        )
        .annotate(
            later_ihc=LATER.sum(middle_weight),
            later_revenue=LATER.sum(middle_weight * F.col("revenue")),
        )
    )

    def build_credit(session_col: str, ihc: Column, ihc_revenue: Column) -> Column:
        key_cols = (
            F.col(session_col)[name].alias(name)
            for name in ("channel_name", "event_date")
        )
        return F.struct(*key_cols, ihc.alias("ihc"), ihc_revenue.alias("ihc_revenue"))

    # Each conversion row emits credit for its journey's first and last session. A session is a middle session only
    # in journeys that also contain the next one, so each session row emits the middle weights of later conversions
    # for the previous session.
    endpoint_weight = F.when(has_middle_sessions, end_weight).otherwise(0.5)
    endpoint_credits = F.array(
        *(
            build_credit(endpoint, endpoint_weight, endpoint_weight * F.col("revenue"))
            for endpoint in ("first_step", "previous_step")
        )
    )
    middle_credits = F.array(
        build_credit("previous_step", F.col("later_ihc"), F.col("later_revenue"))
    )
    previous_is_middle = (
        is_session() & (F.col("sessions") >= 2) & (F.col("later_ihc") > 0)
    )
    credit_entries = F.when(has_journey(), endpoint_credits).when(
        previous_is_middle, middle_credits
    )
    return aggregate_daily_credit(timeline.rows.select(F.inline(credit_entries)))


def aggregate_channel_roles(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Count first-touch, last-touch and assisted conversions per channel, and sum their full revenue.

    A channel assists a conversion if it has a session in the journey other than the last touch.
    """
    timeline = Timeline.of(sessions, conversions)
    endpoint_channels = (
        timeline.with_journey_sizes(
            first=first_touch("channel_name"), last=last_touch("channel_name")
        )
        .journeys()
        .select(
            "conv_id",
            F.col("first.channel_name").alias("opener"),
            F.col("last.channel_name").alias("closer"),
        )
    )
    is_last_touch = F.col("channel_name") == F.col("closer")
    role_conditions = {
        "first": F.col("channel_name") == F.col("opener"),
        "last": is_last_touch,
        "assisted": ~is_last_touch | (F.col("touches") > 1),
    }
    return (
        compute_channel_mix(timeline)
        .join(endpoint_channels, "conv_id")
        .groupBy("channel_name")
        .agg(
            *(
                F.count_if(has_role).alias(f"{role}_conversions")
                for role, has_role in role_conditions.items()
            ),
            *(
                total("revenue", where=has_role).alias(f"{role}_revenue")
                for role, has_role in role_conditions.items()
            ),
        )
    )


def attribute_to_last_paid_click(
    sessions: DataFrame, costs: DataFrame, conversions: DataFrame
) -> DataFrame:
    """Attribute each order entirely to its last paid click, falling back to its last session.

    A paid click is a session that has a positive cost and is not an impression.
    """
    is_paid_click = F.col("cost").isNotNull() & (F.col("impression_interaction") != 1)
    flagged_sessions = materialize(
        with_session_timestamp(sessions)
        .join(costs.where(F.col("cost") > 0), "session_id", "left")
        .select(
            "session_id",
            "user_id",
            "at",
            "channel_name",
            is_paid_click.alias("is_paid"),
        )
    )
    timeline = Timeline.of_timed(
        flagged_sessions, with_conversion_timestamp(conversions)
    ).with_journey_sizes(
        last_paid=last_touch("channel_name", among=F.col("is_paid")),
        last=last_touch("channel_name"),
    )
    attributed_touch = F.coalesce("last_paid", "last")
    return timeline.journeys().select(
        "conv_id",
        attributed_touch["id"].alias("session_id"),
        attributed_touch["channel_name"].alias("channel_name"),
        F.col("last_paid").isNotNull().alias("is_paid_click"),
        (F.col("at") - attributed_touch["at"]).alias("lag_seconds"),
        "revenue",
    )
