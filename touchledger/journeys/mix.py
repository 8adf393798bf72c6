"""Count sessions per journey and channel without expanding journeys to one row per session."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchledger.journeys.timeline import Timeline, is_conversion
from touchledger.operators.ordered import EARLIER, LATER, OVERALL, OrderedGroups
from touchledger.operators.skew import explode_range, shuffle_join
from touchledger.runtime.scratch import materialize

# Composite key of a journey. The channel mix is already partitioned by these columns.
JOURNEY_KEY = ("user_id", "order_no")


def compute_channel_mix(timeline: Timeline, *conversion_columns: str) -> DataFrame:
    """Return one row per journey and channel in that journey.

    In addition to `user_id`, `conv_id`, `revenue` and any `conversion_columns`, each row has `order_no`, the
    sequence number among the user's conversions with a valid timestamp; `touches`, the channel's session count
    in the journey; and `first_touch`, the timestamp and id of the earliest of those sessions.

    Sessions are first counted per leg, the interval leading up to a user's next order. The running total
    over a channel's legs is then forward-filled to every order until the channel's next leg.
    """
    annotated = timeline.annotate(
        earlier_orders=EARLIER.count(is_conversion()),
        orders=OVERALL.count(is_conversion()),
    )
    legs_df = materialize(
        annotated.sessions()
        .where(F.col("earlier_orders") < F.col("orders"))
        .groupBy(
            "user_id",
            "channel_name",
            (F.col("earlier_orders") + 1).alias("leg"),
            "orders",
        )
        .agg(
            F.count("*").alias("leg_touches"),
            F.min(F.struct("at", "session_id")).alias("first_touch"),
        )
    )
    group_keys = ["user_id", "channel_name"]
    cumulative = OrderedGroups.of(
        legs_df, group_keys, ["leg"], timeline.heavy.within(legs_df, group_keys)
    ).annotate(
        earlier_touches=EARLIER.sum("leg_touches"),
        first_touch=OVERALL.min("first_touch"),
        next_leg=LATER.min("leg"),
    )
    order_timeline = timeline.where(is_conversion())
    skewed_users = timeline.heavy.within(order_timeline.rows, ["user_id"])
    last_order_no = F.coalesce(F.col("next_leg") - 1, "orders")
    touches_df = explode_range(
        cumulative.rows, "order_no", F.col("leg"), last_order_no, skewed_users
    ).select(
        *JOURNEY_KEY,
        "channel_name",
        (F.col("earlier_touches") + F.col("leg_touches")).alias("touches"),
        "first_touch",
    )
    numbered_orders_df = (
        order_timeline.annotate(earlier_orders=EARLIER.count())
        .conversions()
        .select(
            "user_id",
            (F.col("earlier_orders") + 1).alias("order_no"),
            "conv_id",
            "revenue",
            *conversion_columns,
        )
    )
    return shuffle_join(touches_df, numbered_orders_df, JOURNEY_KEY)


def over_journey_window(aggregate: Column) -> Column:
    """Evaluate an aggregate over a window partitioned by journey, covering all of the journey's channels."""
    return aggregate.over(Window.partitionBy(*JOURNEY_KEY))


def equal_share() -> Column:
    """Return a channel's share of its journey when all sessions are weighted equally (linear attribution)."""
    return F.col("touches") / over_journey_window(F.sum("touches"))
