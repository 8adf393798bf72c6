"""Removal-effect attribution using a first-order Markov chain of converting and non-converting paths.

Transitions are counted on the timeline. The resulting linear system has one unknown per channel and is
solved with joins, using at most one row per channel pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.functions.metrics import grand_total, or_zero, total
from touchledger.journeys.timeline import Timeline
from touchledger.operators.ordered import EARLIER, LATER
from touchledger.runtime.scratch import materialize

_CONVERGENCE_TOLERANCE = 1e-16


def compute_removal_effect_credit(
    sessions: DataFrame, conversions: DataFrame
) -> DataFrame:
    """Allocate credit for converting paths by the drop in conversion probability when each channel is removed.

    A path is a user's sessions up to their next order. Sessions with no later order form a non-converting path.
    """
    transition_counts = materialize(_count_transitions(sessions, conversions))
    states = materialize(
        transition_counts.groupBy("channel_name").agg(
            total("moves").alias("visits"),
            total("starts").alias("starts"),
            total("moves", where=F.col("converts")).alias("orders"),
        )
    )
    transition_matrix = (
        transition_counts.where(F.col("next_channel").isNotNull())
        .join(states.select("channel_name", "visits"), "channel_name")
        .select(
            F.col("channel_name").alias("source"),
            F.col("next_channel").alias("target"),
            (F.col("moves") / F.col("visits")).alias("value"),
        )
    )
    solved_states = states.join(
        _solve_absorbing_chain(states, transition_matrix), "channel_name"
    )

    # The chain is fitted to complete paths, so it reproduces their conversion rate and visits per channel.
    # Dividing those visits by the expected visits per entry gives the probability of ever reaching the channel.
    total_paths = grand_total(states, "starts")
    total_orders = grand_total(states, "orders")
    orders_via_channel = F.least(
        F.col("visits") / F.col("visits_per_entry") * F.col("order_chance"),
        total_orders,
    )
    removal_effects = materialize(
        solved_states.select(
            "channel_name",
            (total_orders / total_paths).alias("base_probability"),
            ((total_orders - orders_via_channel) / total_paths).alias(
                "probability_without"
            ),
            or_zero(F.try_divide(orders_via_channel, total_orders)).alias(
                "removal_effect"
            ),
        )
    )
    share = or_zero(
        F.try_divide("removal_effect", grand_total(removal_effects, "removal_effect"))
    )
    return removal_effects.withColumn("ihc", total_orders * share)


def _count_transitions(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Count each channel's sessions by next state: a channel, a conversion or the end of the path."""
    event = F.struct("at", "is_session", "id", "channel_name")
    timeline = Timeline.of(sessions, conversions)
    with_neighbors = timeline.annotate(
        previous=EARLIER.max(event), next=LATER.min(event)
    ).sessions()
    is_path_start = ~F.col("previous.is_session").eqNullSafe(True)
    next_is_conversion = F.col("next.is_session").eqNullSafe(False)
    next_channel = F.col("next.channel_name").alias("next_channel")
    return with_neighbors.groupBy(
        "channel_name", next_channel, next_is_conversion.alias("converts")
    ).agg(F.count("*").alias("moves"), F.count_if(is_path_start).alias("starts"))


def _solve_absorbing_chain(
    states: DataFrame, transition_matrix: DataFrame
) -> DataFrame:
    """Return the conversion probability from each starting channel and the expected visits to that same channel.

    The fundamental matrix is the sum of all powers of the sparse transition matrix Q, computed by repeated
    squaring as (I + Q)(I + Q^2)(I + Q^4)...
    """
    channel = F.col("channel_name")
    expected_visits = states.select(
        channel.alias("source"), channel.alias("target"), F.lit(1.0).alias("value")
    )
    matrix_power = materialize(transition_matrix)
    while matrix_power.select(total("value")).first()[0] > _CONVERGENCE_TOLERANCE:
        expected_visits = materialize(
            _sum_entries(
                expected_visits.union(_multiply_entries(expected_visits, matrix_power))
            )
        )
        matrix_power = materialize(
            _sum_entries(_multiply_entries(matrix_power, matrix_power))
        )
    conversion_probs = states.select(
        channel.alias("target"), (F.col("orders") / F.col("visits")).alias("exit")
    )
    return (
        expected_visits.join(conversion_probs, "target")
        .groupBy(F.col("source").alias("channel_name"))
        .agg(
            total(F.col("value") * F.col("exit")).alias("order_chance"),
            total("value", where=F.col("source") == F.col("target")).alias(
                "visits_per_entry"
            ),
        )
    )


def _multiply_entries(left: DataFrame, right: DataFrame) -> DataFrame:
    joined = left.toDF("source", "via", "first").join(
        right.toDF("via", "target", "second"), "via"
    )
    return joined.select(
        "source", "target", (F.col("first") * F.col("second")).alias("value")
    )


def _sum_entries(entries: DataFrame) -> DataFrame:
    return entries.groupBy("source", "target").agg(F.sum("value").alias("value"))
