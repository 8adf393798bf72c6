"""Journey analytics: length distribution, channel paths, frequent channel itemsets and per-user fan-out."""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.functions.metrics import grand_total, total, sum_columns
from touchledger.journeys.build import compute_journey_sizes
from touchledger.journeys.mix import JOURNEY_KEY, compute_channel_mix
from touchledger.journeys.timeline import Timeline, is_session
from touchledger.operators.ordered import (
    EARLIER,
    OVERALL,
    OrderedGroups,
    with_row_number,
)
from touchledger.operators.quantiles import weighted_quantiles
from touchledger.runtime.scratch import materialize


def rank_users_by_fanout(
    sessions: DataFrame, conversions: DataFrame, top_n: int = 100
) -> DataFrame:
    """Rank users by the number of journey rows they generate. Shared ids and bots tend to rank highest."""
    user_stats_df = materialize(
        compute_journey_sizes(sessions, conversions)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("journeys"),
            F.sum("sessions").alias("journey_rows"),
            F.max("sessions").alias("longest_journey"),
        )
        .withColumn("rank_key", -F.col("journey_rows"))
    )
    top_users_df = user_stats_df.orderBy("rank_key", "user_id").limit(top_n)
    row_share = F.col("journey_rows") / grand_total(user_stats_df, "journey_rows")
    return with_row_number(top_users_df, "place", ["rank_key", "user_id"]).select(
        "user_id",
        F.col("place").cast("int"),
        "journeys",
        "journey_rows",
        "longest_journey",
        row_share.alias("row_share"),
    )


def compute_length_distribution(
    sessions: DataFrame, conversions: DataFrame
) -> DataFrame:
    """Return the journey count, revenue, median duration and cumulative share for each journey length."""
    timeline = Timeline.of(sessions, conversions)
    journeys_df = timeline.with_journey_sizes(
        first_at=EARLIER.min(F.when(is_session(), F.col("at")))
    ).journeys()
    durations_df = journeys_df.withColumns(
        {"seconds": F.col("at") - F.col("first_at"), "journeys": F.lit(1)}
    )
    stats_df = weighted_quantiles(
        durations_df,
        ["sessions"],
        "seconds",
        "journeys",
        {"median_seconds": 0.5},
        ["revenue"],
    )
    cumulative = OrderedGroups.of(materialize(stats_df), [], ["sessions"]).annotate(
        shorter=EARLIER.sum("journeys"), all_journeys=OVERALL.sum("journeys")
    )
    share = (F.col("shorter") + F.col("journeys")) / F.col("all_journeys")
    return cumulative.rows.select(
        "sessions",
        "journeys",
        "revenue",
        "median_seconds",
        share.alias("cumulative_share"),
    )


def rank_channel_paths(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Count and rank conversion paths, where a path is a journey's distinct channels ordered by first touch."""
    ordered_channels = F.sort_array(
        F.collect_list(F.struct("first_touch", "channel_name"))
    )["channel_name"]
    paths_df = (
        compute_channel_mix(Timeline.of(sessions, conversions))
        .groupBy(*JOURNEY_KEY, "revenue")
        .agg(
            F.array_join(ordered_channels, " > ").alias("channel_path"),
            F.sum("touches").alias("sessions"),
        )
        .groupBy("channel_path")
        .agg(
            F.count("*").alias("journeys"),
            *sum_columns("revenue"),
            F.avg("sessions").alias("mean_sessions"),
        )
        .withColumn("rank_key", -F.col("journeys"))
    )
    ranked_df = with_row_number(
        materialize(paths_df), "place", ["rank_key", "channel_path"]
    )
    return ranked_df.select(
        "channel_path", "place", "journeys", "revenue", "mean_sessions"
    )


def find_frequent_itemsets(
    sessions: DataFrame,
    conversions: DataFrame,
    min_journeys: int = 10,
    min_support: float = 0.02,
) -> DataFrame:
    """Find the channel itemsets that meet `min_journeys` and `min_support`, with their revenue, support and lift.

    Each iteration extends the itemsets by one channel in lexicographic order and prunes infrequent ones. Unlike
    MLlib's FP-growth, this also aggregates revenue and collapses journeys with the same channels into one row.
    """
    baskets_df = materialize(
        compute_channel_mix(Timeline.of(sessions, conversions))
        .groupBy(*JOURNEY_KEY, "revenue")
        .agg(F.sort_array(F.collect_list("channel_name")).alias("rest"))
        .groupBy("rest")
        .agg(F.count("*").alias("journeys"), *sum_columns("revenue"))
    )
    total_journeys = baskets_df.select(total("journeys")).first()[0]
    min_count = max(
        min_journeys, math.ceil(Fraction(str(min_support)) * total_journeys)
    )

    frequent_by_level = []
    prefixes_df = baskets_df.withColumn("members", F.array().cast("array<string>"))
    while not frequent_by_level or not frequent_by_level[-1].isEmpty():
        candidates_df = materialize(_extend_itemsets(prefixes_df))
        counts_df = candidates_df.groupBy("members").agg(
            *sum_columns("journeys", "revenue")
        )
        frequent_by_level.append(
            materialize(counts_df.where(F.col("journeys") >= min_count))
        )
        prefixes_df = candidates_df.join(frequent_by_level[-1], "members", "left_semi")

    support = F.col("journeys") / total_journeys
    item_support_df = frequent_by_level[0].select(
        F.col("members")[0].alias("member"), support.alias("member_support")
    )
    return (
        reduce(DataFrame.union, frequent_by_level)
        .withColumn("member", F.explode("members"))
        .join(item_support_df, "member")
        .groupBy("members", "journeys", "revenue")
        .agg(F.product("member_support").alias("by_chance"))
        .select(
            F.array_join("members", " + ").alias("channels"),
            F.size("members").alias("set_size"),
            "journeys",
            "revenue",
            support.alias("support"),
            (support / F.col("by_chance")).alias("lift"),
        )
    )


def _extend_itemsets(itemsets_df: DataFrame) -> DataFrame:
    """Generate candidates by appending each channel in `rest` to `members`; the channels after it become `rest`."""
    suffix = F.slice("rest", F.col("place") + 2, F.size("rest"))
    return (
        itemsets_df.select("*", F.posexplode("rest").alias("place", "channel"))
        .groupBy(
            F.array_append("members", F.col("channel")).alias("members"),
            suffix.alias("rest"),
        )
        .agg(*sum_columns("journeys", "revenue"))
    )
