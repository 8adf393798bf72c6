"""Identity resolution: link user ids that belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.operators.components import connected_components
from touchledger.operators.ordered import OVERALL, OrderedGroups
from touchledger.operators.skew import salted_join
from touchledger.runtime.scratch import materialize


def resolve_identities(session_records: DataFrame) -> DataFrame:
    """Group user ids that share a `session_id` in `session_records`, directly or transitively.

    Returns each linked `user_id` with its `person_id` (the smallest id in its group) and `group_size`. Each id in
    a session is linked to the session's smallest id, which yields the same connected components as pairwise edges.
    """
    session_users = session_records.select("session_id", "user_id").dropna()
    id_bounds = session_users.groupBy("session_id").agg(
        F.min("user_id").alias("anchor"), F.max("user_id").alias("largest")
    )
    multi_user_sessions = materialize(
        id_bounds.where(F.col("anchor") != F.col("largest")).drop("largest")
    )
    edges = salted_join(session_users, multi_user_sessions, ["session_id"]).select(
        "user_id", "anchor"
    )
    identity_map = materialize(connected_components(edges).toDF("user_id", "person_id"))
    with_group_sizes = OrderedGroups.of(
        identity_map, ["person_id"], ["user_id"]
    ).annotate(group_size=OVERALL.count())
    return with_group_sizes.rows.select("user_id", "person_id", "group_size")


def replace_with_person_ids(df: DataFrame, identity_map: DataFrame) -> DataFrame:
    """Replace each stitched `user_id` with its `person_id`, so that a journey can span multiple user ids."""
    joined = salted_join(
        df, identity_map.select("user_id", "person_id"), ["user_id"], "left"
    )
    return joined.withColumn("user_id", F.coalesce("person_id", "user_id")).select(
        *df.columns
    )
