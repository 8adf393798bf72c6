"""User-level sampling, which keeps every sampled journey complete."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.functions.metrics import sum_columns
from touchledger.reporting.daily import costed_sessions
from touchledger.sources.folder import SourceFolder
from touchledger.sources.schemas import CONVERSIONS, COSTS, SESSIONS
from touchledger.sources.store import TableStore

_HASH_BUCKETS = 1_000_000_000


def is_sampled_user(fraction: float, seed: int) -> Column:
    """Return whether the row's user is in the sample, based only on a hash of the user id and the seed."""
    return (
        F.pmod(F.xxhash64(F.lit(seed), "user_id"), F.lit(_HASH_BUCKETS))
        < fraction * _HASH_BUCKETS
    )


def write_sample(
    source: SourceFolder, target: TableStore, fraction: float = 0.1, seed: int = 0
) -> None:
    """Write all sessions, costs and conversions of the sampled users to `target` for use as pipeline input."""
    sessions = target.replace(
        SESSIONS, source.sessions.where(is_sampled_user(fraction, seed))
    )
    target.replace(COSTS, source.costs.join(sessions, "session_id", "left_semi"))
    target.replace(
        CONVERSIONS, source.conversions.where(is_sampled_user(fraction, seed))
    )


def aggregate_user_totals(
    sessions: DataFrame, costs: DataFrame, conversions: DataFrame
) -> DataFrame:
    """Aggregate session count, conversion count, cost and revenue per user."""
    session_metrics = costed_sessions(sessions, costs).select(
        "user_id", F.lit(1).alias("sessions"), "cost"
    )
    conversion_metrics = conversions.select(
        "user_id", F.lit(1).alias("conversions"), "revenue"
    )
    combined = session_metrics.unionByName(conversion_metrics, allowMissingColumns=True)
    return combined.groupBy("user_id").agg(
        *sum_columns("sessions", "conversions", "cost", "revenue")
    )
