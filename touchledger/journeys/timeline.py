"""Each user's sessions and conversions as a single time-ordered event sequence.

A conversion's journey consists of all of its user's sessions strictly before it. Joining the two tables produces
O(sessions * conversions) rows per user. On a timeline, a journey is simply the preceding sessions, and the
journeys that contain a session are the following conversions. Journey sizes, first and last touches and
credit can therefore be computed as running aggregates in a single shuffle, regardless of journey length.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.functions.times import (
    with_conversion_timestamp,
    with_session_timestamp,
    filter_valid_timestamps,
)
from touchledger.operators.ordered import (
    EARLIER,
    OVERALL,
    WindowAggregate,
    OrderedGroups,
)
from touchledger.operators.skew import SkewedGroups


def is_session() -> Column:
    return F.col("is_session")


def is_conversion() -> Column:
    return ~is_session()


def has_journey() -> Column:
    """Return true for conversions with at least one preceding session. Requires `Timeline.with_journey_sizes`."""
    return is_conversion() & (F.col("sessions") > 0)


def first_touch(*columns: str) -> WindowAggregate:
    """Return the earliest preceding session as a struct of `at`, `id` and `columns`, breaking ties by smallest id."""
    return EARLIER.min(F.when(is_session(), F.struct("at", "id", *columns)))


def last_touch(*columns: str, among: Column | None = None) -> WindowAggregate:
    """Return the latest preceding session matching `among`, with the fields and tie-breaking of `first_touch`."""
    is_eligible = is_session() if among is None else is_session() & among
    return EARLIER.min(
        F.when(
            is_eligible, F.struct((-F.col("at")).alias("recency"), "at", "id", *columns)
        )
    )


@dataclass(frozen=True)
class Timeline:
    """Ordered union of sessions and conversions, with `id`, `at`, `is_session` and the other columns of both tables.

    Conversions sort before sessions with the same timestamp, which excludes those sessions from their journeys.
    Rows with an invalid timestamp are dropped.
    """

    groups: OrderedGroups

    @classmethod
    def of(cls, sessions: DataFrame, conversions: DataFrame) -> Timeline:
        return cls.of_timed(
            with_session_timestamp(sessions), with_conversion_timestamp(conversions)
        )

    @classmethod
    def of_timed(
        cls,
        sessions: DataFrame,
        conversions: DataFrame,
        by: Sequence[str] = ("user_id",),
        derived_from: Timeline | None = None,
    ) -> Timeline:
        """Build timelines partitioned by the `by` columns from rows that already have `at`.

        Pass the source timeline as `derived_from` to skip skew detection if it had no skewed users.
        """
        session_events = sessions.withColumnRenamed("session_id", "id").withColumn(
            "is_session", F.lit(True)
        )
        conversion_events = conversions.withColumnRenamed("conv_id", "id").withColumn(
            "is_session", F.lit(False)
        )
        events_df = session_events.unionByName(
            conversion_events, allowMissingColumns=True
        )
        # Detect skew before filtering on `at` so that the detection pass does not have to parse timestamps.
        skew = (
            derived_from.heavy.within(events_df, by)
            if derived_from
            else SkewedGroups.find(events_df, by)
        )
        return cls(
            OrderedGroups.of(
                filter_valid_timestamps(events_df),
                by,
                ["at", "is_session", "id"],
                skew,
                copy_heavy=True,
            )
        )

    @property
    def rows(self) -> DataFrame:
        return self.groups.rows

    @property
    def heavy(self) -> SkewedGroups:
        return self.groups.heavy

    def annotate(self, **aggregates: WindowAggregate) -> Timeline:
        return Timeline(self.groups.annotate(**aggregates))

    def where(self, condition: Column) -> Timeline:
        return Timeline(self.groups.where(condition))

    def with_journey_sizes(self, **aggregates: WindowAggregate) -> Timeline:
        """Add `sessions`, the count of preceding sessions, along with any other window aggregates."""
        return self.annotate(sessions=EARLIER.count(is_session()), **aggregates)

    def journey_members(self, **aggregates: WindowAggregate) -> DataFrame:
        """Like `with_journey_sizes`, but keep only conversions that have a journey and sessions that belong to one."""
        annotated = self.with_journey_sizes(
            _last_order_at=OVERALL.max(F.when(is_conversion(), F.col("at"))),
            **aggregates,
        )
        in_journey = is_session() & (F.col("at") < F.col("_last_order_at"))
        return annotated.rows.where(in_journey | has_journey()).drop("_last_order_at")

    def sessions(self) -> DataFrame:
        return self.rows.where(is_session()).withColumnRenamed("id", "session_id")

    def conversions(self) -> DataFrame:
        return self.rows.where(is_conversion()).withColumnRenamed("id", "conv_id")

    def journeys(self) -> DataFrame:
        """Return the conversions that have a journey."""
        return self.where(has_journey()).conversions()
