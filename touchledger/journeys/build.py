"""Expand journeys to one row per conversion and session, for jobs that need output at that grain."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.journeys.timeline import (
    Timeline,
    is_conversion,
    is_session,
    last_touch,
)
from touchledger.operators.skew import SkewedGroups, get_shuffle_partitions, salted_join
from touchledger.runtime.scratch import materialize

ENGAGEMENT_FLAGS = ("holder_engagement", "closer_engagement", "impression_interaction")

# Journey row columns, in the order that scorers receive them.
JOURNEY_COLUMNS = (
    "conversion_id",
    "session_id",
    "timestamp",
    "channel_label",
    "holder_engagement",
    "closer_engagement",
    "conversion",
    "impression_interaction",
)

# Each chunk of sessions is replicated for every later conversion, so keep chunks well below `piece_rows`.
_CHUNKS_PER_PIECE = 16


def compute_journey_sizes(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Return `conv_id`, `user_id` and the session count `sessions` for each conversion that has a journey."""
    return (
        Timeline.of(sessions, conversions)
        .with_journey_sizes()
        .journeys()
        .select("conv_id", "user_id", "sessions")
    )


@dataclass(frozen=True)
class Journeys:
    """Compact representation of journeys that can be filtered or batched before expansion.

    A user's sessions are numbered chronologically, so a journey of n sessions consists of steps 1 to n. `steps` holds
    the sessions that belong to any journey, and `summaries` holds each journey's `conv_id`, `user_id` and size.
    """

    steps: DataFrame
    summaries: DataFrame
    heavy_users: SkewedGroups

    @classmethod
    def of(
        cls, sessions: DataFrame, conversions: DataFrame, ids_only: bool = False
    ) -> Journeys:
        """Compute and materialize the journeys, with the columns `to_scorer_rows` needs unless `ids_only` is set."""
        step_columns = (
            []
            if ids_only
            else ["event_date", "event_time", "channel_name", *ENGAGEMENT_FLAGS]
        )
        summary_columns = [] if ids_only else ["last_session_id"]
        timeline = Timeline.of(sessions, conversions)
        events_df = materialize(
            timeline.journey_members(last_touch=last_touch())
            .withColumn(
                "last_session_id", F.when(is_conversion(), F.col("last_touch.id"))
            )
            .select(
                "user_id",
                "is_session",
                "id",
                "sessions",
                *step_columns,
                *summary_columns,
            )
        )
        session_id = F.col("id").alias("session_id")
        conv_id = F.col("id").alias("conv_id")
        step_no = (F.col("sessions") + 1).alias("step_no")
        return cls(
            events_df.where(is_session()).select(
                session_id, "user_id", step_no, *step_columns
            ),
            events_df.where(is_conversion()).select(
                conv_id, "user_id", "sessions", *summary_columns
            ),
            timeline.heavy,
        )

    def expand(self, summaries: DataFrame | None = None) -> DataFrame:
        """Join the given summaries (all by default) to their steps.

        The join key is the user and chunk of steps, so a very long journey is spread across tasks and a conversion
        only matches chunks within its journey. Chunks that match many conversions are also salted. The salt and
        partition counts are derived from the output size, which can be much larger than the input size.
        """
        summaries = self.summaries if summaries is None else summaries
        chunk_size = 1 + self.heavy_users.piece_rows // _CHUNKS_PER_PIECE
        join_keys = ["user_id", "chunk"]
        chunks_df = summaries.withColumn(
            "chunk", F.expr(f"explode(sequence(0, (sessions - 1) DIV {chunk_size}))")
        )
        rows_in_chunk = F.expr(f"least(sessions - chunk * {chunk_size}, {chunk_size})")
        skew, output_stats = SkewedGroups.weigh(
            chunks_df, join_keys, rows_in_chunk, F.max("sessions").alias("longest")
        )
        steps_df = self.steps.where(F.col("step_no") <= output_stats.longest)
        steps_df = steps_df.withColumn(
            "chunk", F.expr(f"(step_no - 1) DIV {chunk_size}")
        )
        num_partitions = min(
            get_shuffle_partitions(steps_df), 1 + output_stats.weight // skew.piece_rows
        )
        joined_df = salted_join(
            chunks_df, steps_df, join_keys, heavy=skew, partitions=num_partitions
        )
        return joined_df.where(F.col("step_no") <= F.col("sessions")).drop("chunk")


def to_scorer_rows(expanded_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Map expanded journeys to the scorer input schema, followed by `step_no` and `extra_columns`.

    `conversion` is 1 for the latest session. Timestamp ties are broken by the smallest id, so the
    flagged row is not always the last step.
    """
    mapped_df = expanded_df.withColumns(
        {
            "conversion_id": F.col("conv_id"),
            "timestamp": F.concat("event_date", F.lit(" "), "event_time"),
            "channel_label": F.col("channel_name"),
            "conversion": (F.col("session_id") == F.col("last_session_id")).cast("int"),
            **{flag: F.col(flag).cast("int") for flag in ENGAGEMENT_FLAGS},
        }
    )
    return mapped_df.select(*JOURNEY_COLUMNS, "step_no", *extra_columns)


def customer_journeys(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Return all journeys in the scorer input schema. Sort by `conversion_id` and `step_no` for journey order."""
    return to_scorer_rows(Journeys.of(sessions, conversions).expand())
