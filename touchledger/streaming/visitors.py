"""User-level streaming queries: session burst detection and journeys that have not yet converted.

The history of a shared user ID is too large for a single streaming state entry. It is persisted in a table
instead, and each micro-batch recomputes the results for the affected users from that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchledger.functions.metrics import or_zero, sum_columns
from touchledger.functions.times import (
    with_conversion_timestamp,
    with_session_timestamp,
    filter_valid_timestamps,
)
from touchledger.journeys.timeline import is_conversion, is_session
from touchledger.operators.keyed import semi_join_keys
from touchledger.operators.ordered import EARLIER, OrderedGroups
from touchledger.operators.skew import salted_join
from touchledger.runtime.scratch import materialize
from touchledger.sources.folder import SourceFolder
from touchledger.sources.schemas import CONVERSIONS, SESSIONS, Table
from touchledger.streaming.runner import StreamRunner

_VISITOR_KEY = ["user_id", "channel_name"]

BURST_CELLS = Table(
    "burst_cells",
    {
        "user_id": "string",
        "channel_name": "string",
        "cell": "bigint",
        "first_at": "bigint",
        "last_at": "bigint",
        "sessions": "bigint",
    },
    key=(*_VISITOR_KEY, "cell"),
)

BURSTS = Table(
    "session_bursts",
    {
        "user_id": "string",
        "channel_name": "string",
        "first_at": "timestamp",
        "last_at": "timestamp",
        "sessions": "bigint",
    },
    key=(*_VISITOR_KEY, "first_at"),
    replaced_by=tuple(_VISITOR_KEY),
)

USER_EVENTS = Table(
    "user_events",
    {
        "is_session": "boolean",
        "id": "string",
        "user_id": "string",
        "at": "bigint",
        "channel_name": "string",
    },
    key=("is_session", "id"),
    optional=("channel_name",),
)

OPEN_JOURNEYS = Table(
    "open_journeys",
    {
        "user_id": "string",
        "open_sessions": "bigint",
        "first_at": "timestamp",
        "last_at": "timestamp",
        "last_channel": "string",
        "earlier_orders": "bigint",
    },
    key=("user_id",),
)


def detect_bursts(
    source: SourceFolder, runner: StreamRunner, gap: int = 1800, min_sessions: int = 3
) -> list[StreamingQuery]:
    """Maintain a table of bursts per user and channel: consecutive sessions at most `gap` seconds apart.

    The stream aggregates sessions into tumbling windows (cells) of `gap` seconds. All sessions in a cell
    belong to the same burst, so bursts are built by merging cells, and a late-arriving session that bridges
    two bursts is handled like any other cell update.
    """
    cells = (
        filter_valid_timestamps(with_session_timestamp(source.stream(SESSIONS)))
        .groupBy(*_VISITOR_KEY, F.floor(F.col("at") / gap).alias("cell"))
        .agg(
            F.min("at").alias("first_at"),
            F.max("at").alias("last_at"),
            F.count("*").alias("sessions"),
        )
    )
    store = runner.store

    def upsert_batch(batch_df: DataFrame) -> None:
        store.upsert(BURST_CELLS, batch_df)
        affected_cells = materialize(
            semi_join_keys(store.read(BURST_CELLS), batch_df, _VISITOR_KEY)
        )
        store.upsert(
            BURSTS,
            _merge_cells_into_bursts(affected_cells, gap).where(
                F.col("sessions") >= min_sessions
            ),
        )

    return [runner.for_each_batch(BURSTS.name, cells, upsert_batch)]


def _merge_cells_into_bursts(cells: DataFrame, gap: int) -> DataFrame:
    is_burst_start = F.col("previous_at").isNull() | (
        F.col("first_at") - F.col("previous_at") > gap
    )
    burst_start_at = F.when(is_burst_start, F.col("first_at"))
    return (
        OrderedGroups.of(cells, _VISITOR_KEY, ["cell"])
        .annotate(previous_at=EARLIER.max("last_at"))
        .annotate(opened_at=EARLIER.max(burst_start_at))
        .rows.groupBy(
            *_VISITOR_KEY,
            F.timestamp_seconds(F.coalesce(burst_start_at, "opened_at")).alias(
                "first_at"
            ),
        )
        .agg(
            F.timestamp_seconds(F.max("last_at")).alias("last_at"),
            *sum_columns("sessions"),
        )
    )


def track_open_journeys(
    source: SourceFolder, runner: StreamRunner
) -> list[StreamingQuery]:
    """Maintain a table of users who have sessions with no subsequent conversion, as a retargeting audience."""
    sessions = with_session_timestamp(source.stream(SESSIONS)).select(
        F.lit(True), "session_id", "user_id", "at", "channel_name"
    )
    conversions = with_conversion_timestamp(source.stream(CONVERSIONS)).select(
        F.lit(False), "conv_id", "user_id", "at", F.lit(None)
    )
    events = filter_valid_timestamps(
        sessions.union(conversions).toDF(*USER_EVENTS.columns)
    )
    store = runner.store

    def upsert_batch(batch_df: DataFrame) -> None:
        store.upsert(USER_EVENTS, batch_df)
        affected_events = materialize(
            semi_join_keys(store.read(USER_EVENTS), batch_df, ["user_id"])
        )
        store.upsert(
            OPEN_JOURNEYS, _compute_open_journeys(affected_events), keys=batch_df
        )

    return [runner.for_each_batch(OPEN_JOURNEYS.name, events, upsert_batch)]


def _compute_open_journeys(events: DataFrame) -> DataFrame:
    conversions = events.where(is_conversion())
    conversion_stats = conversions.groupBy("user_id").agg(
        F.max("at").alias("last_order_at"), F.count("*").alias("orders")
    )
    return (
        salted_join(events.where(is_session()), conversion_stats, ["user_id"], "left")
        .where(
            F.col("last_order_at").isNull() | (F.col("at") >= F.col("last_order_at"))
        )
        .groupBy("user_id")
        .agg(
            F.count("*").alias("open_sessions"),
            F.timestamp_seconds(F.min("at")).alias("first_at"),
            F.timestamp_seconds(F.max("at")).alias("last_at"),
            F.min_by("channel_name", F.struct(-F.col("at"), "id")).alias(
                "last_channel"
            ),
            or_zero(F.max("orders")).alias("earlier_orders"),
        )
    )
