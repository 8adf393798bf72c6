"""Streaming jobs that incrementally update spend, weights and the channel report."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchledger.attribution.equal import (
    compute_equal_session_credit,
    compute_equal_weights,
)
from touchledger.operators.keyed import get_latest_records, semi_join_keys
from touchledger.quality.constraints import filter_complete_rows
from touchledger.reporting.daily import (
    get_channel_days,
    costed_sessions,
    filter_sessions_by_channel_days,
    sum_by_channel_day,
    with_credit,
)
from touchledger.runtime.scratch import materialize
from touchledger.runtime.threads import concurrently
from touchledger.sources.folder import SourceFolder
from touchledger.sources.schemas import (
    CONVERSION_FEED,
    CONVERSIONS,
    COST_FEED,
    INPUT_TABLES,
    REPORT,
    SESSION_FEED,
    WEIGHTS,
    Table,
)
from touchledger.sources.store import TableStore
from touchledger.streaming.runner import StreamRunner

CURRENT_SESSIONS = Table(
    "current_session_spend",
    {
        "session_id": "string",
        "channel_name": "string",
        "event_date": "string",
        "cost": "double",
    },
    key=("session_id",),
    optional=("cost",),
)

CHANNEL_SPEND = Table(
    "channel_spend",
    {
        "channel_name": "string",
        "date": "string",
        "sessions": "bigint",
        "costed_sessions": "bigint",
        "cost": "double",
    },
    key=("channel_name", "date"),
)

SESSION_CREDIT = Table(
    "session_credit",
    {"session_id": "string", "ihc": "double", "ihc_revenue": "double"},
    key=("session_id",),
)


def _union_streams(streams: list[DataFrame]) -> DataFrame:
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), streams
    )


def track_spend(source: SourceFolder, runner: StreamRunner) -> list[StreamingQuery]:
    """Maintain daily channel spend from the session and cost feeds, regardless of arrival order.

    The streaming state holds each session's latest delivery from each feed. A correction can change a session's
    channel or date, so both its old and its new channel day are re-aggregated.
    """
    sessions_df = filter_complete_rows(
        source.stream(SESSION_FEED), SESSION_FEED
    ).select(
        "session_id",
        F.struct("delivery_id", "channel_name", "event_date").alias("visit"),
    )
    costs_df = filter_complete_rows(source.stream(COST_FEED), COST_FEED).select(
        "session_id", F.struct("delivery_id", "cost").alias("price")
    )
    latest_df = (
        _union_streams([sessions_df, costs_df])
        .groupBy("session_id")
        .agg(F.max("visit").alias("visit"), F.max("price").alias("price"))
        .where(F.col("visit").isNotNull())
        .select("session_id", "visit.channel_name", "visit.event_date", "price.cost")
    )
    store = runner.store

    def upsert_spend(batch_df: DataFrame) -> None:
        previous_df = store.read(CURRENT_SESSIONS).join(
            batch_df, "session_id", "left_semi"
        )
        affected_days_df = materialize(get_channel_days(previous_df.union(batch_df)))
        session_metrics_df = filter_sessions_by_channel_days(
            store.preview(CURRENT_SESSIONS, batch_df), affected_days_df
        ).withColumns(
            {
                "sessions": F.lit(1),
                "costed_sessions": F.col("cost").isNotNull().cast("int"),
            }
        )
        # Upsert the sessions last so that a replayed batch can still find their previous channel days.
        store.upsert(
            CHANNEL_SPEND,
            sum_by_channel_day(
                session_metrics_df, "sessions", "costed_sessions", "cost"
            ),
            affected_days_df,
        )
        store.upsert(CURRENT_SESSIONS, batch_df)

    return [runner.for_each_batch(CHANNEL_SPEND.name, latest_df, upsert_spend)]


def attribute_orders(
    source: SourceFolder, runner: StreamRunner
) -> list[StreamingQuery]:
    """Compute equal-split weights for orders as they arrive, replacing the weights of corrected orders."""
    deliveries_df = filter_complete_rows(
        source.stream(CONVERSION_FEED), CONVERSION_FEED
    )
    orders_df = get_latest_records(
        deliveries_df.select("delivery_id", *CONVERSIONS.columns),
        ["conv_id"],
        "delivery_id",
    )

    def upsert_weights(batch_df: DataFrame) -> None:
        user_sessions_df = semi_join_keys(source.sessions, batch_df, ["user_id"])
        runner.store.upsert(
            WEIGHTS,
            compute_equal_weights(materialize(user_sessions_df), batch_df),
            keys=batch_df,
        )

    return [runner.for_each_batch(WEIGHTS.name, orders_df, upsert_weights)]


def track_report(source: SourceFolder, runner: StreamRunner) -> list[StreamingQuery]:
    """Maintain the equal-split report as new sessions, costs and orders arrive in any order.

    Incoming rows are upserted into the store's own input tables, so the store must not inherit those tables.
    """
    inputs_df = _union_streams(
        [
            source.stream(table).select(F.struct("*").alias(table.name))
            for table in INPUT_TABLES
        ]
    )
    return [
        runner.for_each_batch(
            REPORT.name,
            inputs_df,
            lambda batch_df: _update_report(runner.store, batch_df),
        )
    ]


def _update_report(store: TableStore, batch_df: DataFrame) -> None:
    """Recompute session credit for the batch's users and re-aggregate the affected channel days."""

    def upsert_input(table: Table) -> DataFrame:
        return store.upsert(
            table,
            batch_df.where(F.col(table.name).isNotNull()).select(f"{table.name}.*"),
        )

    upserted_dfs = concurrently(
        store.spark, (partial(upsert_input, table) for table in INPUT_TABLES)
    )
    new_sessions_df, new_costs_df, new_conversions_df = upserted_dfs
    sessions_df, costs_df, conversions_df = map(store.read, INPUT_TABLES)

    users_df = new_sessions_df.select("user_id").union(
        new_conversions_df.select("user_id")
    )
    history_tasks = (
        partial(materialize, semi_join_keys(df, users_df, ["user_id"]))
        for df in (sessions_df, conversions_df)
    )
    credit_df = store.upsert(
        SESSION_CREDIT,
        compute_equal_session_credit(*concurrently(store.spark, history_tasks)),
    )

    affected_ids_df = reduce(
        DataFrame.union,
        (df.select("session_id") for df in (credit_df, new_sessions_df, new_costs_df)),
    )
    affected_days_df = materialize(
        get_channel_days(sessions_df.join(affected_ids_df, "session_id", "left_semi"))
    )
    spend_df = costed_sessions(
        filter_sessions_by_channel_days(sessions_df, affected_days_df), costs_df
    )
    session_metrics_df = with_credit(
        spend_df, store.read(SESSION_CREDIT), ["session_id"]
    )
    store.upsert(
        REPORT, sum_by_channel_day(session_metrics_df, "cost", "ihc", "ihc_revenue")
    )
