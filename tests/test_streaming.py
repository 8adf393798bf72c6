"""Test that streaming results are independent of row order, micro-batch boundaries and restarts."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    collect_rows,
    count_written_rows,
    session,
    settings,
)
from touchledger.sources.folder import SourceFolder
from touchledger.sources.schemas import (
    CONVERSION_FEED,
    CONVERSIONS,
    COST_FEED,
    INPUT_TABLES,
    REPLIES,
    REPORT,
    SESSION_FEED,
    SESSIONS,
    WEIGHTS,
)
from touchledger.streaming import landing, live_reports, monitors, queries, visitors
from touchledger.streaming.runner import StreamRunner, await_all

# Maps each streaming job to (query that defines its result, source tables, sink table).
JOBS = {
    live_reports.track_spend: (
        queries.stream_channel_spend,
        (SESSION_FEED, COST_FEED),
        live_reports.CHANNEL_SPEND,
    ),
    live_reports.attribute_orders: (
        queries.stream_conversion_attribution,
        (CONVERSION_FEED,),
        WEIGHTS,
    ),
    live_reports.track_report: (queries.stream_channel_report, INPUT_TABLES, REPORT),
    monitors.watch_traffic: (
        queries.stream_hourly_traffic,
        (SESSION_FEED,),
        monitors.HOURLY_TRAFFIC,
    ),
    monitors.watch_scorer: (
        queries.stream_scorer_health,
        (REPLIES,),
        monitors.SCORER_HEALTH,
    ),
    visitors.track_open_journeys: (
        queries.stream_open_journeys,
        (SESSIONS, CONVERSIONS),
        visitors.OPEN_JOURNEYS,
    ),
    visitors.detect_bursts: (
        queries.stream_session_bursts,
        (SESSIONS,),
        visitors.BURSTS,
    ),
}


@pytest.fixture
def inbox(spark, tmp_path):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield SourceFolder(spark, str(tmp_path / "inbox"))


def write_feed_file(inbox: SourceFolder, table, rows) -> None:
    table_dir = Path(inbox.location(table))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(table, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_half_of_feeds(inbox: SourceFolder, tables, half_index: int) -> None:
    for table in tables:
        rows = generate_edge_case_tables()[table.name]
        write_feed_file(
            inbox, table, random.Random(1).sample(rows, len(rows))[half_index::2]
        )


def test_replayed_rows_are_deduplicated_after_restart(inbox, store):
    for half_index in (0, 1, 0):
        write_half_of_feeds(inbox, [SESSION_FEED], half_index)
        await_all(landing.land_deliveries(inbox, StreamRunner(store)))
    ingested = landing.read_deliveries(store)
    assert_same_rows(
        SESSION_FEED.conform(ingested),
        create_arrow_table(
            SESSION_FEED, set(generate_edge_case_tables()[SESSION_FEED.name])
        ),
    )
    assert (
        Path(store.root) / "session_feed_landed" / "arrival_date=2025-02-10"
    ).is_dir()


def test_late_session_merges_adjacent_bursts_in_running_stream(inbox, store):
    def make_sessions(*times):
        return [session(time, "u", f"2025-01-01 {time}") for time in times]

    write_feed_file(
        inbox,
        SESSIONS,
        make_sessions(
            "10:00:00",
            "10:00:01",
            "10:20:00",
            "11:20:00",
            "11:20:01",
            "11:50:01",
            "12:20:02",
        ),
    )
    (query,) = visitors.detect_bursts(inbox, StreamRunner(store, interval="1 second"))
    try:
        query.processAllAvailable()
        assert collect_rows(store.read(visitors.BURSTS).select("sessions")) == [
            (3,),
            (3,),
        ]
        write_feed_file(inbox, SESSIONS, make_sessions("10:50:00"))
        query.processAllAvailable()
        assert collect_rows(store.read(visitors.BURSTS).select("sessions")) == [(7,)]
    finally:
        query.stop()


@pytest.mark.usefixtures("split_groups")
def test_single_user_batch_rewrites_only_one_row(inbox, store):
    for batch, users in enumerate([range(50), [0] * 200]):
        session_rows = [
            session(f"s{batch}-{n}", f"u{user}", "2025-01-01 10:00:00")
            for n, user in enumerate(users)
        ]
        write_feed_file(inbox, SESSIONS, session_rows)
        write_feed_file(inbox, CONVERSIONS, [])
        await_all(visitors.track_open_journeys(inbox, StreamRunner(store)))
    assert count_written_rows(store.root, visitors.OPEN_JOURNEYS) == 51
