"""Tests that jobs filter out irrelevant rows before shuffling. All test data is synthetic."""

from __future__ import annotations

import json
from functools import partial

import pytest

from tests.small_shop import EQUAL_WEIGHTS, TABLES
from tests.support import (
    assert_same_rows,
    conversion,
    deliveries,
    create_df,
    session,
    settings,
    write_input_tables,
)
from touchledger.journeys.build import Journeys
from touchledger.reporting.daily import equal_split_report
from touchledger.sources.folder import SourceFolder
from touchledger.sources.schemas import (
    CONVERSIONS,
    SESSIONS,
)
from touchledger.sources.store import TableStore

UNAFFECTED_USER_COUNT = 5_000


@pytest.fixture
def crowded(spark, tmp_path):
    """Yield the small shop store plus many recent sessions from one non-converting user, with auto-broadcast disabled."""
    extra_sessions = [
        session(f"b{n}", "browser", "2023-09-09 09:00:00")
        for n in range(UNAFFECTED_USER_COUNT)
    ]
    folder = write_input_tables(
        tmp_path, {**TABLES, SESSIONS.name: TABLES[SESSIONS.name] + extra_sessions}
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield TableStore(spark, str(tmp_path / "store"), SourceFolder(spark, folder))


@pytest.fixture
def shuffled(spark, tmp_path_factory):
    """Return a function that runs a job with a dedicated event log and totals its shuffle write records or bytes."""

    def measure_shuffle_write(unit: str, job) -> int:
        context = spark._jsc.sc()
        jvm = spark._jvm
        log_dir = tmp_path_factory.mktemp("events")
        log_conf = (
            context.getConf()
            .set("spark.eventLog.compress", "false")
            .set("spark.eventLog.rolling.enabled", "false")
        )
        log_uri = jvm.java.net.URI(log_dir.as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "job", jvm.scala.Option.empty(), log_uri, log_conf
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            job()
            context.listenerBus().waitUntilEmpty()
        finally:
            context.removeSparkListener(listener)
            listener.stop()
        task_metrics = (
            json.loads(line).get("Task Metrics")
            for line in (log_dir / "job").read_text().splitlines()
        )
        return sum(
            metrics["Shuffle Write Metrics"][f"Shuffle {unit} Written"]
            for metrics in task_metrics
            if metrics
        )

    return measure_shuffle_write


@pytest.fixture
def rows_shuffled(shuffled):
    return partial(shuffled, "Records")


def test_steps_beyond_longest_selected_journey_are_not_shuffled(
    spark, crowded, rows_shuffled
):
    conversions = create_df(
        spark,
        CONVERSIONS,
        [*TABLES[CONVERSIONS.name], conversion("k9", "browser", "2023-09-10 00:00:00")],
    )
    journeys = Journeys.of(crowded.read(SESSIONS), conversions)
    short_journeys = journeys.expand(
        journeys.summaries.where("sessions <= 200")
    ).select("conv_id", "session_id")
    assert rows_shuffled(short_journeys.collect) < UNAFFECTED_USER_COUNT / 2
    assert_same_rows(short_journeys, [row[:2] for row in EQUAL_WEIGHTS])
