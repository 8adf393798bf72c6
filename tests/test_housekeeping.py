"""Tests for pre-run input validation and post-run publishing, archiving and purging."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from tests.small_shop import EQUAL_REPORT, EQUAL_WEIGHTS, TABLES
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    deliveries,
    create_df,
    interrupted_at,
    count_written_rows,
)
from touchledger.plans.publishing import (
    REPORT_EDITIONS,
    save_report_edition,
    load_edition,
    publish_results,
)
from touchledger.runtime.files import SharedPath
from touchledger.sources.schemas import (
    CONVERSION_FEED,
    COST_FEED,
    COSTS,
    REPORT,
    SESSION_FEED,
    WEIGHTS,
)

STORED_REPORT = [row[:5] for row in EQUAL_REPORT]


@pytest.fixture
def finished(spark, shop_store):
    shop_store.replace(WEIGHTS, create_df(spark, WEIGHTS, EQUAL_WEIGHTS))
    shop_store.replace(REPORT, create_df(spark, REPORT, STORED_REPORT))
    return shop_store


def patch_rename_to_fail():
    return patch.object(SharedPath, "rename_to", side_effect=SimulatedCrash)


def test_publish_writes_plain_parquet_atomically(spark, finished, tmp_path):
    folder = tmp_path / "published"
    first_snapshot = publish_results(finished, str(folder))
    finished.upsert(
        WEIGHTS, create_df(spark, WEIGHTS, [("k1", "e1", 1.0), ("k2", "e1", 1.0)])
    )
    with patch_rename_to_fail(), pytest.raises(SimulatedCrash):
        publish_results(finished, str(folder))
    assert [str(path) for path in folder.glob("[0-9]*")] == [first_snapshot.path]
    second_snapshot = publish_results(finished, str(folder))
    assert_same_rows(pq.read_table(first_snapshot.location(WEIGHTS)), EQUAL_WEIGHTS)
    assert_same_rows(
        pq.read_table(second_snapshot.location(WEIGHTS)), finished.read(WEIGHTS)
    )
    assert count_written_rows(finished.root, WEIGHTS) == 2


def test_interrupted_load_saves_no_edition_and_saved_editions_are_immutable(
    spark, finished
):
    batch = (
        SESSION_FEED.empty(spark),
        deliveries(spark, COST_FEED, {1: ("e7", 3.0)}),
        CONVERSION_FEED.empty(spark),
    )
    save_report_edition(finished, 0)
    with interrupted_at(COSTS):
        load_edition(finished, 1, *batch)
    assert finished.writes(REPORT_EDITIONS) == 1
    load_edition(finished, 1, *batch)
    save_report_edition(finished, 0)
    assert_same_rows(
        finished.read(REPORT_EDITIONS).groupBy("edition").sum("cost"),
        [(0, 17.0), (1, 20.0)],
    )
