"""Tests for CLI argument handling, output files and exit codes."""

from __future__ import annotations

import json

import pytest

from tests.small_shop import EQUAL_REPORT
from tests.support import assert_same_rows
from touchledger.catalog import get_all_queries
from touchledger.cli import SCORER_ENV_VARS, main
from touchledger.sources.schemas import WEIGHTS
from touchledger.streaming.visitors import OPEN_JOURNEYS


def test_run_defaults_to_hosted_scorer_and_fails_without_credentials(
    spark, shop, store, monkeypatch, caplog
):
    for name in SCORER_ENV_VARS:
        monkeypatch.delenv(name, raising=False)
    assert main(["run", "--input", shop.path, "--output", store.root], spark) == 1
    assert "api_key" in caplog.text and not store.has(WEIGHTS)


def test_query_writes_named_query_result(spark, shop, tmp_path):
    assert (
        main(
            [
                "query",
                "equal_split_report",
                "--input",
                shop.path,
                "--output",
                str(tmp_path / "result"),
            ],
            spark,
        )
        == 0
    )
    assert_same_rows(spark.read.parquet(str(tmp_path / "result")), EQUAL_REPORT)


def test_stream_processes_available_data_and_exits(spark, shop, store):
    assert (
        main(
            ["stream", "open-journeys", "--input", shop.path, "--output", store.root],
            spark,
        )
        == 0
    )
    assert {row.user_id for row in store.read(OPEN_JOURNEYS).collect()} == {"ub", "uc"}


def test_list_prints_all_query_names(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_all_queries()
    )
