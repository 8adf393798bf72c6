"""Tests for sending journeys to a scorer. All scorers run in-process, and all URLs and API keys are fake."""

from __future__ import annotations

import http.client
import io
import json
import os
import urllib.error
import urllib.response
import weakref
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pytest
from tests.support import assert_same_rows, create_df, collect_rows
from touchledger.scoring.replies import explode_reply_items, with_validation_result
from touchledger.scoring.verdicts import validate_reply
from touchledger.sources.folder import SourceFolder
from touchledger.sources.schemas import REPLIES

SCORER_URL = "https://scorer.example/score"


def make_call_recorder(path: Path):
    """Return a function that appends its argument to a file, so tests can observe calls made on Spark workers."""
    path.touch()

    def record(value) -> None:
        with path.open("a") as file:
            print(value, file=file)

    return record


def test_duplicate_json_keys_use_last_value(spark):
    body = '{"statusCode": 500, "statusCode": 200, "value": [{"conversion_id": "c", "ihc": 0, "ihc": 1}]}'
    replies = create_df(
        spark, REPLIES, [(7, 3, 1, datetime(2025, 1, 1), ["c"], 200, body)]
    )
    assert collect_rows(explode_reply_items(replies)) == [(7, 1, 3, "c", None, 1.0)]


def test_python_and_spark_reply_validation_return_same_failures_and_items(
    spark, awkward_data
):
    replies = (
        SourceFolder(spark, awkward_data)
        .replies.where("http_status IS NOT NULL")
        .distinct()
    )
    expected_items = []
    for reply in with_validation_result(replies).drop("items").collect():
        failure_reason, parsed_items = validate_reply(reply.http_status, reply.body)
        assert failure_reason == reply.failure, reply.body
        expected_items += [
            (reply.response_id, *item.values()) for item in parsed_items or []
        ]
    assert_same_rows(
        explode_reply_items(replies).drop("item_no", "request_id"), expected_items
    )
