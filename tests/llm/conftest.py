from __future__ import annotations

import os

import pytest

from tests.support import settings


@pytest.fixture(scope="module")
def spark(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield spark


@pytest.fixture(scope="session")
def corpus_data():
    """Return the directory containing 1,000 documents in four languages, plus the labels and benchmark tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
