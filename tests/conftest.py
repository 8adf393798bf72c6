from __future__ import annotations

import os

import pytest

from tests import small_shop
from tests.awkward_data import generate_edge_case_tables
from tests.support import FORCE_SPLIT_CONF, settings, write_input_tables
from touchledger.runtime.session import build_session
from touchledger.sources.folder import SourceFolder
from touchledger.sources.store import TableStore


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        # Retry failed tasks, as a cluster would.
        "local[*,2]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # Results must not depend on the session time zone, so run the tests in an unusual one.
            "spark.sql.session.timeZone": "Australia/Lord_Howe",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shop_data():
    """Return the directory containing a few months of a shop's sessions, costs and conversions."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_input_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_input_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def shop(spark, tmp_path_factory):
    """Return a `SourceFolder` for the `small_shop` dataset."""
    return SourceFolder(
        spark,
        write_input_tables(tmp_path_factory.mktemp("small_shop"), small_shop.TABLES),
    )


@pytest.fixture
def shop_store(spark, shop, tmp_path):
    return TableStore(spark, str(tmp_path / "store"), shop)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def split_groups(spark):
    """Force skew handling, so that even small groups are split and salted."""
    with settings(spark, FORCE_SPLIT_CONF):
        yield
