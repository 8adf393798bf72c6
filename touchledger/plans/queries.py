"""Batch job entry points, each run against a temporary working copy of a directory of input tables.

They preview a job's output without modifying the directory. To persist the results, call the job with your
own store.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.functions.times import parse_iso_datetime
from touchledger.journeys.build import Journeys
from touchledger.operators.keyed import anti_join_keys, get_distinct_keys
from touchledger.plans import loading, publishing
from touchledger.plans.backfill import backfill
from touchledger.quality.constraints import filter_complete_rows
from touchledger.reporting import daily
from touchledger.runtime.scratch import materialize, create_scratch_folder
from touchledger.runtime.session import allow_duplicate_json_keys
from touchledger.scoring.replies import get_latest_weights
from touchledger.sources.folder import SourceFolder
from touchledger.sources.schemas import (
    CONVERSION_FEED,
    CONVERSIONS,
    CORE_TABLES,
    COST_FEED,
    FEEDS,
    REPLIES,
    REPORT,
    SESSION_FEED,
    SESSIONS,
    TOUCHPOINTS,
    WEIGHTS,
)
from touchledger.sources.store import TableStore

log = logging.getLogger(__name__)


def backfill_adjacent_ranges(
    spark: SparkSession,
    data_dir: str,
    boundaries: Sequence[str] = ("2025-02-01", "2025-02-15 12:00:00", "2025-03-01"),
) -> DataFrame:
    """Backfill all history into one store as consecutive equal-split attribution runs; return per-run statistics."""
    return backfill(TableStore.working_copy(spark, data_dir), boundaries)


def upsert_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the logged scorer responses into the stored weights, replacing whole conversions; return the table."""
    store = TableStore.working_copy(
        allow_duplicate_json_keys(spark), data_dir, WEIGHTS, REPLIES
    )
    store.upsert(WEIGHTS, get_latest_weights(store.read(REPLIES)))
    return store.read(WEIGHTS)


def touched_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conversions whose weights an upsert of the logged scorer responses would replace or insert."""
    responses_df = SourceFolder(allow_duplicate_json_keys(spark), data_dir).replies
    return get_distinct_keys(get_latest_weights(responses_df), WEIGHTS.replacement_key)


def retained_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored weights that an upsert of the logged scorer responses would leave unchanged."""
    return anti_join_keys(
        SourceFolder(spark, data_dir).weights, touched_conversions(spark, data_dir)
    )


def attributed_touchpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the report's touchpoint-level detail: each weight with its channel, date and revenue."""
    source = SourceFolder(spark, data_dir)
    return TableStore.temporary(spark).replace(
        TOUCHPOINTS,
        daily.build_touchpoints(source.sessions, source.conversions, source.weights),
    )


def scan_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all sessions, costs and conversions with their declared types and union them into a common schema."""
    return loading.union_input_tables(TableStore.working_copy(spark, data_dir))


def init_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create any missing core tables, preserving existing data; return column metadata for all core tables."""
    store = TableStore.working_copy(spark, data_dir)
    store.create_missing(CORE_TABLES)
    return loading.describe_tables(store, CORE_TABLES)
