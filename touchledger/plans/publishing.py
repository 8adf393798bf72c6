"""Result publishing: Parquet exports for downstream tools, and numbered report snapshots (editions) for audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.plans.incremental import apply_deliveries
from touchledger.runtime.files import ManagedFolder, SharedPath
from touchledger.scoring.job import Scoring
from touchledger.sources.folder import SourceFolder
from touchledger.sources.schemas import REPORT, WEIGHTS, Table
from touchledger.sources.store import TableStore

RESULT_TABLES = (WEIGHTS, REPORT)

REPORT_EDITIONS = Table(
    "report_editions", {"edition": "int", **REPORT.types}, key=("edition", *REPORT.key)
)


def publish_results(store: TableStore, output_dir: str) -> SourceFolder:
    """Compact the weights and report tables, export them to a new version folder under `output_dir`, and return it.

    Each table is written as `<table>.parquet`. The folder becomes visible only after both writes complete, so readers
    should use the highest version number. Earlier versions are left unchanged.
    """
    staging_dir = ManagedFolder.under(store.spark, output_dir, "_draft")
    for table in RESULT_TABLES:
        store.compact(table)
        store.read(table).write.parquet(
            SourceFolder(store.spark, staging_dir.path).location(table)
        )
        store.drop_superseded(table)
    version = 1 + max(
        (
            int(name)
            for name in SharedPath(store.spark, output_dir).names()
            if name.isdigit()
        ),
        default=0,
    )
    published_dir = SourceFolder(store.spark, f"{output_dir}/{version:06d}")
    staging_dir.rename_to(published_dir.path)
    return published_dir


def save_report_edition(store: TableStore, edition: int) -> None:
    """Snapshot the stored report as `edition`. Editions are immutable, so this is a no-op if it already exists."""
    if store.read(REPORT_EDITIONS).where(F.col("edition") == edition).isEmpty():
        store.append(
            REPORT_EDITIONS, store.read(REPORT).withColumn("edition", F.lit(edition))
        )


def load_edition(
    store: TableStore, edition: int, *feeds: DataFrame, scoring: Scoring | None = None
) -> None:
    """Apply one batch of the three feeds, then snapshot the report as `edition`."""
    apply_deliveries(store, *feeds, scoring)
    save_report_edition(store, edition)
