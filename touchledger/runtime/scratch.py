"""Intermediate tables stored in the shared checkpoint folder, so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from touchledger.runtime.files import ManagedFolder
from touchledger.runtime.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope_folder", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local sessions fall back to a temporary folder if none is set."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    return _create_local_root()


@cache
def _create_local_root() -> str:
    return "file://" + tempfile.mkdtemp(prefix="touchledger-")


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a folder that is deleted when the enclosing `scratch_scope` exits or, outside a scope, on shutdown."""
    scope_path = _scope_folder.get()
    folder = ManagedFolder.under(spark, scope_path or get_scratch_root(spark), prefix)
    if scope_path is None:
        folder.remove_on_exit()
    return folder.path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders created in the block. DataFrames backed by them must not be used afterwards."""
    folder = ManagedFolder.under(spark, get_scratch_root(spark), "scope")
    token = _scope_folder.set(folder.path)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, folder: str | None = None
) -> DataFrame:
    """Write `rows` to a scratch Parquet table and read it back, using `spark` if given.

    This truncates the lineage and gives the optimizer accurate size statistics for choosing the next join strategy.
    If the table must outlive the current scope, pass an unused `folder` from `create_scratch_folder`, created outside it.
    """
    spark = spark or rows.sparkSession
    path = f"{folder or create_scratch_folder(spark, 'stage')}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
