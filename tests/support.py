"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import io
import math
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from touchledger.catalog import with_shared_ctes
from touchledger.operators.skew import MIN_SPLIT_ROWS_SETTING
from touchledger.runtime.files import SharedPath
from touchledger.sources.schemas import (
    FEEDS,
    HOLDOUTS,
    INPUT_TABLES,
    REPLIES,
    WEIGHTS,
    Table,
)

ALL_INPUTS = (*INPUT_TABLES, WEIGHTS, REPLIES, HOLDOUTS, *FEEDS)

# Lower the split threshold so that even a few hundred rows exercise the skew handling used on a cluster.
FORCE_SPLIT_CONF = {MIN_SPLIT_ROWS_SETTING: "4"}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def create_arrow_table(table: Table, rows: Iterable[Sequence]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in table.types.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(table.columns, row, strict=True)) for row in rows], schema
    )


def create_df(spark: SparkSession, table: Table, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table, rows))


def write_input_tables(
    folder: Path, rows_by_table: Mapping[str, Iterable[Sequence]]
) -> str:
    """Write all input tables to `folder` as Parquet. Tables missing from `rows_by_table` are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in ALL_INPUTS:
        pq.write_table(
            create_arrow_table(table, rows_by_table.get(table.name, [])),
            folder / f"{table.name}.parquet",
        )
    return str(folder)


def session(
    session_id: str,
    user_id: str,
    timestamp: str,
    channel: str = "Email",
    flags: Sequence[int] = (0, 0, 0),
) -> tuple:
    return (session_id, user_id, *timestamp.split(" "), channel, *flags)


def conversion(
    conv_id: str, user_id: str, timestamp: str, revenue: float = 10.0
) -> tuple:
    return (conv_id, user_id, *timestamp.split(" "), revenue)


def deliveries(
    spark: SparkSession, feed: Table, rows_by_id: Mapping[int, tuple]
) -> DataFrame:
    return create_df(
        spark,
        feed,
        [
            (delivery_id, datetime(2023, 9, 9), *row)
            for delivery_id, row in rows_by_id.items()
        ],
    )


def count_written_rows(root: str, table: Table) -> int:
    """Count the rows in all data files of a stored table, including superseded ones."""
    return sum(
        pq.read_metadata(path).num_rows
        for path in Path(root, table.name).glob("*/rows/*.parquet")
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_sql(folder: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with the tables in `folder` registered as views."""
    with duckdb.connect() as connection:
        for table in ALL_INPUTS:
            connection.read_parquet(f"{folder}/{table.name}.parquet").create_view(
                table.name
            )
        return connection.sql(statement).to_arrow_table()


def select(folder: str, statement: str) -> list[tuple]:
    """Run a SQL statement that may reference the library's shared CTEs and return its rows."""
    return collect_rows(run_sql(folder, with_shared_ctes(statement)))


def collect_rows(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Collect a result as plain tuples, with timestamps as naive UTC datetimes."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns), strict=True)
    return [
        tuple(
            value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for value in row
        )
        for row in result
    ]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that two results match, ignoring row order. Floats use a tolerance because summation order can vary."""
    actual, expected = collect_rows(actual), collect_rows(expected)
    float_indices = {
        i
        for row in actual + expected
        for i, value in enumerate(row)
        if isinstance(value, float)
    }

    def sort_key(row: tuple) -> tuple:
        return [repr(value) for i, value in enumerate(row) if i not in float_indices], [
            row[i] or 0 for i in float_indices
        ]

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and right is not None:
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
        return left == right

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key), strict=False
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan with expression IDs removed."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return re.sub(r"#\d+L?", "", output.getvalue())


class SimulatedCrash(RuntimeError):
    """Raised to simulate a job being killed."""


@contextmanager
def interrupted_at(table: Table, after: int = 0) -> Iterator[None]:
    """Let `after` writes to the table commit, then crash the job just before the next one writes its commit marker."""
    original_make_marker = SharedPath.make_marker
    commit_counter = count()

    def make_marker_or_crash(path: SharedPath) -> None:
        if f"/{table.name}/" in path.path and next(commit_counter) >= after:
            raise SimulatedCrash(path.path)
        original_make_marker(path)

    with patch.object(SharedPath, "make_marker", make_marker_or_crash):
        with pytest.raises((SimulatedCrash, StreamingQueryException), match=table.name):
            yield
