"""Tests for file format round trips and the rejection of invalid extracts."""

from __future__ import annotations

import csv

import pytest
from py4j.protocol import Py4JJavaError

from tests.support import assert_same_rows, create_df, collect_rows
from touchledger.plans.loading import import_extracts
from touchledger.quality.constraints import ConstraintError
from touchledger.sources.csv_files import read_csv, write_csv_folder
from touchledger.sources.folder import SourceFolder
from touchledger.sources.schemas import COSTS, INPUT_TABLES, SESSIONS

# Synthetic strings that CSV readers and writers are likely to mishandle.
EDGE_CASE_STRINGS = ["", " ", " a ", "\t", "a,b", '"', 'q"q', "l\nb", "l\r\nb", "c\r"]
EDGE_CASE_STRINGS += ["\\", 'x\\"y', "\\N", "null", "#c", "春🌸"]


def test_csv_round_trip_preserves_edge_case_strings_and_nulls(spark, tmp_path):
    rows = [(text, 1e-7 / 3) for text in EDGE_CASE_STRINGS] + [
        (None, 1.0),
        ("no cost", None),
    ]
    write_csv_folder(create_df(spark, COSTS, rows), str(tmp_path / "costs"))
    assert_same_rows(
        read_csv(spark, str(tmp_path / "costs"), COSTS.schema()), rows, tolerance=0
    )


@pytest.mark.parametrize("file_format", ["csv", "json", "orc"])
def test_import_preserves_all_values(spark, store, awkward_data, tmp_path, file_format):
    originals = SourceFolder(spark, awkward_data)
    extracts = SourceFolder(spark, str(tmp_path), file_format)
    for table in INPUT_TABLES:
        if file_format == "csv":
            write_csv_folder(originals.read(table), extracts.location(table))
        else:
            originals.read(table).write.save(extracts.location(table), file_format)
    import_extracts(store, extracts)
    for table in INPUT_TABLES:
        assert_same_rows(store.read(table), originals.read(table), tolerance=0)


def _create_csv_source(spark, folder, costs_csv: str) -> SourceFolder:
    for table in INPUT_TABLES:
        (folder / f"{table.name}.csv").write_text(",".join(table.columns) + "\n")
    (folder / f"{COSTS.name}.csv").write_bytes(costs_csv.encode())
    return SourceFolder(spark, str(folder), "csv")


def test_import_accepts_crlf_line_endings(spark, store, tmp_path):
    import_extracts(
        store,
        _create_csv_source(spark, tmp_path, "session_id,cost\r\ns1,1.5\r\ns2,\r\n"),
    )
    assert sorted(collect_rows(store.read(COSTS))) == [("s1", 1.5), ("s2", None)]


# These extracts are intentionally invalid.
@pytest.mark.parametrize(
    ("costs", "error", "message"),
    [
        ("session_id,cost\ns1,1\ns1,2\n", ConstraintError, "repeated_key"),
        ("session_id,cost\n,1\n", ConstraintError, "null:session_id"),
        ("session_id,cost\ns1,cheap\n", Py4JJavaError, "MALFORMED"),
        ("session_id,cost\ns1,1,2\n", Py4JJavaError, "MALFORMED"),
        ("session_id,cost\ns1\n", Py4JJavaError, "MALFORMED"),
        ("cost,session_id\n1,2\n", Py4JJavaError, "header"),
    ],
)
def test_invalid_extract_aborts_entire_import(
    spark, store, tmp_path, costs, error, message
):
    with pytest.raises(error, match=message):
        import_extracts(store, _create_csv_source(spark, tmp_path, costs))
    assert not store.has(SESSIONS)
