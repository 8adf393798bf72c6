"""Lossless reading and writing of RFC 4180 CSV.

By default, Spark trims whitespace, escapes with backslashes, ends a record at any line break and treats empty
strings as null. Here null is an unquoted empty field and an empty string is a quoted empty field.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from touchledger.runtime.files import SharedPath
from touchledger.runtime.scratch import create_scratch_folder, scratch_scope

WRITE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

READ_OPTIONS = {
    **WRITE_OPTIONS,
    "multiLine": "true",
    "mode": "FAILFAST",
    "enforceSchema": "false",
    "unescapedQuoteHandling": "RAISE_ERROR",
    # An unquoted empty field is always null. A sentinel that matches no value stops "" from being read as null too.
    "nullValue": uuid.uuid4().hex,
}


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV file or folder, failing on a header mismatch or a malformed record.

    Values may contain line breaks, so files are not splittable. Supply a large table as many files for parallelism.
    """
    return spark.read.options(**READ_OPTIONS).schema(schema).csv(path)


def write_csv_folder(df: DataFrame, path: str) -> None:
    """Write a DataFrame of any size to a new folder of CSV files."""
    df.write.options(**WRITE_OPTIONS, lineSep="\n").csv(path)


def write_csv_file(df: DataFrame, path: str, sort_columns: Sequence[str]) -> None:
    """Write an aggregate to a single sorted CSV file. An existing file is overwritten only after staging succeeds."""
    spark = df.sparkSession
    with scratch_scope(spark):
        staging_dir = f"{create_scratch_folder(spark, 'export')}/csv"
        write_csv_folder(
            df.repartition(1).sortWithinPartitions(*sort_columns), staging_dir
        )
        (part_file,) = (
            name
            for name in SharedPath(spark, staging_dir).names()
            if name.startswith("part-")
        )
        SharedPath(spark, f"{staging_dir}/{part_file}").copy_to(path)
