"""Read the input tables from a folder as batch or streaming DataFrames."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from touchledger.runtime.files import SharedPath
from touchledger.sources import csv_files
from touchledger.sources.schemas import (
    CONVERSIONS,
    COSTS,
    REPLIES,
    SESSIONS,
    WEIGHTS,
    Table,
)

FORMAT_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {"mode": "FAILFAST"},
    "csv": csv_files.READ_OPTIONS,
}


@dataclass(frozen=True)
class SourceFolder:
    """A folder that holds each table as a file or subfolder named `<table>.<format>`.

    `files_per_batch` limits how many new files a stream reads per micro-batch.
    """

    spark: SparkSession
    path: str
    file_format: str = "parquet"
    files_per_batch: int | None = None

    def location(self, table: Table) -> str:
        return f"{self.path}/{table.name}.{self.file_format}"

    def has(self, table: Table) -> bool:
        return SharedPath(self.spark, self.location(table)).exists()

    def read(self, table: Table) -> DataFrame:
        options = FORMAT_OPTIONS[self.file_format]
        return self.spark.read.load(
            self.location(table), self.file_format, table.schema(), **options
        )

    def stream(self, table: Table) -> DataFrame:
        reader = self.spark.readStream.options(**FORMAT_OPTIONS[self.file_format])
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # The file stream source rejects a path to a single file, but accepts a glob that matches a file or a folder.
        glob_pattern = f"{self.path}/{{{table.name}.{self.file_format}}}"
        return reader.load(glob_pattern, self.file_format, table.schema())

    @property
    def sessions(self) -> DataFrame:
        return self.read(SESSIONS)

    @property
    def costs(self) -> DataFrame:
        return self.read(COSTS)

    @property
    def conversions(self) -> DataFrame:
        return self.read(CONVERSIONS)

    @property
    def weights(self) -> DataFrame:
        return self.read(WEIGHTS)

    @property
    def replies(self) -> DataFrame:
        return self.read(REPLIES)
