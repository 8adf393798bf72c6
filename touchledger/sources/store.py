"""Result tables stored as immutable Parquet folders.

Overwriting Parquet in place loses the table if the job fails midway. Instead, every write goes to a new
numbered folder and is committed only when an empty marker file is created next to it:

    <root>/<table>/000001/rows/       000001.snapshot   the full table
    <root>/<table>/000002/rows/       000002.append     appended rows
    <root>/<table>/000003/rows/       000003.patch      rows that replace all earlier rows
    <root>/<table>/000003/keys/                         with these keys

Tables are merge-on-read: a write stores only the changed rows, and a read applies all patches in one join until
`compact` merges them into a snapshot. Each table supports one writer at a time. A store instance only deletes folders
that it wrote itself; `superseded` lists the folders that a retention job may delete.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.operators.keyed import get_distinct_keys
from touchledger.operators.skew import salted_join
from touchledger.runtime.files import ManagedFolder, SharedPath
from touchledger.runtime.scratch import create_scratch_folder
from touchledger.sources.folder import SourceFolder
from touchledger.sources.schemas import INPUT_TABLES, Table

SNAPSHOT = "snapshot"
APPEND = "append"
PATCH = "patch"

# The write number of a previewed patch, which sorts after every commit.
_PENDING_WRITE_NUMBER = 2**31 - 1

# IDs and JSON bodies make up most of a store and compress far better with zstd than with the default codec.
_CODEC = "zstd"


class _Commit(NamedTuple):
    folder: str
    kind: str


@dataclass(frozen=True)
class TableStore:
    """A collection of tables stored under `root`.

    A table in `inherited` uses its rows in `source` as base data until it has a snapshot under `root`. The source
    is read-only, so the store is a working copy that writes nothing until a table changes.
    """

    spark: SparkSession
    root: str
    source: SourceFolder | None = None
    inherited: tuple[Table, ...] = INPUT_TABLES
    _own_folders: dict[str, ManagedFolder] = field(
        default_factory=dict, repr=False, compare=False
    )

    @classmethod
    def temporary(cls, spark: SparkSession) -> TableStore:
        """Create an empty store in the shared scratch folder."""
        return cls(spark, create_scratch_folder(spark, "store"))

    @classmethod
    def working_copy(
        cls, spark: SparkSession, data_dir: str, *extra_tables: Table
    ) -> TableStore:
        """Create a temporary store that inherits the three input tables and any `extra_tables` from `data_dir`."""
        return cls(
            spark,
            create_scratch_folder(spark, "store"),
            SourceFolder(spark, data_dir),
            (*INPUT_TABLES, *extra_tables),
        )

    def has(self, table: Table) -> bool:
        return bool(self._live_writes(table)) or self._in_source(table)

    def create_missing(self, tables: Iterable[Table]) -> None:
        """Create an empty table for each of `tables` that does not exist."""
        for table in tables:
            if not self.has(table):
                self.append(table, table.empty(self.spark))

    def read(self, table: Table) -> DataFrame:
        """Return the table's current rows, empty if it does not exist. Later writes do not affect the result."""
        commits = self._live_writes(table)
        patches = [commit for commit in commits if commit.kind == PATCH]
        if not patches:
            return self.versions(table)
        # With one row per key, pass the whole table through the join so a downstream join on that key needs no shuffle.
        if not table.replaced_by:
            return self._unpatched(table, self._numbered(table, commits), commits)
        last_patch_index = commits.index(patches[-1])
        earlier_df = self._unpatched(
            table, self._numbered(table, commits, last_patch_index), commits
        )
        return earlier_df.union(
            self._scan(table.schema(), "rows", commits[last_patch_index:])
        )

    def versions(self, table: Table) -> DataFrame:
        """Return the table's rows, including those replaced by patches. Unlike `read`, this needs no join."""
        return self._numbered(table, self._live_writes(table)).drop("_written")

    def writes(self, table: Table) -> int:
        """Return the number of live commits in the table."""
        return len(self._live_writes(table))

    def appended_after(self, table: Table, commit_count: int) -> DataFrame:
        """Return the rows appended after the table's first `commit_count` live commits."""
        new_commits = self._live_writes(table)[commit_count:]
        return (
            self._scan(table.schema(), "rows", new_commits)
            if new_commits
            else table.empty(self.spark)
        )

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and return the written rows."""
        return self._write(table, SNAPSHOT, df)

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append `df` to the table and return the written rows."""
        return self._write(table, APPEND, df)

    def upsert(
        self, table: Table, df: DataFrame, keys: DataFrame | None = None
    ) -> DataFrame:
        """Replace all stored rows that match `keys` with `df` and return the written rows.

        `keys` holds the table's replacement key and defaults to the keys in `df`. If given, it must include
        all of them; a key with no new rows is deleted. Upserts are idempotent, and an upsert with no keys
        is a no-op on an existing table.
        """
        return (
            self._write(table, PATCH, df, keys)
            if self.has(table)
            else self.replace(table, df)
        )

    def preview(
        self, table: Table, df: DataFrame, keys: DataFrame | None = None
    ) -> DataFrame:
        """Return the table as it would be after `upsert`, without writing anything."""
        commits = self._live_writes(table)
        df = table.conform(df)
        stored_df = self._numbered(table, commits)
        keys = _get_replacement_keys(table, df, keys)
        if table.replaced_by:
            return self._unpatched(table, stored_df, commits, keys).union(df)
        return self._unpatched(
            table,
            stored_df.union(df.withColumn("_written", F.lit(_PENDING_WRITE_NUMBER))),
            commits,
            keys,
        )

    def compact(self, table: Table) -> str:
        """Return the path of one plain Parquet folder with the full table. Patches are merged in, sorted by key."""
        if [commit.kind for commit in self._live_writes(table)] != [SNAPSHOT]:
            self.replace(table, self.read(table).orderBy(*table.key))
        return f"{self._live_writes(table)[0].folder}/rows"

    def superseded(self, table: Table) -> list[str]:
        """Return the folders that predate the table's latest snapshot and are no longer read."""
        live_commits = self._live_writes(table)
        folders = [
            f"{self._home(table)}/{name}"
            for name in self._names(table)
            if name.isdigit()
        ]
        return [
            folder
            for folder in folders
            if live_commits and folder < live_commits[0].folder
        ]

    def drop_superseded(self, table: Table) -> list[str]:
        """Delete the superseded folders that this instance wrote and return the remaining ones."""
        for folder in self._own_folders.keys() & set(self.superseded(table)):
            self._own_folders.pop(folder).remove()
        return self.superseded(table)

    def _write(
        self, table: Table, kind: str, df: DataFrame, keys: DataFrame | None = None
    ) -> DataFrame:
        write_number = 1 + max(
            (int(name) for name in self._names(table) if name.isdigit()), default=0
        )
        commit = _Commit(f"{self._home(table)}/{write_number:09d}", kind)
        self._own_folders[commit.folder] = ManagedFolder(self.spark, commit.folder)
        table.conform(df).write.parquet(f"{commit.folder}/rows", compression=_CODEC)
        stored_df = self._scan(table.schema(), "rows", [commit])
        if kind == PATCH:
            if (stored_df if keys is None else keys).isEmpty():
                self._own_folders.pop(commit.folder).remove()
                return table.empty(self.spark)
            _get_replacement_keys(table, stored_df, keys).write.parquet(
                f"{commit.folder}/keys", compression=_CODEC
            )
        SharedPath(self.spark, f"{commit.folder}.{kind}").make_marker()
        return stored_df

    def _numbered(
        self, table: Table, commits: list[_Commit], end: int | None = None
    ) -> DataFrame:
        """Return the inherited rows and the rows of `commits[:end]`, with their write number in `_written`."""
        dfs = []
        if not _starts_with_snapshot(commits) and self._in_source(table):
            dfs.append(self.source.read(table).withColumn("_written", F.lit(0)))
        elif commits and commits[0].kind == PATCH:
            raise FileNotFoundError(
                f"The store has only changes to {table.name}; open it with its input folder."
            )
        if commits[:end]:
            dfs.append(
                self._scan(table.schema(), "rows", commits[:end]).withColumn(
                    "_written", _write_number_from_path()
                )
            )
        return reduce(
            DataFrame.union,
            dfs or [table.empty(self.spark).withColumn("_written", F.lit(0))],
        )

    def _unpatched(
        self,
        table: Table,
        df: DataFrame,
        commits: list[_Commit],
        pending_keys: DataFrame | None = None,
    ) -> DataFrame:
        """Drop the rows of `df` whose key appears in a patch later than their `_written` number."""
        join_key = table.replacement_key
        patch_key_dfs = []
        if patches := [commit for commit in commits if commit.kind == PATCH]:
            patch_key_dfs.append(
                self._scan(table.schema(*join_key), "keys", patches).withColumn(
                    "_patch", _write_number_from_path()
                )
            )
        if pending_keys is not None:
            patch_key_dfs.append(
                pending_keys.withColumn("_patch", F.lit(_PENDING_WRITE_NUMBER))
            )
        latest_patch_df = (
            reduce(DataFrame.union, patch_key_dfs)
            .groupBy(*join_key)
            .agg(F.max("_patch").alias("_patch"))
        )
        joined_df = (
            salted_join(df, latest_patch_df, join_key, "left")
            if table.replaced_by
            else df.join(latest_patch_df, join_key, "left")
        )
        return joined_df.where(
            F.col("_patch").isNull() | (F.col("_written") >= F.col("_patch"))
        ).select(*table.columns)

    def _live_writes(self, table: Table) -> list[_Commit]:
        """Return the commits from the latest snapshot onward."""
        commits = []
        for name in self._names(table):
            write_number, _, kind = name.partition(".")
            if kind == SNAPSHOT:
                commits.clear()
            if kind in (SNAPSHOT, APPEND, PATCH):
                commits.append(_Commit(f"{self._home(table)}/{write_number}", kind))
        return commits

    def _home(self, table: Table) -> str:
        return f"{self.root}/{table.name}"

    def _names(self, table: Table) -> list[str]:
        return SharedPath(self.spark, self._home(table)).names()

    def _in_source(self, table: Table) -> bool:
        return (
            self.source is not None
            and table in self.inherited
            and self.source.has(table)
        )

    def _scan(
        self, schema: str, subfolder: str, commits: Iterable[_Commit]
    ) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{commit.folder}/{subfolder}" for commit in commits)
        )


def _write_number_from_path() -> Column:
    return F.element_at(F.split("_metadata.file_path", "/"), -3).cast("int")


def _get_replacement_keys(
    table: Table, df: DataFrame, keys: DataFrame | None
) -> DataFrame:
    if keys is None and not table.replaced_by:
        return df.select(*table.key)
    return get_distinct_keys(df if keys is None else keys, table.replacement_key)


def _starts_with_snapshot(commits: list[_Commit]) -> bool:
    return bool(commits) and commits[0].kind == SNAPSHOT
