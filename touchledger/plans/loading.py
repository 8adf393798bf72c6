"""Store initialization: loading the input tables and describing the stored tables."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.quality.constraints import enforce_constraints
from touchledger.runtime.scratch import materialize, scratch_scope
from touchledger.runtime.threads import concurrently
from touchledger.sources.folder import SourceFolder
from touchledger.sources.schemas import INPUT_TABLES, Table
from touchledger.sources.store import TableStore


def import_extracts(store: TableStore, extracts: SourceFolder) -> None:
    """Overwrite the store's sessions, costs and conversions with the unmodified extracts.

    A malformed record, a null in a required column or a duplicate key in any extract aborts the load before
    any table is overwritten.
    """

    def stage_and_validate(table: Table) -> tuple[Table, DataFrame]:
        df = materialize(extracts.read(table))
        enforce_constraints(df, table)
        return table, df

    with scratch_scope(store.spark):
        staged = concurrently(
            store.spark, (partial(stage_and_validate, table) for table in INPUT_TABLES)
        )
        concurrently(
            store.spark, (partial(store.replace, table, df) for table, df in staged)
        )


def describe_tables(store: TableStore, tables: Iterable[Table]) -> DataFrame:
    """Return one row per table column, with its data type, its constraints and the table's row count."""
    descriptions = []
    for table in tables:
        df = store.read(table)
        column_metadata = [
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(position).alias("column_no"),
                F.lit(data_type).alias("data_type"),
                F.lit(name in table.required).alias("required"),
                F.lit(name in table.key).alias("in_key"),
            )
            for position, (name, data_type) in enumerate(df.dtypes, start=1)
        ]
        row_count_df = df.select(
            F.lit(table.name).alias("table_name"), F.count("*").alias("row_count")
        )
        descriptions.append(
            row_count_df.select(
                "table_name", F.inline(F.array(*column_metadata)), "row_count"
            )
        )
    return reduce(DataFrame.union, descriptions)


def union_input_tables(store: TableStore) -> DataFrame:
    """Union the three input tables into a common schema, filling missing columns with null."""
    column_mapping = {
        "session_id": "id",
        "conv_id": "id",
        "event_date": "date_text",
        "conv_date": "date_text",
        "event_time": "time_text",
        "conv_time": "time_text",
        "cost": "amount",
        "revenue": "amount",
    }
    dfs = [
        store.read(table)
        .withColumnsRenamed(column_mapping)
        .select(F.lit(table.name).alias("table_name"), "*")
        for table in INPUT_TABLES
    ]
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
