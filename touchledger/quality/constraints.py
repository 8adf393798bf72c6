"""Not-null and unique key constraints. Parquet enforces neither, so they are validated before a write."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.functions.metrics import total, sum_columns
from touchledger.sources.schemas import Table


class ConstraintError(ValueError):
    """Raised when rows violate the constraints of their target table."""


def first_missing_column(table: Table) -> Column:
    """Return the name of the row's first required column that is null, or null if the row is complete."""
    return F.coalesce(*(F.when(F.col(name).isNull(), name) for name in table.required))


def filter_complete_rows(df: DataFrame, table: Table) -> DataFrame:
    return df.where(first_missing_column(table).isNull())


def filter_incomplete_rows(df: DataFrame, table: Table) -> DataFrame:
    """Return the rows with a null in a required column, with the first such column's name in `rejected_for`."""
    return df.withColumn("rejected_for", first_missing_column(table)).where(
        F.col("rejected_for").isNotNull()
    )


def count_violations(
    df: DataFrame, table: Table, stored: DataFrame | None = None
) -> DataFrame:
    """Return `rule` and `violations` for each constraint of `table`, computed in one pass over `df`.

    'null:<column>' counts nulls in a required column, and 'repeated_key' counts duplicate rows beyond the first
    for each key. If `stored` is given, 'stored_key' counts the keys that already exist in it.
    """
    key_cols = list(table.key)
    null_counts = {
        f"null:{name}": F.count_if(F.col(name).isNull()) for name in table.required
    }
    key_counts_df = df.groupBy(*key_cols).agg(
        F.count("*").alias("_rows"),
        *(count.alias(rule) for rule, count in null_counts.items()),
    )
    has_complete_key = F.array_size(
        F.array_compact(F.array(*(F.col(name).cast("string") for name in key_cols)))
    ) == len(key_cols)
    violation_counts = [
        *sum_columns(*null_counts),
        total(F.col("_rows") - 1, where=has_complete_key).alias("repeated_key"),
    ]
    if stored is not None:
        key_counts_df = key_counts_df.join(
            stored.select(*key_cols, F.lit(True).alias("_stored")), key_cols, "left"
        )
        violation_counts.append(F.count("_stored").alias("stored_key"))
    return key_counts_df.agg(*violation_counts).unpivot([], None, "rule", "violations")


def enforce_constraints(df: DataFrame, table: Table) -> None:
    """Raise `ConstraintError` if `df` has a null in a required column or a duplicate key."""
    failed_rules = count_violations(df, table).where(F.col("violations") > 0).collect()
    if failed_rules:
        details = ", ".join(
            f"{rule} ({violations})" for rule, violations in failed_rules
        )
        raise ConstraintError(f"Rows for {table.name} break these rules: {details}.")
