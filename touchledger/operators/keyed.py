"""Key-based operators: deduplication to the latest version, anti joins and semi joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.operators.skew import SkewedGroups, salted_join


def get_latest_records(
    df: DataFrame, key_cols: Sequence[str], version_col: str
) -> DataFrame:
    """Return the row with the highest `version_col` for each key of a batch or streaming DataFrame.

    Uses an aggregate rather than a window so that partial aggregation reduces hot keys before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in key_cols]
    latest_df = df.groupBy(*key_cols).agg(
        F.max_by(F.struct(*value_cols), version_col).alias("_newest")
    )
    return latest_df.select(*key_cols, "_newest.*").select(*df.columns)


def get_distinct_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    return df.select(*key_cols).distinct()


def anti_join_keys(
    df: DataFrame, keys_df: DataFrame, unique: bool = False
) -> DataFrame:
    """Return the rows of `df` with no match in `keys_df`. Set `unique` to skip salting if `df` has one row per key."""
    join_fn = DataFrame.join if unique else salted_join
    return join_fn(df, keys_df, keys_df.columns, "left_anti").select(*df.columns)


def semi_join_keys(
    df: DataFrame,
    filter_df: DataFrame,
    key_cols: Sequence[str],
    skewed_groups: SkewedGroups | None = None,
) -> DataFrame:
    """Return the rows of `df` whose key occurs in `filter_df`. Either side may contain duplicate keys."""
    # Skewed keys are identified by hash, so both sides need the same key types for the hashes to match.
    keys_df = get_distinct_keys(filter_df, key_cols).to(
        df.select(*key_cols).schema.toNullable()
    )
    return salted_join(df, keys_df, key_cols, "left_semi", skewed_groups).select(
        *df.columns
    )
