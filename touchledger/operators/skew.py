"""Skew detection, and salted joins that distribute skewed keys across tasks.

A shared user ID can account for a third of all sessions. Adaptive query execution splits such a key only in a
join of two plain shuffles, and never in a window, so these operators split it explicitly. As in Spark's range
partitioning, sampling affects only how the work is distributed: every row is processed, and the result does
not depend on which groups are detected as skewed.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

MIN_SPLIT_ROWS_SETTING = "spark.touchledger.minPieceRows"
DEFAULT_MIN_SPLIT_ROWS = 25_000
SAMPLES_PER_SPLIT = 16
SPLITS_PER_PARTITION = 4
MAX_SPLITS = 10_000

_SALT_COLUMN = "_salt"
_SEED = 1


def group_hash(by: Sequence[str]) -> Column:
    """Return a hash of the row's group key. Collisions are harmless: colliding groups are just split the same way."""
    return F.expr(_group_hash_sql(by))


def _group_hash_sql(by: Sequence[str]) -> str:
    return f"xxhash64(`{'`, `'.join(by)}`)" if by else "0L"


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's initial number of shuffle partitions."""
    conf = rows.sparkSession.conf
    aqe_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or conf.get("spark.sql.shuffle.partitions"))


def _get_split_limits(rows: DataFrame) -> tuple[int, int]:
    """Return the minimum rows per split and the maximum number of splits."""
    min_split_rows = int(
        rows.sparkSession.conf.get(MIN_SPLIT_ROWS_SETTING, str(DEFAULT_MIN_SPLIT_ROWS))
    )
    return min_split_rows, min(
        MAX_SPLITS, SPLITS_PER_PARTITION * get_shuffle_partitions(rows)
    )


def sample_for_splits(rows: DataFrame, rows_per_split: int) -> tuple[DataFrame, int]:
    """Return a small sample of `rows` and the number of sampled rows that represent one split."""
    samples_per_split = min(SAMPLES_PER_SPLIT, rows_per_split)
    return (
        rows.sample(fraction=samples_per_split / rows_per_split, seed=_SEED),
        samples_per_split,
    )


@dataclass(frozen=True)
class SkewedGroups:
    """The skewed groups of a table, keyed by group hash, with the number of splits for each.

    At most `MAX_SPLITS` groups are tracked, because the split size `piece_rows` grows with the table. An
    untracked group has at most about `2 * piece_rows` rows.
    """

    by: tuple[str, ...]
    pieces: Mapping[int, int]
    piece_rows: int

    @classmethod
    def find(cls, rows: DataFrame, by: Sequence[str]) -> SkewedGroups:
        """Detect skewed groups by estimating group sizes in one pass over the `by` columns of `rows`."""
        min_split_rows, max_splits = _get_split_limits(rows)
        sample_df, samples_per_split = sample_for_splits(rows, min_split_rows)
        counts_df = sample_df.groupBy(group_hash(by).alias("group")).count()
        largest_df = (
            counts_df.where(F.col("count") >= 2 * samples_per_split)
            .orderBy(F.desc("count"))
            .limit(max_splits)
        )
        sizes = {
            group: count * min_split_rows / samples_per_split
            for group, count in largest_df.collect()
        }
        return cls._of_sizes(by, sizes, min_split_rows, max_splits)

    @classmethod
    def weigh(
        cls, rows: DataFrame, by: Sequence[str], weight: Column, *extra_aggs: Column
    ) -> tuple[SkewedGroups, Row]:
        """Detect skewed groups when each row represents `weight` rows, a skew that row sampling would miss.

        Also returns the table-wide total of `weight` and the `extra_aggs`, computed in the same pass.
        """
        min_split_rows, max_splits = _get_split_limits(rows)
        rollup_df = (
            rows.withColumn("group", group_hash(by))
            .rollup("group")
            .agg(F.sum(weight).alias("weight"), *extra_aggs)
        )
        largest_df = rollup_df.where(
            F.isnull("group") | (F.col("weight") >= 2 * min_split_rows)
        )
        top_rows = (
            largest_df.orderBy(F.desc("weight"), "group")
            .limit(1 + max_splits)
            .collect()
        )
        grand_total, *groups = top_rows or [Row(**dict.fromkeys(rollup_df.columns, 0))]
        return (
            cls._of_sizes(
                by,
                {row.group: row.weight for row in groups},
                min_split_rows,
                max_splits,
            ),
            grand_total,
        )

    @classmethod
    def _of_sizes(
        cls,
        by: Sequence[str],
        sizes: Mapping[int, float],
        min_split_rows: int,
        max_splits: int,
    ) -> SkewedGroups:
        rows_per_split = max(
            min_split_rows, math.ceil(sum(sizes.values()) / max_splits)
        )
        split_counts = {
            group: math.ceil(size / rows_per_split)
            for group, size in sizes.items()
            if size > rows_per_split
        }
        return cls(tuple(by), split_counts, rows_per_split)

    def within(self, rows: DataFrame, by: Sequence[str]) -> SkewedGroups:
        """Like `find`, but for subgroups of these groups. Skips the scan if no parent group is skewed."""
        return self.find(rows, by) if self.pieces else replace(self, by=tuple(by))

    def holds_row(self) -> Column:
        """Return whether the row is in a skewed group. If `by` is empty, the single global group counts as skewed."""
        if not (self.by and self.pieces):
            return F.lit(not self.by)
        # A SQL string passes thousands of values to the JVM in one call.
        return F.expr(
            f"{_group_hash_sql(self.by)} IN ({', '.join(map(str, self.pieces))})"
        )

    def piece_count(self) -> Column:
        """Return the number of splits for the row's group, or 1 if the group is not skewed."""
        split_counts = F.from_json(
            F.lit(json.dumps(self.pieces)), "map<string, int>"
        ).cast("map<bigint, int>")
        return F.when(self.holds_row(), split_counts[group_hash(self.by)]).otherwise(1)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    heavy: SkewedGroups | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Equi-join that salts the skewed keys of `rows` and replicates the matching `lookup` rows for each salt value.

    Skew detection scans `rows` an extra time, so if `rows` is expensive to compute, pass `heavy` from a
    table with the same skew. It may group by a subset of `on`. The salt is a hash of the whole row, so
    partitioning is deterministic across task retries. Set `partitions` when the output is much larger
    than the inputs, since Spark would otherwise coalesce the small input partitions.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A {how} join cannot be salted: it would return the copied lookup rows."
        )
    heavy = heavy or SkewedGroups.find(rows, on)
    if heavy.pieces:
        num_splits = heavy.piece_count()
        on = [*on, _SALT_COLUMN]
        rows = rows.withColumn(
            _SALT_COLUMN, F.pmod(F.xxhash64(*rows.columns), num_splits).cast("int")
        )
        lookup = lookup.withColumn(
            _SALT_COLUMN, F.explode(F.sequence(F.lit(0), num_splits - 1))
        )
    if partitions:
        rows = rows.repartition(partitions, *on)
        lookup = lookup.repartition(partitions, *on).hint("merge")
    return rows.join(lookup, list(on), how).drop(_SALT_COLUMN)


def shuffle_join(
    exploded_df: DataFrame, other_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Inner join that forces a sort-merge join.

    The optimizer estimates an exploded DataFrame at the size of its source and could otherwise broadcast it.
    """
    return exploded_df.hint("merge").join(other_df, list(on))


def explode_range(
    rows: DataFrame, output_col: str, start: Column, end: Column, heavy: SkewedGroups
) -> DataFrame:
    """Repeat each row for every integer from `start` to `end` inclusive, stored in `output_col`.

    A range can be as large as its skewed group in `heavy`, so ranges are first chunked and repartitioned.
    """
    if heavy.pieces:
        chunk_starts = F.explode(F.sequence(start, end, F.lit(heavy.piece_rows)))
        rows = rows.withColumn("_start", chunk_starts).repartition(*heavy.by, "_start")
        start = F.col("_start")
        end = F.least(end, F.col("_start") + heavy.piece_rows - 1)
    return rows.withColumn(output_col, F.explode(F.sequence(start, end))).drop("_start")
