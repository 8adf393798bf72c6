"""Skew-tolerant running aggregates over ordered groups of any size.

A window function processes each group in a single task. `OrderedGroups` returns the same results but splits
skewed groups into contiguous slices. The window runs on each slice independently, and a small carry table with
one row per slice supplies the aggregates of the group's other slices. Non-skewed groups are a single slice, so
the table is still shuffled only once.
"""

from __future__ import annotations

import json
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from enum import Enum
from functools import partial, reduce
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from touchledger.functions.metrics import or_zero
from touchledger.operators.skew import SkewedGroups, group_hash, sample_for_splits
from touchledger.runtime.scratch import materialize

SLICE_COLUMN = "_slice"


class WindowFrame(Enum):
    """The rows of a group that an aggregate covers. Only `OVERALL` includes the current row."""

    EARLIER = "earlier"
    LATER = "later"
    OVERALL = "overall"

    def count(self, condition: Column | None = None) -> WindowAggregate:
        return self.sum((F.lit(True) if condition is None else condition).cast("long"))

    def sum(self, value: Column | str) -> WindowAggregate:
        """Sum the non-null values, defaulting to 0 if there are none."""
        return WindowAggregate(
            self,
            value,
            F.sum,
            lambda partial_sums: reduce(operator.add, map(or_zero, partial_sums)),
        )

    def min(self, value: Column | str) -> WindowAggregate:
        return WindowAggregate(self, value, F.min, partial(reduce, F.least))

    def max(self, value: Column | str) -> WindowAggregate:
        return WindowAggregate(self, value, F.max, partial(reduce, F.greatest))

    def window(self, by: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
        # Spark evaluates a shrinking (unbounded following) frame in quadratic time, so LATER sorts descending instead.
        direction = F.desc if self is WindowFrame.LATER else F.asc
        frame_end = Window.unboundedFollowing if self is WindowFrame.OVERALL else -1
        window_spec = Window.partitionBy(*by).orderBy(*map(direction, order_by))
        return window_spec.rowsBetween(Window.unboundedPreceding, frame_end)


EARLIER = WindowFrame.EARLIER
LATER = WindowFrame.LATER
OVERALL = WindowFrame.OVERALL


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate over a window frame, with a function that combines partial results."""

    reach: WindowFrame
    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Sequence[Column]], Column]


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped rows, ordered within each group and tagged with a slice ID.

    For example, to number each user's orders:

        OrderedGroups.of(orders, ["user_id"], ["at", "conv_id"]).annotate(before=EARLIER.count()).rows
    """

    sliced: DataFrame
    heavy_rows: DataFrame | None
    order: tuple[str, ...]
    heavy: SkewedGroups

    @classmethod
    def of(
        cls,
        df: DataFrame,
        by: Sequence[str],
        order_by: Sequence[str],
        skewed_groups: SkewedGroups | None = None,
        copy_heavy: bool = False,
    ) -> Self:
        """Group `df` by the non-null columns `by`, or treat it as a single group if `by` is empty.

        Rows that tie on `order_by` share a slice, in nondeterministic order. `df` is shuffled only once, but its
        skewed groups are rescanned to compute split points and for each `annotate` call. Set `copy_heavy` to
        materialize them once for those scans, which is worthwhile unless `df` is small and already materialized.
        """
        skewed_groups = skewed_groups or SkewedGroups.find(df, by)
        if not skewed_groups.pieces:
            sliced_df = (
                df.withColumn(SLICE_COLUMN, F.lit(0))
                if by
                else _slice(df, order_by, skewed_groups, [])
            )
            return cls(sliced_df, None, tuple(order_by), skewed_groups)
        skewed_df = df.where(skewed_groups.holds_row())
        skewed_df = materialize(skewed_df) if copy_heavy else skewed_df
        split_points = _compute_split_points(skewed_df, order_by, skewed_groups)
        return cls(
            _slice(df, order_by, skewed_groups, split_points),
            _slice(skewed_df, order_by, skewed_groups, split_points),
            tuple(order_by),
            skewed_groups,
        )

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(SLICE_COLUMN)

    def where(self, condition: Column) -> Self:
        return self._changed(lambda df: df.where(condition))

    def annotate(self, **aggregates: WindowAggregate) -> Self:
        """Add a column for each window aggregate. Chained calls share one shuffle."""
        partition_cols = [*self.heavy.by, SLICE_COLUMN]
        windows = {
            frame: frame.window(partition_cols, self.order)
            for frame in {agg.reach for agg in aggregates.values()}
        }
        slice_aggs = {
            name: agg.aggregate(agg.value).over(windows[agg.reach])
            for name, agg in aggregates.items()
        }
        if self.heavy_rows is None:
            return self._changed(
                lambda df: df.withColumns(
                    {
                        name: agg.combine([slice_aggs[name]])
                        for name, agg in aggregates.items()
                    }
                )
            )

        # Safe to broadcast: there is one row per slice of a skewed group, bounded by MAX_SPLITS.
        carry_df = F.broadcast(self._carry(aggregates))
        columns = {
            name: agg.combine([slice_aggs[name], F.col(_carry_column_name(name))])
            for name, agg in aggregates.items()
        }

        def add_aggregates(df: DataFrame) -> DataFrame:
            # Repartition explicitly, or Spark would reuse an input partitioning on the group key alone.
            joined_df = df.repartition(*partition_cols).join(
                carry_df, partition_cols, "left"
            )
            return joined_df.withColumns(columns).drop(
                *map(_carry_column_name, aggregates)
            )

        return self._changed(add_aggregates)

    def _changed(self, transform: Callable[[DataFrame], DataFrame]) -> Self:
        skewed_df = None if self.heavy_rows is None else transform(self.heavy_rows)
        return replace(self, sliced=transform(self.sliced), heavy_rows=skewed_df)

    def _carry(self, aggregates: dict[str, WindowAggregate]) -> DataFrame:
        """For each slice of a skewed group, compute each aggregate over the other slices in its window frame."""
        by = self.heavy.by
        slices_df = self.heavy_rows.groupBy(*by, SLICE_COLUMN).agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
        carry_cols = []
        for name, agg in aggregates.items():
            preceding, following = (
                agg.aggregate(name).over(frame.window(by, [SLICE_COLUMN]))
                for frame in (EARLIER, LATER)
            )
            partial_aggs = {
                EARLIER: [preceding],
                LATER: [following],
                OVERALL: [preceding, following],
            }[agg.reach]
            carry_cols.append(agg.combine(partial_aggs).alias(_carry_column_name(name)))
        return slices_df.select(*by, SLICE_COLUMN, *carry_cols)


def _carry_column_name(name: str) -> str:
    return f"_carried_{name}"


def _position(order_by: Sequence[str], skewed_groups: SkewedGroups) -> Column:
    return F.struct(group_hash(skewed_groups.by).alias("_group"), *order_by)


def _compute_split_points(
    skewed_df: DataFrame, order_by: Sequence[str], skewed_groups: SkewedGroups
) -> list:
    """Return ascending sort keys roughly `piece_rows` rows apart, as JSON values."""
    sample_df, samples_per_split = sample_for_splits(
        skewed_df, skewed_groups.piece_rows
    )
    sort_keys = F.sort_array(F.collect_list(_position(order_by, skewed_groups)))
    return json.loads(
        sample_df.agg(
            F.to_json(
                F.filter(sort_keys, lambda _, i: (i + 1) % samples_per_split == 0)
            )
        ).first()[0]
    )


def _slice(
    df: DataFrame,
    order_by: Sequence[str],
    skewed_groups: SkewedGroups,
    split_points: list,
) -> DataFrame:
    """Add a slice ID that is non-decreasing in each group's sort order and increments at each split point."""
    sort_key = _position(order_by, skewed_groups)
    # Split points are literals, so slicing is deterministic across tasks and retries. A row's slice ID is the number
    # of split points before it. Binary search finds one bit per projection, which unlike a lambda supports codegen.
    key_type = df.select(sort_key).schema[0].dataType.toNullable()
    sliced_df = df.withColumns(
        {
            "_position": F.when(skewed_groups.holds_row(), sort_key.cast(key_type)),
            SLICE_COLUMN: F.lit(0),
        }
    )
    for bit in reversed(range(max(1, len(split_points).bit_length()))):
        midpoints = F.from_json(
            F.lit(json.dumps(split_points[2**bit - 1 :: 2 * 2**bit])),
            ArrayType(key_type),
        )
        in_upper_half = F.get(midpoints, F.col(SLICE_COLUMN)) < F.col("_position")
        sliced_df = sliced_df.withColumn(
            SLICE_COLUMN,
            2 * F.col(SLICE_COLUMN) + F.when(in_upper_half, 1).otherwise(0),
        )
    return sliced_df.drop("_position")


def with_row_number(
    df: DataFrame, name: str, order_by: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number within each group, or across the whole table if `by` is empty."""
    numbered_df = (
        OrderedGroups.of(df, by, order_by).annotate(**{name: EARLIER.count()}).rows
    )
    return numbered_df.select(*df.columns, (F.col(name) + 1).alias(name))
