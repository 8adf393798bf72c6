"""Aggregates and ratio metrics shared across reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def or_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum `value` over the rows matching `where`, returning 0 instead of null if there are none."""
    column = F.col(value) if isinstance(value, str) else value
    return or_zero(F.sum(column if where is None else F.when(where, column)))


def sum_columns(*names: str) -> list[Column]:
    """Return a sum for each column, defaulting to 0 and aliased to the column's name."""
    return [F.expr(f"coalesce(sum(`{name}`), 0) AS `{name}`") for name in names]


def sum_credit(weight: Column | str = "ihc") -> list[Column]:
    """Sum the attribution weights as `ihc` and the weighted `revenue` as `ihc_revenue`."""
    weight_col = F.col(weight) if isinstance(weight, str) else weight
    return [
        total(weight_col).alias("ihc"),
        total(weight_col * F.col("revenue")).alias("ihc_revenue"),
    ]


def grand_total(df: DataFrame, value: Column | str) -> Column:
    """Return the sum of `value` over all of `df` as a scalar subquery."""
    return df.select(total(value)).scalar()


def cost_per_order() -> Column:
    """Return spend per attributed order, or null if the attributed credit is zero."""
    return F.try_divide("cost", "ihc")


def return_on_ad_spend(revenue: str = "ihc_revenue", cost: str = "cost") -> Column:
    """Return attributed revenue per unit of spend, or null if spend is zero."""
    return F.try_divide(revenue, cost)


def with_efficiency_metrics(report_df: DataFrame) -> DataFrame:
    """Add `cpo` and `roas` columns. Requires `cost`, `ihc` and `ihc_revenue`."""
    return report_df.withColumns(
        {"cpo": cost_per_order(), "roas": return_on_ad_spend()}
    )
