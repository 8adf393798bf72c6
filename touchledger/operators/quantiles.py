"""Exact quantiles computed without collecting a group's values in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.functions.metrics import sum_columns
from touchledger.operators.ordered import EARLIER, OVERALL, OrderedGroups
from touchledger.runtime.scratch import materialize


def weighted_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    weight_col: str,
    probabilities: Mapping[str, float],
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group with a quantile for each of `probabilities` and the sums of `weight_col` and `sum_cols`.

    The quantile at probability p is the smallest value whose cumulative weight is at least p times the
    group's total weight, so the median of an even count is the lower middle value.
    """
    histogram_df = materialize(
        df.groupBy(*by, value_col).agg(*sum_columns(weight_col, *sum_cols))
    )
    ranked = OrderedGroups.of(histogram_df, by, [value_col]).annotate(
        _below=EARLIER.sum(weight_col), _all=OVERALL.sum(weight_col)
    )
    cumulative_weight = F.col("_below") + F.col(weight_col)
    quantiles = [
        F.min(F.when(cumulative_weight >= p * F.col("_all"), F.col(value_col))).alias(
            name
        )
        for name, p in probabilities.items()
    ]
    return ranked.rows.groupBy(*by).agg(*sum_columns(weight_col, *sum_cols), *quantiles)
