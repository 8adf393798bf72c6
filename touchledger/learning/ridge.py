"""Ridge regression on sparse rows using the conjugate gradient method, for any number of features.

Each iteration computes one matrix-vector product for the normal equations in a single pass over the rows, so the matrix
is never materialized. Convergence takes about min(features, rows) iterations.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class NotConvergedError(ArithmeticError):
    """Raised when a fit does not converge to the requested tolerance."""


def fit_ridge(
    examples: DataFrame,
    num_features: int,
    l2_penalty: float,
    tolerance: float = 1e-13,
    max_steps: int | None = None,
) -> tuple[np.ndarray, float, int]:
    """Return the coefficients, the unpenalized intercept and the number of `examples`.

    Each example has a `label` and `entries`, a nullable array of (`position`, `value`) structs.
    """
    num_examples, mean_label = examples.select(F.count("*"), F.avg("label")).first()
    if not num_features:
        return np.zeros(0), mean_label, num_examples

    def sum_by_feature(row_weight: Column, entry_value: Column) -> np.ndarray:
        entries = examples.select(row_weight.alias("factor"), "entries").select(
            "factor", F.inline("entries")
        )
        positions, sums = (
            entries.groupBy("position")
            .agg(F.sum(F.col("factor") * entry_value))
            .toArrow()
            .columns
        )
        return np.bincount(positions.to_numpy(), sums.to_numpy(), num_features)

    value = F.col("value")
    means = sum_by_feature(F.lit(1), value) / num_examples
    diagonal = (
        np.maximum(sum_by_feature(F.lit(1), value * value) - num_examples * means**2, 0)
        + l2_penalty
    )

    def matvec(vector: np.ndarray) -> np.ndarray:
        vector_col = F.from_json(F.lit(json.dumps(vector.tolist())), "array<double>")
        dot_product = F.aggregate(
            "entries",
            F.lit(0.0),
            lambda acc, entry: acc + entry.value * vector_col[entry.position],
        )
        return (
            sum_by_feature(
                F.coalesce(dot_product, F.lit(0.0)) - float(means @ vector), value
            )
            + l2_penalty * vector
        )

    residual = sum_by_feature(F.col("label") - mean_label, value)
    coefficients = np.zeros(num_features)
    direction = residual / diagonal
    error = initial_error = residual @ direction
    for _ in range(max_steps or 20 + 10 * min(num_features, num_examples)):
        if error <= tolerance**2 * initial_error:
            return coefficients, float(mean_label - means @ coefficients), num_examples
        matvec_result = matvec(direction)
        step_size = error / (direction @ matvec_result)
        coefficients = coefficients + step_size * direction
        residual = residual - step_size * matvec_result
        error, previous_error = residual @ (residual / diagonal), error
        direction = residual / diagonal + error / previous_error * direction
    raise NotConvergedError(
        f"The ridge fit stopped at a relative error of {(error / initial_error) ** 0.5:.1e}."
    )
