"""Helpers that prevent expensive expressions from being evaluated twice."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_pushdown_barrier(column: Column | str) -> Column:
    """Wrap `column` in a generator so that downstream filters reuse its value instead of recomputing it.

    Predicate pushdown inlines a column's expression into every filter pushed below its projection, but a filter
    on a generator's output cannot be pushed below the generator. Filters on other columns still reach the scan.
    """
    return F.explode(F.array(column))
