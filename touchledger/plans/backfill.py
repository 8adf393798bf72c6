"""Historical backfill as consecutive date-range runs that together are equivalent to one unbounded run."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.functions.times import parse_instant
from touchledger.journeys.window import ConversionWindow
from touchledger.plans.attribution_run import RUNS, run_in_store
from touchledger.scoring.job import Scoring
from touchledger.sources.store import TableStore

STATISTICS = (
    "journeys_sent",
    "sessions_sent",
    "attribution_rows",
    "stored_rows",
    "report_rows",
    "report_revenue",
)


def backfill(
    store: TableStore,
    boundaries: Sequence[str],
    scoring: Scoring | None = None,
    label: str = "backfill",
) -> DataFrame:
    """Run the date ranges before, between and after `boundaries` in order, and return statistics for each run.

    Ranges that already succeeded under `label` are skipped, so an interrupted backfill resumes from the
    first incomplete range. Use a new label to reprocess all ranges.
    """
    if any(
        earlier >= later for earlier, later in pairwise(map(parse_instant, boundaries))
    ):
        raise ValueError("The boundaries of a backfill must ascend.")
    windows = [
        ConversionWindow(start, end) for start, end in pairwise(["", *boundaries, ""])
    ]
    for window in windows:
        if _get_succeeded_runs(store, label, window).isEmpty():
            run_in_store(store, window, scoring, label=label)
    stats_dfs = [
        _get_succeeded_runs(store, label, window).select(
            F.lit(run_no).alias("run_no"), *STATISTICS
        )
        for run_no, window in enumerate(windows, start=1)
    ]
    return reduce(DataFrame.union, stats_dfs)


def _get_succeeded_runs(
    store: TableStore, label: str, window: ConversionWindow
) -> DataFrame:
    matches_window = (F.col("range_start") == window.start) & (
        F.col("range_end") == window.end
    )
    return store.read(RUNS).where(
        (F.col("label") == label) & matches_window & (F.col("status") == "succeeded")
    )
