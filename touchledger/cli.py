"""Command-line interface: `python -m touchledger <command>` or `spark-submit touchledger/__main__.py <command>`."""

from __future__ import annotations

import argparse
import json
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import SparkSession

from touchledger.catalog import get_all_queries
from touchledger.plans.attribution_run import (
    InvalidWeightsError,
    OtherModelError,
    default_csv_path,
    open_store,
    run_attribution,
)
from touchledger.plans.backfill import backfill
from touchledger.plans.feeds import CONVERSION_HISTORY, CONVERSION_RECORDS
from touchledger.plans.incremental import apply_deliveries
from touchledger.plans.loading import import_extracts
from touchledger.plans.publishing import save_report_edition, publish_results
from touchledger.plans.retention import purge_inactive
from touchledger.quality.constraints import ConstraintError
from touchledger.reporting.export import export_report
from touchledger.runtime.session import build_session
from touchledger.scoring.batches import (
    TRIAL_LIMITS,
    OversizeJourneyError,
    RequestLimits,
)
from touchledger.scoring.job import OVERSIZE_JOURNEYS, Scoring, ScoringError
from touchledger.scoring.scorers import (
    ENGAGEMENT_SCORER,
    HostedScorer,
    MissingCredentialsError,
)
from touchledger.scoring.sending import SendPolicy
from touchledger.sources.folder import FORMAT_OPTIONS, SourceFolder
from touchledger.sources.schemas import CORE_TABLES, FEEDS, REPORT
from touchledger.sources.store import TableStore
from touchledger.streaming import landing, live_reports, monitors, visitors
from touchledger.streaming.runner import StreamRunner, await_all

log = logging.getLogger("touchledger")

# The hosted scorer's URL, API key and conversion type come from the environment to keep them out of shell history.
SCORER_ENV_VARS = (
    "TOUCHLEDGER_SCORER_URL",
    "TOUCHLEDGER_SCORER_KEY",
    "TOUCHLEDGER_CONVERSION_TYPE",
)

STREAMING_JOBS = {
    "deliveries": landing.land_deliveries,
    "spend": live_reports.track_spend,
    "weights": live_reports.attribute_orders,
    "report": live_reports.track_report,
    "traffic": monitors.watch_traffic,
    "scorer-health": monitors.watch_scorer,
    "open-journeys": visitors.track_open_journeys,
    "bursts": visitors.detect_bursts,
}

# Tables that receive incremental patches from batch and streaming jobs.
COMPACTABLE_TABLES = (
    *CORE_TABLES,
    *(table for feed in FEEDS for table in (feed.quarantine, feed.applied)),
    CONVERSION_RECORDS,
    CONVERSION_HISTORY,
    OVERSIZE_JOURNEYS,
    live_reports.CURRENT_SESSIONS,
    live_reports.CHANNEL_SPEND,
    live_reports.SESSION_CREDIT,
    monitors.HOURLY_TRAFFIC,
    monitors.SCORER_HEALTH,
    visitors.BURST_CELLS,
    visitors.BURSTS,
    visitors.USER_EVENTS,
    visitors.OPEN_JOURNEYS,
)

_JOB_EXCEPTIONS = (
    ConstraintError,
    FileNotFoundError,
    InvalidWeightsError,
    MissingCredentialsError,
    OtherModelError,
    OversizeJourneyError,
    ScoringError,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return the process exit code."""
    options = _build_parser().parse_args(argv)
    if options.command is _list:
        return _list()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.command(spark or build_session(), options)
    except _JOB_EXCEPTIONS as exc:
        log.error("%s", exc)
        return 1
    return 0


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Attribute conversions, store the weights and export the daily channel report."""
    stats = run_attribution(
        spark,
        options.input,
        options.output,
        start=options.start,
        end=options.end,
        offline=options.offline,
        scoring=_build_scoring_config(options),
        csv_path=options.csv,
        input_format=options.format,
        check_inputs=options.check_inputs,
    )
    print(json.dumps(asdict(stats)))


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Backfill attribution for all history in consecutive time ranges, resuming after the last completed range."""
    store = open_store(spark, options.input, options.output, options.format)
    stats_df = backfill(
        store, options.boundaries, _build_scoring_config(options), options.label
    )
    export_report(store.read(REPORT), default_csv_path(store))
    stats_df.show(len(options.boundaries) + 1)


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge feed deliveries and update the affected weights and report rows. Needs a prior run with the same model."""
    store = open_store(spark, options.input, options.output, options.format)
    source = SourceFolder(spark, options.deliveries or options.input, options.format)
    if not any(source.has(feed) for feed in FEEDS):
        raise FileNotFoundError(f"There is no feed in {source.path}.")
    deliveries = (
        source.read(feed) if source.has(feed) else feed.empty(spark) for feed in FEEDS
    )
    apply_deliveries(store, *deliveries, _build_scoring_config(options))
    if options.edition is not None:
        save_report_edition(store, options.edition)
    export_report(store.read(REPORT), default_csv_path(store))


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact each modified table into one plain Parquet directory, and print its path and the superseded paths."""
    store = open_store(spark, options.input, options.output, options.format)
    for table in filter(store.writes, COMPACTABLE_TABLES):
        print(
            json.dumps(
                {
                    "table": table.name,
                    "folder": store.compact(table),
                    "superseded": store.superseded(table),
                }
            )
        )


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the weights and the report as plain Parquet to a new versioned subdirectory, and print its path."""
    print(
        publish_results(
            open_store(spark, options.input, options.output, options.format), options.to
        ).path
    )


def _purge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Delete inactive users from the store, and print the paths of older versions that still contain their rows."""
    print(
        *purge_inactive(
            open_store(spark, options.input, options.output, options.format),
            options.cutoff,
        ),
        sep="\n",
    )


def _import(spark: SparkSession, options: argparse.Namespace) -> None:
    """Validate extracts of the three input tables and load them into the store."""
    import_extracts(
        TableStore(spark, options.output),
        SourceFolder(spark, options.input, options.format),
    )


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job that updates a stored table as files arrive in the input directory."""
    source = SourceFolder(spark, options.input, options.format, options.files_per_batch)
    await_all(
        STREAMING_JOBS[options.job](
            source, StreamRunner(TableStore(spark, options.output), options.interval)
        )
    )


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query on Parquet inputs, and preview the result or write it to Parquet."""
    result_df = get_all_queries()[options.name](spark, options.input)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=40)


def _list() -> int:
    """List the named queries."""
    for name, query in get_all_queries().items():
        print(f"{name:34}{query.__doc__.splitlines()[0]}")
    return 0


def _build_scoring_config(options: argparse.Namespace) -> Scoring | None:
    if options.offline or options.scorer is None:
        return None
    if options.scorer == "hosted":
        scorer = HostedScorer(*(os.environ.get(name, "") for name in SCORER_ENV_VARS))
        concurrency = options.concurrency or 1
    else:
        scorer = ENGAGEMENT_SCORER
        concurrency = options.concurrency
    limits = RequestLimits(options.max_journeys, options.max_sessions)
    policy = SendPolicy(options.retries, options.first_wait, options.pause, concurrency)
    return Scoring(scorer, limits, policy, options.skip_oversize, options.resume)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="touchledger", description="Multi-touch marketing attribution on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, uses_store: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        if uses_store:
            subparser.add_argument(
                "--input",
                required=True,
                help="folder with one <table>.<format> per input table",
            )
            subparser.add_argument(
                "--format",
                choices=FORMAT_OPTIONS,
                default="parquet",
                help="format of the inputs",
            )
            subparser.add_argument(
                "--output",
                required=True,
                help="folder of the store that holds the results",
            )
        return subparser

    run_cmd = add_command("run", _run)
    run_cmd.add_argument(
        "--start",
        help="first conversion time to attribute: a date or a timestamp, in UTC",
    )
    run_cmd.add_argument("--end", help="first conversion time to leave out")
    run_cmd.add_argument(
        "--csv", help="file for the exported report; by default inside the store"
    )
    run_cmd.add_argument(
        "--check-inputs",
        action="store_true",
        help="refuse inputs with repeated keys or missing values",
    )
    _add_model_options(run_cmd)

    backfill_cmd = add_command("backfill", _backfill)
    backfill_cmd.add_argument(
        "boundaries",
        nargs="+",
        help="ascending dates or timestamps at which one range ends",
    )
    backfill_cmd.add_argument(
        "--label",
        default="backfill",
        help="name under which finished ranges are remembered",
    )
    _add_model_options(backfill_cmd)

    refresh_cmd = add_command("refresh", _refresh)
    refresh_cmd.add_argument(
        "--deliveries", help="folder with the feeds; by default --input"
    )
    refresh_cmd.add_argument(
        "--edition",
        type=int,
        help="also keep the updated report for good under this number",
    )
    _add_model_options(refresh_cmd, default_scorer=None)

    add_command("compact", _compact)
    add_command("publish", _publish).add_argument(
        "--to", required=True, help="folder that other tools read"
    )
    add_command("purge", _purge).add_argument(
        "--cutoff", required=True, help="delete users not seen from this date on"
    )
    add_command("import", _import)

    stream_cmd = add_command("stream", _stream)
    stream_cmd.add_argument("job", choices=STREAMING_JOBS)
    stream_cmd.add_argument(
        "--interval", help="such as '5 minutes'; without it, catch up and stop"
    )
    stream_cmd.add_argument(
        "--files-per-batch", type=int, help="most new files to take in one micro-batch"
    )

    query_cmd = add_command("query", _query, uses_store=False)
    query_cmd.add_argument(
        "name",
        choices=get_all_queries(),
        metavar="name",
        help="one of the names that 'list' shows",
    )
    query_cmd.add_argument(
        "--input", required=True, help="folder with one <table>.parquet per input table"
    )
    query_cmd.add_argument("--output", help="new Parquet folder for the result")

    add_command("list", _list, uses_store=False)
    return parser


def _add_model_options(
    parser: argparse.ArgumentParser, default_scorer: str | None = "hosted"
) -> None:
    model_group = parser.add_mutually_exclusive_group()
    model_group.add_argument(
        "--offline", action="store_true", help="split credit equally and call no scorer"
    )
    model_group.add_argument(
        "--scorer",
        choices=("hosted", "engagement"),
        default=default_scorer,
        help="the scorer to call",
    )

    defaults = SendPolicy()
    add_option = parser.add_argument_group("scoring").add_argument
    add_option(
        "--max-journeys",
        type=int,
        default=TRIAL_LIMITS.journeys,
        help="most journeys in one request",
    )
    add_option(
        "--max-sessions",
        type=int,
        default=TRIAL_LIMITS.sessions,
        help="most sessions in one request",
    )
    add_option(
        "--skip-oversize",
        action="store_true",
        help="set longer journeys aside instead of stopping",
    )
    add_option(
        "--retries",
        type=int,
        default=defaults.retries,
        help="further tries after a transient HTTP error",
    )
    add_option(
        "--first-wait",
        type=float,
        default=defaults.first_wait,
        help="seconds before the first retry",
    )
    add_option(
        "--pause",
        type=float,
        default=defaults.pause,
        help="seconds that each task rests after a request",
    )
    add_option(
        "--concurrency",
        type=int,
        help="requests in flight at once; 1 by default for the hosted scorer",
    )
    add_option(
        "--resume",
        action="store_true",
        help="send only the journeys that no saved reply answers",
    )
