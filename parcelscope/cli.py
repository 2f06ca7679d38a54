"""Command-line interface: run a job that writes to a target folder, or show a query's result."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from parcelscope.jobs import ingest, marts, reports, risk
from parcelscope.queries import build_catalog
from parcelscope.rules import OBSERVATION_PERIOD, Period
from parcelscope.session import build_session
from parcelscope.sources.folder import TableFolder
from parcelscope.streaming import alerts, anomalies, deadlines, live_marts, upserts
from parcelscope.streaming.feed import TriggerConfig

# Each job takes a SparkSession, a source folder and a target folder, and returns its main result.
JOBS: dict[str, Callable[..., DataFrame]] = {
    "load-csv": ingest.load_csv_sources,
    "load-orders": ingest.load_orders_leniently,
    "load-reviews": ingest.load_reviews,
    "csv-to-marts": ingest.csv_to_marts,
    "build-marts": marts.build_marts,
    "check-marts": marts.check_before_build,
    "dashboard-extract": reports.dashboard_extract,
    "state-sketches": reports.state_sketches,
    "satisfaction-report": reports.satisfaction_report,
    "distance-report": reports.distance_report,
    "attrition-report": reports.attrition_report,
    "map-layers": reports.map_layers,
    "action-plan": reports.action_plan,
    "train-risk": risk.train_risk_model,
    "score-risk": risk.score_orders,
    "upsert-orders": upserts.upsert_orders,
    "refresh-fact": upserts.refresh_fact,
    "stream-monthly-mart": live_marts.maintain_monthly_mart,
    "stream-review-mart": live_marts.maintain_review_score_mart,
    "stream-high-risk": alerts.flag_high_risk_orders,
    "stream-tracking": alerts.raise_tracking_alerts,
    "stream-mid-distance": deadlines.raise_mid_distance_alerts,
    "stream-anomalies": anomalies.detect_delay_anomalies,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command and print the first rows of its result."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in build_catalog().items():
            print(f"{name}: {_get_docstring_summary(query)}")
        return
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("parcelscope").setLevel(logging.INFO)
    _run_job(build_session(), args).show(args.rows, truncate=False)


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.command == "preview":
        return marts.preview_mart(spark, args.target, args.table, args.rows)
    if args.command == "query":
        df = build_catalog()[args.name](spark, args.source)
        return (
            TableFolder(spark, args.target).write(args.name, df) if args.target else df
        )
    options = {}
    if "first_day" in args:
        options["period"] = Period(args.first_day, args.last_day)
    if "holdout_start" in args:
        options["holdout_start"] = args.holdout_start
    if "files_per_batch" in args:
        options["pace"] = TriggerConfig(args.files_per_batch, args.poll_interval)
    return JOBS[args.command](spark, args.source, args.target, **options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="parcelscope", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the ready-made queries.")

    def add_command(name: str, summary: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows to print"
        )
        return subparser

    query = add_command("query", "Run a ready-made query.")
    query.add_argument("name", choices=build_catalog(), metavar="NAME")
    query.add_argument("--source", required=True, help="folder of the source tables")
    query.add_argument(
        "--target", help="folder in which to store the result under its name"
    )

    preview = add_command("preview", _get_docstring_summary(marts.preview_mart))
    preview.add_argument("table", choices=marts.MART_TABLES)
    preview.add_argument(
        "--target", required=True, help="folder that the marts were built in"
    )

    for name, job in JOBS.items():
        _add_job_options(add_command(name, _get_docstring_summary(job)), job)
    return parser


def _add_job_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    def add_date_option(flag: str, default: date) -> None:
        parser.add_argument(
            flag, type=date.fromisoformat, default=default, help="(%(default)s)"
        )

    parser.add_argument("--source", required=True, help="folder to read from")
    parser.add_argument("--target", required=True, help="folder to store the tables in")
    parameters = inspect.signature(job).parameters
    if "period" in parameters:
        add_date_option("--first-day", OBSERVATION_PERIOD.first_day)
        add_date_option("--last-day", OBSERVATION_PERIOD.last_day)
    if "holdout_start" in parameters:
        add_date_option("--holdout-start", risk.HOLDOUT_START)
    if "pace" in parameters:
        parser.add_argument(
            "--files-per-batch", type=int, default=TriggerConfig.files_per_batch
        )
        parser.add_argument(
            "--poll-interval", help="keep running and look for files this often"
        )


def _get_docstring_summary(function: Callable[..., DataFrame]) -> str:
    return inspect.getdoc(function).splitlines()[0]
