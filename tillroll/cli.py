"""Clean, load, check and report on receipt data."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillroll.errors import TillrollError
from tillroll.locations import Locations
from tillroll.plans import findings, loading, merging, quality, reports, summaries
from tillroll.plans.exports import clean_exports
from tillroll.plans.staging import Staging, load_staging, summarize_staging
from tillroll.plans.validation import validate_exports
from tillroll.plans.warehouse import Warehouse
from tillroll.queries import all_queries
from tillroll.schemas import INPUT_SCHEMAS, FEED_SCHEMA
from tillroll.session import build_session
from tillroll.sources.delivery import EXPORT_TABLES
from tillroll.sources.files import read_numbered_lines, write_csv
from tillroll.sources.scratch import release_scratch
from tillroll.sources.targets import DatabaseTarget, FolderTarget, Target
from tillroll.streaming.job import read_feed
from tillroll.streaming.messages import DailyScans, QualityCounts, ReceiptIngest
from tillroll.streaming.receipts import CurrentReceipts, StatusComparison, TopBrands

log = logging.getLogger("tillroll")

STOPPED, CHECKS_FAILED = 1, 3

# The reports that run on a stored warehouse, by name.
REPORTS = {
    report.__name__: report
    for report in (
        reports.top_brands_latest_month,
        reports.top_brands_by_description,
        reports.top_brands_latest_branded_month,
        reports.brand_rank_month_over_month,
        reports.monthly_brand_rankings,
        reports.status_comparison,
        reports.new_user_top_brand,
        reports.new_user_brand_ranking,
        reports.cohort_top_brand,
        reports.cohort_top_brand_by_spend,
        reports.cohort_top_brand_by_transactions,
        quality.status_distribution,
        findings.invalid_receipts,
        findings.reconcile_receipts,
        findings.unknown_users,
        findings.weekly_quality_alerts,
        summaries.monthly_status_summary,
        summaries.signup_cohort_activity,
        summaries.category_spend_shares,
        summaries.brands_bought_together,
    )
}
REPORT_OPTIONS = ("k", "count", "months", "as_of", "strict_previous", "rules")

# Each streaming job, with the warehouse tables that it takes.
STREAMS = {
    "ingest": (ReceiptIngest, ()),
    "current-receipts": (CurrentReceipts, ()),
    "daily-scans": (DailyScans, ()),
    "status-comparison": (StatusComparison, ()),
    "top-brands": (TopBrands, ("brand_names",)),
    "quality-counts": (QualityCounts, ("users", "brands")),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command in a session of its own and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    if args.run is _list:
        return _list()
    with build_session() as spark:
        try:
            return run(spark, args)
        finally:
            release_scratch(spark)


def run(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a parsed command in an existing session and return the exit status."""
    try:
        return args.run(spark, args) or 0
    except (TillrollError, AnalysisException) as error:
        log.error("%s", error)
        return STOPPED


def build_parser() -> argparse.ArgumentParser:
    """The commands and their options. Each command's name and help come from its handler."""
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument("--output", help="write the whole result as CSV to this folder")
    output.add_argument(
        "--show", type=int, default=40, help="otherwise print this many rows"
    )

    places = argparse.ArgumentParser(add_help=False)
    root = _get_env("root")
    places.add_argument(
        "--root", default=root, required=not root, help="holds the other folders"
    )
    for place in fields(Locations):
        places.add_argument(
            f"--{place.name}",
            default=_get_env(place.name),
            help=f"default: ROOT/{place.name}",
        )

    load = argparse.ArgumentParser(add_help=False)
    load.add_argument(
        "--lenient", action="store_true", help="set faulty input aside and go on"
    )

    database = argparse.ArgumentParser(add_help=False)
    database.add_argument(
        "--jdbc-url", default=_get_env("jdbc_url"), help="keep staging in this database"
    )

    top = argparse.ArgumentParser(prog="tillroll", description=__doc__)
    commands = top.add_subparsers(required=True, metavar="COMMAND")

    def command(
        handler: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = handler.__name__.strip("_").replace("_", "-")
        purpose = handler.__doc__
        added = commands.add_parser(
            name, help=purpose, description=purpose, parents=shared
        )
        added.set_defaults(run=handler)
        return added

    command(_validate, places, output)
    command(_refresh, places, load, database, output)
    command(_clean, places, load).add_argument(
        "--settle-repeats",
        action="store_true",
        help="keep one line per id, as refresh does",
    )
    command(_stage, places, database, output)
    command(_model, places, load, database, output).add_argument(
        "--data-dir", help="take the staging tables from this data folder"
    )
    command(_check, places, output).add_argument(
        "--run-id", help="this run's name in the log"
    )

    report = command(_report, places, output)
    report.add_argument(
        "name", choices=REPORTS, metavar="NAME", help=", ".join(REPORTS)
    )
    report.add_argument("-k", type=int, help="how many rows or ranks to keep")
    report.add_argument(
        "--count", choices=["lines", "receipts"], help="what counts for a brand"
    )
    report.add_argument("--months", type=int, help="how recent a new user's sign-up is")
    report.add_argument(
        "--as-of", type=datetime.fromisoformat, help="the run time, default now"
    )
    report.add_argument("--strict-previous", action="store_true", default=None)
    report.add_argument("--rules", help="a Parquet table of keyword rules")
    report.add_argument(
        "--fold-case", action="store_true", help="ignore case and accents of names"
    )

    command(_sql, places, output).add_argument("statement", help="a query in Spark SQL")

    command(_merge_feed, places).add_argument(
        "feed", help="Parquet file or folder of messages"
    )
    command(_merge_users, places, output).add_argument(
        "export", help="a JSON Lines user export"
    )
    command(_merge_brands, places, output).add_argument(
        "export", help="a JSON Lines brand export"
    )

    stream = command(_stream, places, output)
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "feed", help="the folder in which Parquet files of messages arrive"
    )
    stream.add_argument(
        "--interval", help='keep running, one batch every "5 minutes" for example'
    )

    query = command(_query, output)
    query.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="see the command list"
    )
    query.add_argument("data_dir")
    command(_list)
    return top


def _validate(spark: SparkSession, args: argparse.Namespace) -> int:
    """Part the raw lines into ROOT/quarantine and ROOT/sound. Faults give exit status 3."""
    raw = _resolve_locations(args).raw
    exports = {
        table: read_numbered_lines(spark, f"{raw}/{name}.json")
        for name, table in EXPORT_TABLES.items()
    }
    quarantine = FolderTarget(spark, args.root).table("quarantine")
    problems = validate_exports(exports, quarantine, f"{args.root}/sound")
    _output_result(problems.orderBy("source", "line_id", "problem"), args)
    return 0 if problems.isEmpty() else CHECKS_FAILED


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take the raw exports all the way to the warehouse."""
    target = _get_staging_target(spark, args)
    warehouse = loading.refresh_warehouse(
        spark, _resolve_locations(args), not args.lenient, target
    )
    _output_result(loading.summarize_model(warehouse), args)


def _clean(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn the raw exports into flat CSV and JSON files."""
    clean_exports(
        spark,
        _resolve_locations(args),
        strict=not args.lenient,
        settle_repeats=args.settle_repeats,
    )


def _stage(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the cleaned JSON files into the staging tables."""
    staging = load_staging(
        spark, _resolve_locations(args), _get_staging_target(spark, args)
    )
    _output_result(summarize_staging(staging), args)


def _model(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the warehouse from the staging tables."""
    if args.data_dir:
        staging = Staging.in_folder(spark, args.data_dir)
    else:
        staging = Staging(_get_staging_target(spark, args).read)
    warehouse = loading.build_model(
        spark, staging, _resolve_locations(args).warehouse, not args.lenient
    )
    _output_result(loading.summarize_model(warehouse), args)


def _check(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run and log the quality checks and the layout audit. The exit status is 3 if any fails."""
    root = _resolve_locations(args).warehouse
    quality_log = FolderTarget(spark, root).table("quality_log")
    outcomes = quality.quality_report(
        spark,
        Warehouse.stored(spark, root),
        quality_log,
        args.run_id,
        audit_layout=True,
    )
    _output_result(outcomes, args)
    return 0 if outcomes.filter("NOT passed").isEmpty() else CHECKS_FAILED


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a report on the stored warehouse."""
    report = REPORTS[args.name]
    options = {
        name: getattr(args, name)
        for name in REPORT_OPTIONS
        if getattr(args, name) is not None
    }
    if "rules" in options:
        options["rules"] = spark.read.schema(INPUT_SCHEMAS["keyword_rules"]).parquet(
            args.rules
        )
    warehouse = Warehouse.stored(spark, _resolve_locations(args).warehouse)
    try:
        inspect.signature(report).bind(warehouse, **options)
    except TypeError as error:
        raise TillrollError(f"Wrong options for {args.name}: {error}") from None
    if args.fold_case:
        warehouse = warehouse.with_folded_brand_names()
    _output_result(report(warehouse, **options), args)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run your own SQL on dim_users, fct_receipts, fct_items and dim_brands."""
    Warehouse.stored(spark, _resolve_locations(args).warehouse).create_views()
    _output_result(spark.sql(args.statement), args)


def _merge_feed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge changed receipts into the warehouse and refresh its month-by-brand summary."""
    root = _resolve_locations(args).warehouse
    merging.merge_feed(spark, root, spark.read.schema(FEED_SCHEMA).parquet(args.feed))
    merging.refresh_brand_month_summary(spark, root)


def _merge_users(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a new user export into the user dimension."""
    export = read_numbered_lines(spark, args.export)
    merged = merging.merge_users(spark, _resolve_locations(args).warehouse, export)
    _output_result(merged.groupBy("outcome").count(), args)


def _merge_brands(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a new brand export into the staged catalogue and the brand dimension."""
    locations = _resolve_locations(args)
    staging = FolderTarget(spark, locations.staging)
    export = read_numbered_lines(spark, args.export)
    merged = merging.merge_brands(
        spark,
        locations.warehouse,
        export,
        staging.table("stg_brands"),
        staging.read("stg_items"),
    )
    _output_result(merged.groupBy("outcome").count(), args)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start or resume a streaming job. Its tables go to ROOT/streams/JOB."""
    job_class, tables = STREAMS[args.job]
    warehouse = Warehouse.stored(spark, _resolve_locations(args).warehouse)
    inputs = [getattr(warehouse, table) for table in tables]
    job = job_class(spark, f"{args.root}/streams/{args.job}", *inputs)
    job.start(read_feed(spark, args.feed), args.interval).awaitTermination()
    _output_result(job.result(), args)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on a data folder."""
    _output_result(all_queries()[args.name](spark, args.data_dir), args)


def _list() -> int:
    """List the ready-made queries."""
    for name, query in all_queries().items():
        print(f"{name:34}{inspect.getdoc(query).splitlines()[0]}")
    return 0


def _get_env(name: str) -> str | None:
    return os.environ.get(f"TILLROLL_{name.upper()}")


def _resolve_locations(args: argparse.Namespace) -> Locations:
    return Locations.under(
        args.root, **{f.name: getattr(args, f.name) for f in fields(Locations)}
    )


def _get_staging_target(spark: SparkSession, args: argparse.Namespace) -> Target:
    if not args.jdbc_url:
        return FolderTarget(spark, _resolve_locations(args).staging)
    login = {name: _get_env(f"jdbc_{name}") for name in ("user", "password")}
    return DatabaseTarget(
        spark, args.jdbc_url, {k: v for k, v in login.items() if v is not None}
    )


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        write_csv(result, args.output)
    else:
        result.show(args.show, truncate=80)
