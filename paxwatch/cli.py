"""The command line: one subcommand for each job."""

import argparse
import datetime as dt
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession

from paxwatch import schemas
from paxwatch.catalog import all_queries
from paxwatch.config import AlertRules, SourceInfo
from paxwatch.errors import InputError, SetupError
from paxwatch.operators.condensing import master_by_month
from paxwatch.operators.indicators import route_series
from paxwatch.plans import (
    backfill,
    batch,
    consolidation,
    corrections,
    landing,
    monitor_append,
    publishing,
    redeliveries,
    screening,
    star_schema,
)
from paxwatch.session import build_session
from paxwatch.sources.archives import as_raw_table, zip_csv_scan
from paxwatch.sources.delimited import read_delimited
from paxwatch.sources.tables import read_parquet
from paxwatch.storage.table_set import BUCKETS
from paxwatch.streaming.corrections import follow_activity, follow_statements
from paxwatch.streaming.deliveries import ingest_deliveries
from paxwatch.streaming.runtime import FILES_PER_BATCH, await_all, read_inbox
from paxwatch.streaming.traffic import follow_monthly_indicators, follow_route_alerts

log = logging.getLogger(__name__)

Arguments = argparse.Namespace

_STREAMS = {
    "deliveries": (schemas.DELIVERY_SCHEMA, ingest_deliveries),
    "indicators": (schemas.RAW_SCHEMA, follow_monthly_indicators),
    "alerts": (schemas.RAW_SCHEMA, follow_route_alerts),
    "corrections": (schemas.CORRECTION_SCHEMA, follow_statements),
    "correction-activity": (schemas.CORRECTION_SCHEMA, follow_activity),
}
_OPTION_PREFIXES = {AlertRules: "", SourceInfo: "source_"}


def _build_settings[T](args: Arguments, kind: type[T]) -> T:
    return kind(
        **{
            field.name: getattr(args, _OPTION_PREFIXES[kind] + field.name)
            for field in fields(kind)
        }
    )


def _read_routes(spark: SparkSession, args: Arguments) -> DataFrame:
    return route_series(master_by_month(read_parquet(spark, args.raw)))


def _run(spark: SparkSession, args: Arguments) -> None:
    """Build the five CSV exports from ZIP archives of yearly CSVs."""
    rules = _build_settings(args, AlertRules)
    info = _build_settings(args, SourceInfo)
    batch.run_pipeline(spark, args.source, args.export_dir, rules, info, args.strict)


def _dashboard(spark: SparkSession, args: Arguments) -> None:
    """Write the dashboard's tables, building the exports first if they are absent."""
    rules = _build_settings(args, AlertRules)
    info = _build_settings(args, SourceInfo)
    publishing.refresh_dashboard(
        spark, args.source, args.export_dir, args.dashboard_dir, rules, info
    )


def _report(spark: SparkSession, args: Arguments) -> None:
    """Write the static report's tables from existing exports."""
    publishing.write_static_report(spark, args.export_dir, args.report_dir)


def _load_archives(spark: SparkSession, args: Arguments) -> None:
    """Load ZIP archives into a new Parquet table of raw records."""
    as_raw_table(
        zip_csv_scan(spark, args.source, args.report_dir, args.strict)
    ).write.parquet(args.raw)


def _load_files(spark: SparkSession, args: Arguments) -> None:
    """Load a folder of CSV files into a new Parquet table of raw records."""
    read_delimited(
        spark, args.source, args.sep, report_dir=args.report_dir, strict=args.strict
    ).write.parquet(args.raw)


def _load_downloads(spark: SparkSession, args: Arguments) -> None:
    """Load archives and CSV files by their content, whatever they are called, and write a manifest of all files."""
    landing.load_landing_folder(spark, args.source, args.data_dir, args.strict)


def _load_deliveries(spark: SparkSession, args: Arguments) -> None:
    """Load the well-formed files of a Parquet table of deliveries, and quarantine the others with their faults."""
    screening.load_well_formed(
        read_parquet(spark, args.deliveries), args.data_dir, args.strict
    )


def _consolidate(spark: SparkSession, args: Arguments) -> None:
    """Build one route table with alerts from Parquet tables of raw records, corrections, archives and deliveries."""
    sources = (
        read_parquet(spark, path)
        for path in (args.raw, args.corrections, args.archives, args.deliveries)
    )
    consolidation.consolidate_sources(
        *sources, args.out_dir, _build_settings(args, AlertRules)
    )


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Store the master table by year, resuming after the years already finished."""
    years = backfill.backfill_master(
        read_parquet(spark, args.raw), args.table_dir, args.before, args.years_per_step
    )
    log.info("Finished years: %s", years or "none were left")


def _start_monitor(spark: SparkSession, args: Arguments) -> None:
    """Store the monitor of all raw records, ready for append-month."""
    monitor_append.init_monitor(
        read_parquet(spark, args.raw), args.table_dir, _build_settings(args, AlertRules)
    )


def _append_month(spark: SparkSession, args: Arguments) -> None:
    """Add or restate one month in a stored monitor."""
    monitor_append.append_month(
        read_parquet(spark, args.raw), args.table_dir, args.month
    )


def _merge_deliveries(spark: SparkSession, args: Arguments) -> None:
    """Merge a Parquet table of delivered files into a stored master."""
    redeliveries.merge_deliveries(
        read_parquet(spark, args.deliveries), args.table_dir, args.buckets, args.strict
    )


def _compact_deliveries(spark: SparkSession, args: Arguments) -> None:
    """Rewrite a stored master without the records of superseded deliveries."""
    redeliveries.compact_master(spark, args.table_dir)


def _start_routes(spark: SparkSession, args: Arguments) -> None:
    """Store the route table of all raw records, ready for merge-corrections."""
    corrections.init_route_table(_read_routes(spark, args), args.table_dir)


def _merge_corrections(spark: SparkSession, args: Arguments) -> None:
    """Merge a Parquet table of corrections into a stored route table."""
    corrections.merge_corrections(read_parquet(spark, args.corrections), args.table_dir)


def _compact_corrections(spark: SparkSession, args: Arguments) -> None:
    """Drop the stored corrections that newer ones have replaced."""
    corrections.compact_corrections(spark, args.table_dir)


def _publish_star(spark: SparkSession, args: Arguments) -> None:
    """Load raw records into the star schema for BI tools."""
    star_schema.publish_star_schema(_read_routes(spark, args), args.table_dir)


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Follow the Parquet files that arrive in a folder."""
    schema, job = _STREAMS[args.job]
    options = (
        {"rules": _build_settings(args, AlertRules), "buckets": args.buckets}
        if job is follow_route_alerts
        else {}
    )
    await_all(
        job(
            read_inbox(spark, args.inbox, schema, args.files_per_batch),
            args.table_dir,
            args.every,
            **options,
        )
    )


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query over a folder of input tables."""
    result = all_queries()[args.name](spark, args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(truncate=False)


def _month(text: str) -> dt.date:
    return dt.datetime.strptime(text, "%Y-%m").date()


def build_parser() -> argparse.ArgumentParser:
    """The parser of all subcommands; each sets ``handler`` to the function that runs it."""
    parser = argparse.ArgumentParser(
        prog="paxwatch", description="Monitor monthly air traffic by route."
    )
    parser.add_argument(
        "--master", help="Spark master URL; by default that of spark-submit, or local"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        handler: Callable, *paths: str, settings: Sequence[type] = ()
    ) -> argparse.ArgumentParser:
        name = handler.__name__.strip("_").replace("_", "-")
        sub = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(handler=handler)
        for path in paths:
            sub.add_argument(path)
        for kind in settings:
            for field in fields(kind):
                option = f"--{_OPTION_PREFIXES[kind]}{field.name}".replace("_", "-")
                sub.add_argument(
                    option,
                    type=field.type,
                    default=field.default,
                    help="default: %(default)s",
                )
        return sub

    sub = command(_run, "source", "export_dir", settings=[AlertRules, SourceInfo])
    sub.add_argument(
        "--strict",
        action="store_true",
        help="fail on a skipped or faulty file or a bad period",
    )
    command(
        _dashboard,
        "source",
        "export_dir",
        "dashboard_dir",
        settings=[AlertRules, SourceInfo],
    )
    command(_report, "export_dir", "report_dir")

    scans = [
        command(_load_archives, "source", "raw"),
        command(_load_files, "source", "raw"),
    ]
    scans[1].add_argument("--sep", default=";", help="the character between cells")
    for sub in scans:
        sub.add_argument(
            "--report-dir",
            help="where to list skipped and faulty files; by default the shared folder",
        )
    loads = [
        command(_load_downloads, "source", "data_dir"),
        command(_load_deliveries, "deliveries", "data_dir"),
    ]
    for sub in scans + loads:
        sub.add_argument(
            "--strict", action="store_true", help="fail on a skipped or faulty file"
        )

    sub = command(_backfill, "raw", "table_dir")
    sub.add_argument(
        "--before", type=int, help="leave this year and later ones to another run"
    )
    sub.add_argument(
        "--years-per-step",
        type=int,
        default=backfill.YEARS_PER_BATCH,
        help="years written per scan",
    )
    command(_start_monitor, "raw", "table_dir", settings=[AlertRules])
    command(_append_month, "raw", "table_dir").add_argument(
        "month", type=_month, help="YYYY-MM"
    )
    sub = command(_merge_deliveries, "deliveries", "table_dir")
    sub.add_argument(
        "--buckets",
        type=int,
        default=BUCKETS,
        help="parts of a new register of deliveries",
    )
    sub.add_argument("--strict", action="store_true", help="fail on an unclosed quote")
    command(_compact_deliveries, "table_dir")
    command(_start_routes, "raw", "table_dir")
    command(_merge_corrections, "corrections", "table_dir")
    command(_compact_corrections, "table_dir")
    command(
        _consolidate,
        "raw",
        "corrections",
        "archives",
        "deliveries",
        "out_dir",
        settings=[AlertRules],
    )
    command(_publish_star, "raw", "table_dir")

    sub = command(_stream, settings=[AlertRules])
    sub.add_argument("job", choices=_STREAMS)
    sub.add_argument("inbox")
    sub.add_argument("table_dir")
    sub.add_argument(
        "--every",
        help="such as '1 minute'; without it the job ends once it has caught up",
    )
    sub.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    sub.add_argument(
        "--buckets", type=int, default=BUCKETS, help="parts of a new table of alerts"
    )

    sub = command(_query)
    sub.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    sub.add_argument("data_dir")
    sub.add_argument(
        "--out",
        help="a new Parquet table for the whole result; without it the first rows are shown",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand. Missing or unusable input gives a one-line message and exit status 1."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(stream=sys.stdout, format="%(message)s")
    logging.getLogger("paxwatch").setLevel(logging.INFO)
    try:
        args.handler(build_session(args.master), args)
    except (
        FileNotFoundError,
        InputError,
        SetupError,
        AnalysisException,
        SparkRuntimeException,
    ) as problem:
        # Spark's own refusals, such as of an output path that exists, go on with a whole query plan.
        print(f"paxwatch: {str(problem).splitlines()[0]}", file=sys.stderr)
        return 1
    return 0
