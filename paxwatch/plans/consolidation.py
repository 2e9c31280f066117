"""Consolidate raw records, archives and individual file deliveries from all offices into one route table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paxwatch.config import DEFAULT_RULES, AlertRules
from paxwatch.functions.numbers import sums
from paxwatch.operators import corrections as statements
from paxwatch.operators.cleaning import filter_bad_period_records
from paxwatch.operators.combining import union_by_name
from paxwatch.operators.condensing import master_by_month
from paxwatch.operators.indicators import route_series
from paxwatch.operators.monitor import calendar_monitor, latest_alerts
from paxwatch.operators.partitioning import repartition_by_keys
from paxwatch.plans.corrections import ROUTES_TABLE, INVALID_CORRECTIONS_TABLE
from paxwatch.plans.quarantine import (
    BAD_PERIODS_TABLE,
    quarantine_path,
    write_quarantine,
)
from paxwatch.plans.redeliveries import REJECTED_DELIVERIES_TABLE
from paxwatch.schemas import MEASURES, RAW_HEADERS, ROUTE, ROUTE_MONTH
from paxwatch.session import run_concurrently
from paxwatch.sources import deliveries as files
from paxwatch.sources.archives import open_stored_archives
from paxwatch.sources.intake import report_problems
from paxwatch.storage import paths
from paxwatch.storage.exports import ALERTS
from paxwatch.storage.scratch import checkpoint, stage, write_table


def _read_archive_records(archives: DataFrame, out_dir: str) -> DataFrame:
    archive_intake = open_stored_archives(archives)
    problems = report_problems(
        archive_intake.problems(), quarantine_path(out_dir, "archives")
    )
    lineage_cols = [
        F.col("member").alias("source_file"),
        F.col("file").cast("bigint").alias("archive_id"),
    ]
    return archive_intake.records(problems).select(*RAW_HEADERS, *lineage_cols)


def _read_delivery_records(deliveries: DataFrame, out_dir: str) -> DataFrame:
    write_quarantine(
        files.rejected_deliveries(deliveries), out_dir, REJECTED_DELIVERIES_TABLE
    )
    report_problems(
        files.unclosed_quotes(deliveries), quarantine_path(out_dir, "deliveries")
    )
    latest = files.latest_deliveries(files.accepted_deliveries(deliveries))
    return stage(
        files.parse_delivery_records(deliveries.join(latest, "file_id", "left_semi")),
        "delivered-records",
    )


def _sum_source_passengers(source: str) -> Column:
    return F.sum(F.when(F.col("source") == source, F.col("passengers"))).alias(
        f"{source}_passengers"
    )


def consolidate_sources(
    raw: DataFrame,
    corrections: DataFrame,
    archives: DataFrame,
    deliveries: DataFrame,
    out_dir: str,
    rules: AlertRules = DEFAULT_RULES,
) -> DataFrame:
    """Overwrite the consolidated route table and its latest calendar alerts, and return the written table.

    The three sources come from different offices, so their traffic is summed and corrections apply only to the raw
    records. The output also includes passengers per source. Invalid input is quarantined with its source and its
    archive or file ID.
    """
    archive_records, delivery_records, _ = run_concurrently(
        raw.sparkSession,
        lambda: _read_archive_records(archives, out_dir),
        lambda: _read_delivery_records(deliveries, out_dir),
        lambda: write_quarantine(
            statements.unusable_corrections(corrections).distinct(),
            out_dir,
            INVALID_CORRECTIONS_TABLE,
        ),
    )
    records_by_source = {
        "raw": raw,
        "archive": archive_records,
        "delivery": delivery_records,
    }
    series = {
        source: route_series(master_by_month(df))
        for source, df in records_by_source.items()
    }
    latest_corrections = statements.get_latest_corrections(
        statements.clean_corrections(corrections)
    )
    series["raw"] = statements.apply_corrections(
        statements.with_correction_schema(series["raw"]), checkpoint(latest_corrections)
    )

    def union_sources(tables: dict[str, DataFrame]) -> DataFrame:
        return union_by_name(
            df.withColumn("source", F.lit(source)) for source, df in tables.items()
        )

    write_quarantine(
        filter_bad_period_records(union_sources(records_by_source)),
        out_dir,
        BAD_PERIODS_TABLE,
    )
    by_route_month = repartition_by_keys(union_sources(series), *ROUTE).groupBy(
        *ROUTE_MONTH
    )
    totals = checkpoint(
        by_route_month.agg(*map(_sum_source_passengers, series), *sums(*MEASURES))
    )
    # Pass all totals through the monitor to avoid joining the two largest tables.
    passthrough_cols = totals.drop(*ROUTE_MONTH, "passengers", "direct_flights").columns
    monitor = stage(
        calendar_monitor(repartition_by_keys(totals, *ROUTE), rules, passthrough_cols),
        "consolidated-monitor",
    )
    write_table(
        latest_alerts(monitor.drop(*passthrough_cols)), paths.join(out_dir, ALERTS)
    )
    unmonitored = totals.filter(F.year("date") < rules.first_year)
    consolidated = union_by_name([monitor, unmonitored]).select(
        *totals.columns, "alert_level", "alert_reason"
    )
    return write_table(consolidated, paths.join(out_dir, ROUTES_TABLE))
