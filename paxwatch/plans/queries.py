"""Run the batch jobs on a data directory. Each writes to a new shared directory and returns the written output."""

import datetime as dt
from collections.abc import Iterator, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxwatch.config import DEFAULT_RULES
from paxwatch.operators import corrections
from paxwatch.operators.folder_tables import alerts, monitored_months
from paxwatch.operators.queries import route_series
from paxwatch.plans import (
    consolidation,
    monitor_append,
    publishing,
    quarantine,
    redeliveries,
    star_schema,
)
from paxwatch.plans.corrections import (
    read_corrected_routes,
    merge_corrections,
    init_route_table,
)
from paxwatch.session import run_concurrently
from paxwatch.sources.tables import (
    ARCHIVES,
    CORRECTIONS,
    DELIVERIES,
    RAW,
    read_raw,
    read_table,
)
from paxwatch.storage import exports
from paxwatch.storage.scratch import checkpoint, new_scratch_path, write_table


def _split_into_batches(
    df: DataFrame, timestamp_col: str, cutoffs: Sequence[str]
) -> Iterator[DataFrame]:
    """Split a DataFrame into consecutive batches at the given cutoff timestamps."""
    for start, end in pairwise([None, *cutoffs, None]):
        remaining = df if start is None else df.filter(F.col(timestamp_col) >= start)
        yield remaining if end is None else remaining.filter(F.col(timestamp_col) < end)


def traffic_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned records after quarantining those with an invalid period."""
    return quarantine.clean_records(
        read_raw(spark, data_dir), new_scratch_path(spark, "cleaning")
    )


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard tables and return the headline KPIs for every segment selection."""
    out_dirs = new_scratch_path(spark, "exports"), new_scratch_path(spark, "dashboard")
    return publishing.refresh_dashboard(
        spark, lambda: read_raw(spark, data_dir), *out_dirs
    )["headline"]


def monitor_month_append(
    spark: SparkSession, data_dir: str, num_new_months: int = 3
) -> DataFrame:
    """Initialize the monitor without its latest months, append them one at a time, then reload the last one."""
    raw = read_raw(spark, data_dir)
    table_dir = new_scratch_path(spark, "monitor")
    latest_rows = (
        monitored_months(spark, data_dir)
        .select("date")
        .distinct()
        .orderBy(F.desc("date"))
        .take(num_new_months)
    )
    months = sorted(row.date for row in latest_rows)
    first_new_month = min(months, default=dt.date.max)
    monitor_append.init_monitor(
        raw.filter(F.col("anmois") < f"{first_new_month:%Y%m}"), table_dir
    )
    for month in months + months[-1:]:
        monitor_append.append_month(raw, table_dir, month)
    return monitor_append.read_monitor(spark, table_dir)


def redelivered_files_merge(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[str] = ("2024-01-01",)
) -> DataFrame:
    """Merge all deliveries into a master table in batches, and return monthly totals for each path's current one."""
    table_dir = new_scratch_path(spark, "master")
    for batch in _split_into_batches(
        read_table(spark, data_dir, DELIVERIES), "delivered_at", cutoffs
    ):
        redeliveries.merge_deliveries(batch, table_dir)
    return redeliveries.delivery_totals(
        redeliveries.read_current_master(spark, table_dir)
    )


def corrections_upsert(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[str] = ("2025-07-01",)
) -> DataFrame:
    """Write the route series and merge all corrections into it in batches."""
    table_dir = new_scratch_path(spark, "routes")
    init_route_table(route_series(spark, data_dir), table_dir)
    for batch in _split_into_batches(
        read_table(spark, data_dir, CORRECTIONS), "received_at", cutoffs
    ):
        merge_corrections(batch, table_dir)
    return read_corrected_routes(spark, table_dir)


def correction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every corrected version of each route month with its validity interval."""
    history = corrections.correction_history(read_table(spark, data_dir, CORRECTIONS))
    return write_table(history, new_scratch_path(spark, "correction-history"))


def correction_alert_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts that are raised, cleared or given a different reason by the corrections."""
    routes = route_series(spark, data_dir, DEFAULT_RULES.first_year)
    return corrections.correction_alert_impact(
        routes, read_table(spark, data_dir, CORRECTIONS)
    )


def source_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate the corrected raw records, archives and current deliveries into one route table with alerts."""
    sources = (
        read_table(spark, data_dir, name)
        for name in (RAW, CORRECTIONS, ARCHIVES, DELIVERIES)
    )
    return consolidation.consolidate_sources(
        *sources, new_scratch_path(spark, "consolidated")
    )


def bi_star_export(
    spark: SparkSession, data_dir: str, cutoff_year: int = 2024
) -> DataFrame:
    """Publish a star schema for the years before ``cutoff_year``, then for all years, and return routes with IDs."""
    routes = checkpoint(route_series(spark, data_dir))
    table_dir = new_scratch_path(spark, "star")
    star_schema.publish_star_schema(
        routes.filter(F.year("date") < cutoff_year), table_dir
    )
    star_schema.publish_star_schema(routes, table_dir)
    return star_schema.route_overview(spark, table_dir)
