"""Queries that return each pipeline step's output for a data directory, for tracing a metric back to raw records."""

from pyspark.sql import DataFrame, SparkSession

from paxwatch.config import DEFAULT_RULES, DEFAULT_SOURCE
from paxwatch.operators import (
    cleaning,
    combining,
    folder_tables,
    indicators,
    monitor,
    queries,
    reports,
    series,
)
from paxwatch.operators.condensing import master_by_month
from paxwatch.sources.deliveries import parse_delivery_records
from paxwatch.sources.tables import DELIVERIES, read_raw, read_table
from paxwatch.storage import exports
from paxwatch.storage.scratch import checkpoint


def fill_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw records with missing dimensions filled with a placeholder."""
    return cleaning.fill_dimensions(read_raw(spark, data_dir))


def drop_rollup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing dimensions and drop rollup rows."""
    return cleaning.drop_rollup_rows(fill_dimensions(spark, data_dir))


def clean_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw records with the four measure columns parsed as numbers."""
    return cleaning.clean_numbers(read_raw(spark, data_dir))


def fill_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with the named measure columns, replacing nulls with 0."""
    return cleaning.fill_measures(clean_numbers(spark, data_dir))


def period_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw records with their period's start date, which is null for invalid periods."""
    return cleaning.period_to_date(read_raw(spark, data_dir), strict=False)


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with the year and month extracted from their date."""
    return cleaning.date_parts(period_to_date(spark, data_dir))


def route_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing dimensions and add the ``origin -> destination`` label."""
    return cleaning.route_label(fill_dimensions(spark, data_dir))


def segment_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing dimensions and add the segment's display name."""
    return cleaning.segment_label(fill_dimensions(spark, data_dir))


def origin_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing dimensions and add the origin's display name."""
    return cleaning.origin_zone(fill_dimensions(spark, data_dir))


def title_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing dimensions and add the destination and continent in title case."""
    return cleaning.title_case(fill_dimensions(spark, data_dir))


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw table with all delivery records; only delivery records have a ``file_id``."""
    delivery_records = parse_delivery_records(read_table(spark, data_dir, DELIVERIES))
    return combining.union_by_name([read_raw(spark, data_dir), delivery_records])


def recent_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the master table filtered to the monitored years."""
    return series.filter_recent_years(folder_tables.master(spark, data_dir))


def segment_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic totals per month and segment."""
    return indicators.segment_month_totals(folder_tables.master(spark, data_dir))


def distinct_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct destinations per month and segment."""
    return indicators.count_distinct_destinations(folder_tables.master(spark, data_dir))


def segment_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return segment totals with year-over-year growth."""
    return series.with_segment_yoy(segment_month_totals(spark, data_dir))


def year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last year in the master table."""
    return indicators.year_coverage(folder_tables.master(spark, data_dir))


def latest_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return segment totals for the latest month."""
    return series.filter_latest_period(segment_month_totals(spark, data_dir))


def provenance_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return segment totals with source metadata."""
    source = DEFAULT_SOURCE
    totals = segment_month_totals(spark, data_dir)
    return indicators.with_provenance(
        totals, source.label, source.updated_at, source.url
    )


def month_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest segment totals with a formatted month label."""
    return indicators.with_month_label(latest_period(spark, data_dir))


def attach_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return segment totals with the master table's year range."""
    return indicators.attach_coverage(
        segment_month_totals(spark, data_dir), folder_tables.master(spark, data_dir)
    )


def format_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return segment totals with passenger and flight counts formatted for display."""
    return reports.format_counts(segment_month_totals(spark, data_dir))


def route_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic totals per monitored month, route and continent."""
    return indicators.route_month_totals(
        master_by_month(read_raw(spark, data_dir), DEFAULT_RULES.first_year)
    )


def route_last_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return route totals with prior-year values, using a 12-row lag."""
    return series.with_route_last_year(route_month_totals(spark, data_dir))


def route_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return route totals with year-over-year change."""
    return series.route_yoy(route_last_year(spark, data_dir))


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return route totals with their three-month rolling mean."""
    return series.rolling_mean(route_month_totals(spark, data_dir))


def rolling_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return route totals with their percent deviation from the three-month rolling mean."""
    return series.rolling_gap(rolling_mean(spark, data_dir))


def _build_route_comparisons(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.rolling_gap(series.rolling_mean(route_yoy(spark, data_dir)))


def alert_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return route comparisons with an alert level of ``watch`` or ``normal``."""
    return monitor.alert_level(_build_route_comparisons(spark, data_dir))


def alert_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return route comparisons with their alert reason."""
    return monitor.alert_reason(_build_route_comparisons(spark, data_dir))


def alerts_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``watch`` rows for all months, most severe first."""
    return monitor.sort_by_severity(
        queries.destination_monitor(spark, data_dir).filter(monitor.is_watched())
    )


def alert_annotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every monitor row with its direction and chart label."""
    return reports.annotate_alerts(queries.destination_monitor(spark, data_dir))


def canonical_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monitor sorted for export."""
    return exports.sort_for_export(
        queries.destination_monitor(spark, data_dir), exports.MONITOR
    )


def segment_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segments available in the dashboard filter."""
    return reports.segment_options(queries.monthly_indicators(spark, data_dir))


def segment_filter(
    spark: SparkSession, data_dir: str, segment: str | None = "International"
) -> DataFrame:
    """Return the monitor filtered by segment."""
    return reports.filter_by_segment(
        queries.destination_monitor(spark, data_dir), segment
    )


def align_to_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monitor filtered to the latest month in the monthly indicators."""
    monthly = queries.monthly_indicators(spark, data_dir)
    return series.align_to_latest(queries.destination_monitor(spark, data_dir), monthly)


def dashboard_kpis(
    spark: SparkSession, data_dir: str, segment: str | None = None
) -> DataFrame:
    """Return the dashboard KPIs for one segment selection."""
    route_monitor = checkpoint(queries.destination_monitor(spark, data_dir))
    monthly = segment_month_totals(spark, data_dir)
    return reports.dashboard_kpis(
        monthly, route_monitor, monitor.latest_alerts(route_monitor), segment
    )


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the static report's KPIs."""
    monthly = checkpoint(queries.monthly_indicators(spark, data_dir))
    summary = indicators.executive_summary(monthly, monthly)
    return reports.overview_kpis(
        monthly, folder_tables.alerts(spark, data_dir), summary
    )
