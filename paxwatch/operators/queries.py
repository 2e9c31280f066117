"""Queries that build each monitoring table from the raw records in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxwatch.config import DEFAULT_RULES
from paxwatch.functions.periods import format_period
from paxwatch.operators import (
    cleaning,
    indicators,
    monitor,
    reports,
    selections,
    series,
)
from paxwatch.operators.condensing import master_by_month, master_by_segment
from paxwatch.operators.folder_tables import (
    alerts,
    load_destination_master,
    build_monitor_for_destinations,
)
from paxwatch.schemas import MONTHLY_COLUMNS
from paxwatch.sources.tables import read_raw
from paxwatch.storage.scratch import checkpoint, broadcast_with_metrics


def monthly_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic totals, destination count and year-over-year growth per month and segment."""
    return indicators.monthly_indicators(load_destination_master(spark, data_dir))


def calendar_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly indicators with year-over-year growth aligned by calendar month, even across gaps."""
    return indicators.monthly_indicators(
        load_destination_master(spark, data_dir), alignment="calendar"
    )


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest month's indicators with source metadata and year coverage."""
    raw = read_raw(spark, data_dir)
    with_growth = series.with_segment_yoy(
        indicators.segment_month_totals(
            master_by_segment(raw).repartition("segment_label")
        )
    )
    totals, metrics = broadcast_with_metrics(
        with_growth,
        period=format_period(F.max("date")),
        years=indicators.covered_years(),
    )
    # Only the latest month is reported, so filter to it before labelling and counting destinations.
    latest_records = cleaning.traffic_master(
        raw.filter(F.col("anmois") == F.lit(metrics["period"]))
    )
    latest_indicators = indicators.count_distinct_destinations(latest_records).join(
        totals, list(indicators.SEGMENT_MONTH)
    )
    return indicators.with_summary_metadata(
        latest_indicators.select(*MONTHLY_COLUMNS), F.lit(metrics["years"])
    )


def route_series(
    spark: SparkSession, data_dir: str, min_year: int | None = None
) -> DataFrame:
    """Return monthly totals per route."""
    return indicators.route_series(master_by_month(read_raw(spark, data_dir), min_year))


def destination_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly route totals with the prior year and the rolling mean, adding an alert level and reason."""
    return monitor.destination_monitor(
        master_by_month(read_raw(spark, data_dir), DEFAULT_RULES.first_year)
    )


def calendar_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the route monitor with comparisons aligned by calendar month."""
    return monitor.calendar_monitor(
        route_series(spark, data_dir, DEFAULT_RULES.first_year)
    )


def latest_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest month's alerts, ranked by severity."""
    # A global sort evaluates its input twice, first for sampling. Shuffling the few alerts avoids recomputing the monitor.
    return monitor.with_severity_rank(alerts(spark, data_dir).hint("rebalance"))


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the cleaned record count, year coverage and latest alert count."""
    segment_master = checkpoint(master_by_segment(read_raw(spark, data_dir)))
    return reports.run_report(
        segment_master,
        monitor.latest_alerts(destination_monitor(spark, data_dir), segment_master),
    )


def top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top routes by passengers in the latest month of each dashboard selection.

    Routes are ranked using only those months' records, and year-over-year change is computed only for the top routes.
    """
    raw = read_raw(spark, data_dir)
    selection_members = selections.build_selection_members(master_by_segment(raw))
    members, metrics = broadcast_with_metrics(
        selection_members, periods=F.collect_set(format_period("date"))
    )
    latest_totals = indicators.route_month_totals(
        cleaning.traffic_master(raw.filter(F.col("anmois").isin(metrics["periods"])))
    )
    top_routes = selections.top_routes_per_selection(members, latest_totals)
    return selections.selection_top_destinations(
        members, build_monitor_for_destinations(raw, top_routes)
    )


def alert_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest alerts for each dashboard selection, ranked by passengers descending."""
    members = selections.materialize_selection_members(
        master_by_segment(read_raw(spark, data_dir))
    )
    return selections.selection_alerts(members, alerts(spark, data_dir))


def trend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly passenger totals for the international and national segments."""
    segment_master = master_by_segment(read_raw(spark, data_dir)).repartition(
        "segment_label"
    )
    return reports.trend_series(
        indicators.segment_month_totals(segment_master), reports.CHARTED_SEGMENTS
    )


def top_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annotated bar chart data for the top ten alerts by passengers."""
    return reports.alert_chart(alerts(spark, data_dir))
