"""Intermediate tables built from a data directory and shared by several queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxwatch.config import DEFAULT_RULES
from paxwatch.functions.periods import format_period
from paxwatch.operators import cleaning, condensing, indicators, monitor, series
from paxwatch.sources.tables import read_raw


def master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the master table of cleaned records."""
    return cleaning.traffic_master(read_raw(spark, data_dir))


def yearly_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned records, aggregated by year."""
    return condensing.master_by_year(read_raw(spark, data_dir))


def load_destination_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned records, aggregated by month, segment and destination."""
    return condensing.master_by_destination(read_raw(spark, data_dir))


def monitored_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the months and segments that the monitor covers, without computing the monitor."""
    return series.filter_recent_years(
        condensing.master_by_segment(read_raw(spark, data_dir))
    )


def build_monitor_for_destinations(
    raw: DataFrame, destinations: DataFrame
) -> DataFrame:
    """Build the monitor for the given destinations, ignoring case. Other records are dropped right after the scan."""
    records = condensing.filter_by_destinations(raw, destinations)
    return monitor.destination_monitor(
        condensing.master_by_month(records, DEFAULT_RULES.first_year)
    )


def alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest month's alerts, unsorted.

    History is processed only for destinations with a route that meets the volume threshold in that month.
    """
    raw = read_raw(spark, data_dir)
    latest = [
        row.anmois
        for row in cleaning.filter_valid_records(raw)
        .select("anmois")
        .orderBy(F.desc("anmois"))
        .take(1)
    ]
    totals = indicators.route_month_totals(
        cleaning.traffic_master(raw.filter(F.col("anmois").isin(latest)))
    )
    # The margin of 1 allows for floating-point differences when the monitor sums in a different order.
    candidates = build_monitor_for_destinations(
        raw, totals.filter(F.col("passengers") >= DEFAULT_RULES.min_volume - 1)
    )
    return candidates.filter(monitor.is_watched() & format_period("date").isin(latest))
