"""Totals by segment and by route, and the executive summary of the latest month."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from paxwatch.config import DEFAULT_SOURCE, SourceInfo
from paxwatch.functions.numbers import sums
from paxwatch.functions.periods import format_month
from paxwatch.operators.condensing import record_count
from paxwatch.operators.series import Alignment, align_to_latest, with_segment_yoy
from paxwatch.schemas import MEASURES, ROUTE, ROUTE_MONTH

SEGMENT_MONTH = ("date", "year", "month", "segment_label")
MONITOR_GRAIN = ("date", "year", "month", *ROUTE, "destination_continent")


def _group_by_segment_month(master: DataFrame) -> GroupedData:
    return master.groupBy(*SEGMENT_MONTH)


def segment_month_totals(master: DataFrame) -> DataFrame:
    """Sum passengers, commercial units and flights by month and segment."""
    return _group_by_segment_month(master).agg(*sums(*MEASURES))


def count_distinct_destinations(master: DataFrame) -> DataFrame:
    """Return the exact distinct count of reported destinations by month and segment, with or without traffic."""
    return _group_by_segment_month(master).agg(
        F.count_distinct("destination").alias("destinations")
    )


def monthly_indicators(
    master: DataFrame,
    alignment: Alignment = "rows",
    preaggregated: DataFrame | None = None,
) -> DataFrame:
    """Compute traffic, destination count and year-over-year growth by month and segment.

    Spark partially aggregates by destination within each task, so a dominant segment is not a hot key. Passing a
    smaller table with the same monthly sums as ``preaggregated`` keeps the measures out of the distinct-count shuffle.
    """
    if preaggregated is None:
        totals = _group_by_segment_month(master).agg(
            *sums(*MEASURES), F.count_distinct("destination").alias("destinations")
        )
    else:
        totals = segment_month_totals(preaggregated).join(
            count_distinct_destinations(master), list(SEGMENT_MONTH)
        )
    return with_segment_yoy(totals, alignment=alignment)


def route_month_totals(master: DataFrame) -> DataFrame:
    """Sum passengers and flights at the monitor's grain: month, route and continent."""
    return master.groupBy(*MONITOR_GRAIN).agg(*sums("passengers", "direct_flights"))


def route_series(master: DataFrame) -> DataFrame:
    """Aggregate record counts and traffic by route and month, across continents."""
    return master.groupBy(*ROUTE_MONTH).agg(
        record_count(master).alias("records"), *sums(*MEASURES)
    )


def year_coverage(master: DataFrame) -> DataFrame:
    """Return one row with the first and last year of a table."""
    return master.agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year")
    )


def covered_years() -> Column:
    """Return an aggregate for a table's year range, such as ``1990-2024``."""
    return F.concat_ws("-", F.min("year"), F.max("year"))


def attach_coverage(df: DataFrame, master: DataFrame) -> DataFrame:
    """Add the master table's year range to every row."""
    return df.withColumn("covered_years", master.agg(covered_years()).scalar())


def with_provenance(df: DataFrame, label: str, updated_at: str, url: str) -> DataFrame:
    """Add the source's name, update date and URL to every row."""
    return df.withColumns(
        {
            "source_label": F.lit(label),
            "source_updated_at": F.lit(updated_at),
            "source_url": F.lit(url),
        }
    )


def with_month_label(df: DataFrame) -> DataFrame:
    """Add the row's month as a ``YYYY-MM`` string."""
    return df.withColumn("latest_data_month", format_month("date"))


def with_summary_metadata(
    latest: DataFrame, year_range: Column, source: SourceInfo = DEFAULT_SOURCE
) -> DataFrame:
    """Add source metadata, the month label and the years covered to a month's indicators."""
    with_source = with_provenance(latest, source.label, source.updated_at, source.url)
    return with_month_label(with_source).withColumn("covered_years", year_range)


def executive_summary(
    master: DataFrame, monthly: DataFrame, source: SourceInfo = DEFAULT_SOURCE
) -> DataFrame:
    """Return the latest month's indicators with source metadata and the years covered.

    Only the dates of ``master`` are read. The monthly table has the same dates and can replace it once materialized.
    """
    return with_summary_metadata(
        align_to_latest(monthly, master), master.agg(covered_years()).scalar(), source
    )
