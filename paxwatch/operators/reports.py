"""Dashboard and static report tables for a single segment selection."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paxwatch.functions.formatting import signed_tenths, spaced_thousands
from paxwatch.functions.numbers import or_zero
from paxwatch.functions.periods import format_month
from paxwatch.operators.cleaning import route_label
from paxwatch.operators.combining import union_by_name
from paxwatch.operators.condensing import record_count
from paxwatch.operators.monitor import TIEBREAK_ORDER
from paxwatch.operators.series import align_to_latest, filter_latest_period

TOP_DESTINATIONS = 15
TOP_ALERTS = 10
CHARTED_SEGMENTS = ("International", "National")

# The columns of the dashboard's alert table, in display order.
ALERT_TABLE_COLUMNS = (
    "date",
    "origin_zone",
    "destination",
    "destination_continent",
    "segment_label",
    "passengers",
    "direct_flights",
    "passengers_yoy_pct",
    "rolling_gap_pct",
    "alert_reason",
)

_KPI_MEASURES = ("passengers", "direct_flights")
_KPI_COLUMNS = (
    "latest_month",
    *_KPI_MEASURES,
    "passengers_text",
    "direct_flights_text",
    "destinations",
    "watched_routes",
)


def destination_rank_order() -> list[Column | str]:
    """Return the sort order for ranking destinations."""
    return [F.desc("passengers"), *TIEBREAK_ORDER]


def alert_table_order() -> list[Column | str]:
    """Return the alert table's sort order: passengers, then year-over-year growth, both descending."""
    return [
        F.desc("passengers"),
        F.desc_nulls_last("passengers_yoy_pct"),
        *TIEBREAK_ORDER,
    ]


def filter_by_segment(df: DataFrame, segment: str | None = None) -> DataFrame:
    """Filter to one segment, or return all rows if ``segment`` is ``None``."""
    return df if segment is None else df.filter(F.col("segment_label") == segment)


def segment_options(monthly: DataFrame) -> DataFrame:
    """Return the distinct non-null segment labels, sorted."""
    return monthly.select("segment_label").dropna().distinct().orderBy("segment_label")


def format_counts(df: DataFrame, cols: Iterable[str] = _KPI_MEASURES) -> DataFrame:
    """Add a ``<name>_text`` column for each of ``cols``, formatted with spaces as thousands separators."""
    return df.withColumns(
        {f"{name}_text": spaced_thousands(F.col(name)) for name in cols}
    )


def _integer_totals() -> list[Column]:
    return [F.sum(name).cast("bigint").alias(name) for name in _KPI_MEASURES]


def _row_count(df: DataFrame) -> Column:
    return df.agg(F.count("*")).scalar()


def compute_kpis(
    monthly: DataFrame, monitor: DataFrame, alerts: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute totals and distinct destination and alert counts per key, from inputs prefiltered to the report month.

    The three tables are unioned and aggregated once to avoid a join.
    """
    unioned = union_by_name(
        [
            monthly.select(*keys, "date", *_KPI_MEASURES),
            monitor.select(*keys, "destination"),
            alerts.select(*keys, F.lit(True).alias("is_alert")),
        ]
    )
    kpis = unioned.groupBy(*keys).agg(
        format_month(F.max("date")).alias("latest_month"),
        *_integer_totals(),
        F.count_distinct("destination").alias("destinations"),
        F.count("is_alert").alias("watched_routes"),
    )
    return format_counts(kpis.dropna(subset="latest_month")).select(
        *keys, *_KPI_COLUMNS
    )


def dashboard_kpis(
    monthly: DataFrame,
    monitor: DataFrame,
    alerts: DataFrame,
    segment: str | None = None,
) -> DataFrame:
    """Return one row of KPIs for the latest month available in the selected segment.

    Alerts are filtered, not recomputed, so a segment whose data ends early shows older totals and no alerts.
    """
    segment_monthly = filter_by_segment(monthly, segment)
    latest_routes = align_to_latest(
        filter_by_segment(monitor, segment), segment_monthly
    )
    return compute_kpis(
        filter_latest_period(segment_monthly),
        latest_routes,
        filter_by_segment(alerts, segment),
    )


def overview_kpis(
    monthly: DataFrame, alerts: DataFrame, summary: DataFrame
) -> DataFrame:
    """Return the static report's KPI row. Unlike the dashboard, it counts a destination once per segment."""
    totals = summary.agg(
        F.max("latest_data_month").alias("latest_month"), *_integer_totals()
    )
    counts = {
        "destinations": filter_latest_period(monthly)
        .agg(F.sum("destinations"))
        .scalar(),
        "watched_routes": _row_count(alerts),
    }
    return (
        format_counts(totals.dropna(subset="latest_month"))
        .withColumns(counts)
        .select(*_KPI_COLUMNS)
    )


def run_report(master: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return a run's audit row: cleaned record count, year coverage and latest alert count."""
    return master.agg(
        or_zero(record_count(master)).alias("master_records"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    ).withColumn("latest_alerts", _row_count(alerts))


def top_destinations(
    monitor: DataFrame,
    monthly: DataFrame,
    segment: str | None = None,
    k: int = TOP_DESTINATIONS,
) -> DataFrame:
    """Return the top ``k`` monitor rows by passengers in the segment's latest month; destinations may repeat."""
    latest_routes = align_to_latest(
        filter_by_segment(monitor, segment), filter_by_segment(monthly, segment)
    )
    return latest_routes.orderBy(*destination_rank_order()).limit(k)


def trend_series(
    monthly: DataFrame, segments: Sequence[str] | None = None
) -> DataFrame:
    """Return monthly passengers for ``segments`` (default: all), sorted by date and numbered within each segment."""
    filtered = (
        monthly
        if segments is None
        else monthly.filter(F.col("segment_label").isin(*segments))
    )
    point_no = F.row_number().over(Window.partitionBy("segment_label").orderBy("date"))
    points = filtered.select(
        "segment_label", "date", "passengers", point_no.alias("point_no")
    )
    return points.orderBy("date", "segment_label")


def alert_table(alerts: DataFrame, segment: str | None = None) -> DataFrame:
    """Return the selected segment's alerts with the dashboard's columns and sort order."""
    return (
        filter_by_segment(alerts, segment)
        .select(*ALERT_TABLE_COLUMNS)
        .orderBy(*alert_table_order())
    )


def top_alerts(alerts: DataFrame, k: int = TOP_ALERTS) -> DataFrame:
    """Return the top ``k`` alerts by passengers, sorted ascending for a horizontal bar chart."""
    return (
        alerts.orderBy(*alert_table_order())
        .limit(k)
        .orderBy("passengers", *TIEBREAK_ORDER)
    )


def annotate_alerts(alerts: DataFrame) -> DataFrame:
    """Add each alert's ``direction`` and a ``label`` such as ``+31.4% | Hausse marquee vs N-1``."""
    yoy_pct = F.col("passengers_yoy_pct")
    return alerts.withColumns(
        {
            "direction": F.when(yoy_pct < 0, "down").otherwise("up"),
            "label": F.concat(signed_tenths(yoy_pct), F.lit("% | "), "alert_reason"),
        }
    )


def alert_chart(alerts: DataFrame, k: int = TOP_ALERTS) -> DataFrame:
    """Return one month's :func:`top_alerts` with bar numbers, route labels and annotations."""
    bar_no = F.row_number().over(
        Window.partitionBy("date").orderBy("passengers", *TIEBREAK_ORDER)
    )
    bars = route_label(
        annotate_alerts(top_alerts(alerts, k)), "origin_zone", "destination", "route"
    )
    return bars.select(
        bar_no.alias("bar_no"),
        "route",
        "segment_label",
        "destination_continent",
        "passengers",
        "passengers_yoy_pct",
        "direction",
        "label",
    )
