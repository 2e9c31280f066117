"""Detect gaps in route time series and measure the resulting misalignment in the monitor's comparisons."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxwatch.config import DEFAULT_RULES
from paxwatch.functions.periods import month_diff
from paxwatch.operators.monitor import is_watched
from paxwatch.operators.series import route_row_order, route_window
from paxwatch.schemas import ROUTE


def series_gaps(routes: DataFrame) -> DataFrame:
    """Return one row for each run of missing months between two reported months of a route."""
    window = route_window().orderBy("date")
    previous_date = F.lag("date").over(window)
    return routes.select(
        *ROUTE,
        F.add_months(previous_date, 1).alias("gap_start"),
        F.add_months("date", -1).alias("gap_end"),
        (month_diff(previous_date, "date") - 1).alias("missing_months"),
        F.lag("passengers").over(window).alias("passengers_before"),
        F.col("passengers").alias("passengers_after"),
    ).filter(F.col("missing_months") > 0)


def lag_alignment_audit(
    monitor: DataFrame, periods: int = DEFAULT_RULES.periods
) -> DataFrame:
    """Count the rows and alerts whose year-over-year baseline falls in the wrong month, by year and segment."""
    base_date = F.lag("date", periods).over(
        route_window().orderBy(*route_row_order(monitor))
    )
    is_misaligned = month_diff("base_date", "date") != periods
    return (
        monitor.withColumn("base_date", base_date)
        .groupBy("year", "segment_label")
        .agg(
            F.count("*").alias("monitor_rows"),
            F.count("base_date").alias("compared_rows"),
            F.count_if(is_misaligned).alias("shifted_rows"),
            F.count_if(is_watched()).alias("watch_rows"),
            F.count_if(is_misaligned & is_watched()).alias("shifted_watch_rows"),
        )
    )
