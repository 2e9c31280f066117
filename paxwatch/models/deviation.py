"""Deviation of each route month from expected traffic, adjusted for market, seasonality and route level.

All components are on the log scale, where they are additive. Months without traffic are scored like any other
but are excluded from the traffic baseline.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paxwatch.functions.numbers import log_volume, or_zero
from paxwatch.operators.series import (
    MONTH_NO,
    route_calendar_window,
    route_window,
    with_medians,
    with_month_no,
)
from paxwatch.storage.scratch import broadcast_if_small

_MIN_MONTHS_FOR_A_YEARLY_MEAN = 8


def _market_levels(volumes: DataFrame) -> DataFrame:
    """Compute each segment's level as the cumulative mean month-on-month change of routes active in both months."""
    change = F.col("flown") - F.max("flown").over(
        route_calendar_window().rangeBetween(-1, -1)
    )
    # Divide by count + 1 so that the market level does not fully absorb the changes of a segment's only route.
    monthly_changes = (
        volumes.withColumn("step", change)
        .groupBy("segment_label", MONTH_NO)
        .agg((or_zero(F.sum("step")) / (F.count("step") + 1)).alias("step"))
    )
    level = F.sum("step").over(Window.partitionBy("segment_label").orderBy(MONTH_NO))
    return monthly_changes.select("segment_label", MONTH_NO, level.alias("market"))


def with_deviation(routes: DataFrame, past_only: bool) -> DataFrame:
    """Add deviation columns to a route series. The input is read twice, so it should be stored or checkpointed.

    * ``deviation``: the absolute log residual from expected traffic, never negative or null;
    * ``record_shift``: the log ratio of the month's record count to the rolling median count;
    * ``neighbours``: the number of months with traffic in the comparison window.

    Residuals explained by duplicate or missing records are data quality issues and are excluded from the deviation.
    With ``past_only``, no value depends on a later month.
    """
    same_month_window = route_window(F.month("date"))
    if past_only:
        year_window = route_calendar_window().rangeBetween(-11, 0)
        local_window = route_calendar_window().rangeBetween(-8, -1)
        same_month_window = same_month_window.orderBy(MONTH_NO).rowsBetween(
            Window.unboundedPreceding, -1
        )
    else:
        year_window = local_window = route_calendar_window().rangeBetween(-6, 6)

    log_pax = log_volume(F.col("passengers"))
    active_log_pax = F.col("flown")
    volumes = with_month_no(routes).withColumn(
        "flown", F.when(F.col("passengers") > 0, log_pax)
    )
    detrended = F.when(
        F.count(active_log_pax).over(year_window) >= _MIN_MONTHS_FOR_A_YEARLY_MEAN,
        active_log_pax - F.avg(active_log_pax).over(year_window),
    )
    residual = log_pax - F.col("market") - F.col("season") - F.col("level")
    decomposed = (
        volumes.join(
            broadcast_if_small(_market_levels(volumes)), ["segment_label", MONTH_NO]
        )
        .withColumn("flown", active_log_pax - F.col("market"))
        .withColumn("above_year", detrended)
        .transform(with_medians, same_month_window, season=F.col("above_year"))
        .withColumns(
            {
                "season": or_zero("season"),
                "neighbours": F.count(active_log_pax).over(local_window),
            }
        )
        .transform(
            with_medians,
            local_window,
            level=active_log_pax - F.col("season"),
            usual_records=F.col("records"),
        )
        .withColumn("distance", or_zero(residual))
        .withColumn(
            "record_shift", or_zero(F.log(F.col("records") / F.col("usual_records")))
        )
    )
    deviation = F.least(
        F.abs("distance"), F.abs(F.col("distance") - F.col("record_shift"))
    )
    return decomposed.select(
        *routes.columns, deviation.alias("deviation"), "record_shift", "neighbours"
    )
