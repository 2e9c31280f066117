"""Per-route time series analyses. All windows and groupings include the route key, so they share one partitioning."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paxwatch.functions.numbers import percent_change
from paxwatch.functions.periods import month_diff
from paxwatch.operators.cleaning import date_parts
from paxwatch.operators.series import route_calendar_window, route_window, with_month_no
from paxwatch.schemas import ROUTE, ROUTE_MONTH


def route_trough_recovery(routes: DataFrame, base_year: int = 2019) -> DataFrame:
    """Find each route's trough relative to the same month of the base year, and when it recovered to baseline."""
    year = F.col("year")
    passengers = F.col("passengers")
    ratio = F.col("ratio")
    baseline = F.max(F.when((year == base_year) & (passengers > 0), passengers)).over(
        route_window("month")
    )
    ratios = (
        date_parts(routes)
        .filter(year >= base_year)
        .withColumn("ratio", passengers / baseline)
        .filter((year > base_year) & ratio.isNotNull())
    )
    ratio_window = route_window().orderBy("ratio", "date")
    trough_cols = {
        "trough_date": F.first("date").over(ratio_window),
        "trough_ratio": F.first(ratio).over(ratio_window),
    }
    is_recovered = (
        (F.col("trough_ratio") < 1)
        & (F.col("date") > F.col("trough_date"))
        & (ratio >= 1)
    )
    recovery_date = F.min(F.when(is_recovered, F.col("date")))
    return (
        ratios.withColumns(trough_cols)
        .groupBy(*ROUTE, *trough_cols)
        .agg(
            recovery_date.alias("recovery_date"),
            month_diff("trough_date", recovery_date).alias("months_to_recover"),
            F.max_by(ratio, "date").alias("last_ratio"),
        )
    )


def seasonal_profile(routes: DataFrame) -> DataFrame:
    """Compute twelve monthly seasonal indices, averaging 1, for each route that has a complete year with traffic."""
    year_window = route_window("year")
    is_full_year = (F.count("*").over(year_window) == 12) & (
        F.sum("passengers").over(year_window) > 0
    )
    monthly_totals = (
        date_parts(routes)
        .withColumn("is_full", is_full_year)
        .filter("is_full")
        .groupBy(*ROUTE, "month")
        .agg(
            F.count("*").cast("int").alias("full_years"),
            F.sum("passengers").alias("passengers"),
        )
    )
    seasonal_index = 12 * F.col("passengers") / F.sum("passengers").over(route_window())
    return monthly_totals.select(
        *ROUTE, "month", "full_years", seasonal_index.alias("seasonal_index")
    )


def route_running_totals(routes: DataFrame) -> DataFrame:
    """Compute year-to-date (YTD) and trailing twelve-month passengers, with YTD growth over the prior year."""
    year_to_date = F.sum("passengers").over(route_window("year").orderBy("date"))
    with_ytd = with_month_no(date_parts(routes)).withColumn(
        "ytd_passengers", year_to_date
    )

    # Prior-year YTD comes from the latest row at least twelve months back, provided that row is in the prior year.
    prior_window = route_calendar_window().rangeBetween(Window.unboundedPreceding, -12)
    prior_ytd = F.when(
        F.last("year").over(prior_window) == F.col("year") - 1,
        F.last("ytd_passengers").over(prior_window),
    )
    trailing_window = route_calendar_window().rangeBetween(-11, 0)
    return with_ytd.select(
        *ROUTE_MONTH,
        "passengers",
        "ytd_passengers",
        prior_ytd.alias("ytd_last_year"),
        F.when(prior_ytd > 0, percent_change(F.col("ytd_passengers"), prior_ytd)).alias(
            "ytd_growth_pct"
        ),
        F.sum("passengers").over(trailing_window).alias("trailing_passengers"),
        F.count("*").over(trailing_window).cast("int").alias("trailing_months"),
    )


def flight_load_split(monitor: DataFrame) -> DataFrame:
    """Decompose each route-month's YoY passenger change into flight-count and passengers-per-flight effects."""
    flights = F.col("direct_flights")
    prior_flights = F.col("direct_flights_last_year")
    load = F.col("passengers") / flights
    prior_load = F.col("passengers_last_year") / prior_flights
    return monitor.filter((flights > 0) & (prior_flights > 0)).select(
        *ROUTE_MONTH,
        "alert_level",
        load.alias("per_flight"),
        prior_load.alias("per_flight_last_year"),
        ((flights - prior_flights) * prior_load).alias("flights_effect"),
        ((load - prior_load) * flights).alias("load_effect"),
    )
