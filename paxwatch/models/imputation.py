"""Imputation of missing or unparseable passenger counts from flight counts.

Each estimate is the record's flights times a *load*, in passengers per flight. The load is the route's rolling level
around that month, adjusted for seasonality and scaled by the carrier's relative load on that route.

A downturn lowers loads on all routes at once, faster than a single route's history can show. Loads are therefore
normalised by the market load, which is extrapolated from flight counts for months without observed loads.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from paxwatch.functions.numbers import LARGEST_VOLUME, or_zero, sums
from paxwatch.models.evaluation import report_evaluation
from paxwatch.operators.series import (
    MONTH_NO,
    route_calendar_window,
    route_window,
    with_medians,
    with_month_no,
)
from paxwatch.schemas import ROUTE_MONTH, ROUTE_SORT_KEY
from paxwatch.storage.scratch import broadcast_if_small, checkpoint

_ROUTE_MONTH_KEY = (*ROUTE_SORT_KEY, MONTH_NO)
_ROUTE_CARRIER_KEY = (*ROUTE_SORT_KEY, "carrier")

# The local window is short and noisy, so use it only when its log load differs from the yearly level by more than this.
_LOAD_SHIFT = 0.12

_MIN_MARKET_ROUTES = 20


def _get_records_with_flights(master: DataFrame) -> DataFrame:
    """Return records with flights, wrapping the carrier in a struct to make it a null-safe join key."""
    return with_month_no(master.filter(F.col("direct_flights") > 0)).withColumn(
        "carrier", F.struct("lsn_cie")
    )


def _passengers_per_flight(window: WindowSpec | None = None) -> Column:
    passengers = F.sum("carried")
    flights = F.sum("flown")
    return (
        passengers / flights
        if window is None
        else passengers.over(window) / flights.over(window)
    )


def _estimate_market_loads(route_months: DataFrame) -> DataFrame:
    """Estimate each month's market effect as the median deviation of route log loads from their seasonal medians.

    When too few loads are observed, extrapolate from the last observed value using the change in market flights and
    the historical slope of load changes against flight changes.
    """
    log_cols = {
        "load": F.log(F.col("carried") / F.col("flown")),
        "flights": F.log("flights"),
    }
    same_month_window = route_window(F.col(MONTH_NO) % 12)
    baselines = with_medians(
        route_months,
        same_month_window,
        usual_load=log_cols["load"],
        usual_flights=log_cols["flights"],
    )

    def median_deviation(name: str) -> Column:
        deviation = log_cols[name] - F.col(f"usual_{name}")
        return F.when(
            F.count(deviation) >= _MIN_MARKET_ROUTES,
            F.percentile_approx(deviation, 0.5),
        ).alias(name)

    # A single-partition window is safe here: the aggregated data has one row per month.
    global_window = Window.partitionBy(F.lit(0))
    preceding_window = global_window.orderBy(MONTH_NO).rowsBetween(
        Window.unboundedPreceding, -1
    )
    last_observed = F.last(
        F.when(F.col("load").isNotNull(), F.struct("load", "flights")), ignorenulls=True
    ).over(preceding_window)
    market = (
        baselines.groupBy(MONTH_NO)
        .agg(*map(median_deviation, log_cols))
        .withColumn("last", last_observed)
    )
    load_delta, flight_delta = (
        F.col(name) - F.col(f"last.{name}") for name in log_cols
    )
    # Weight changes by magnitude: small ones are mostly noise and would bias the slope towards zero.
    weighted_delta = flight_delta * F.abs(flight_delta)
    sum_of_squares = F.sum(
        F.when(load_delta.isNotNull(), weighted_delta * flight_delta)
    ).over(global_window)
    extrapolated_load = F.col("last.load") + or_zero(
        F.try_divide(
            F.sum(weighted_delta * load_delta).over(global_window), sum_of_squares
        )
        * flight_delta
    )
    return market.select(
        MONTH_NO, or_zero(F.coalesce("load", extrapolated_load)).alias("market")
    )


def _estimate_route_loads(route_months: DataFrame) -> DataFrame:
    """Estimate ``route_load`` for each route month with a record to impute."""
    relative_load = F.log(F.col("carried") / F.col("flown")) - F.col("market")
    season = or_zero("season")
    year_window = route_calendar_window().rangeBetween(-6, 6)
    local_window = route_calendar_window().rangeBetween(-3, 3)
    full_route_window = route_calendar_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    local_level = F.col("near_level")
    year_level = F.col("year_level")
    level = F.when(
        F.abs(local_level - year_level) > _LOAD_SHIFT, local_level
    ).otherwise(year_level)
    return (
        route_months.join(F.broadcast(_estimate_market_loads(route_months)), MONTH_NO)
        .withColumn(
            "above_year", relative_load - F.avg(relative_load).over(year_window)
        )
        .transform(
            with_medians, route_window(F.col(MONTH_NO) % 12), season=F.col("above_year")
        )
        .withColumn("adjusted", relative_load - season)
        .withColumns(
            {
                "year_level": F.avg("adjusted").over(year_window),
                "usual_load": _passengers_per_flight(full_route_window),
            }
        )
        .transform(with_medians, local_window, near_level=F.col("adjusted"))
        .filter(F.col("wanted") > 0)
        .select(
            *_ROUTE_MONTH_KEY,
            F.coalesce(F.exp(level + season + F.col("market")), "usual_load").alias(
                "route_load"
            ),
        )
    )


def _compute_carrier_factors(
    carrier_months: DataFrame, route_months: DataFrame
) -> DataFrame:
    """Compute each carrier's ratio of actual passengers to those expected at the route's load in the same months."""
    multi_carrier_loads = route_months.filter(F.col("carriers") > 1).select(
        *_ROUTE_MONTH_KEY, (F.col("carried") / F.col("flown")).alias("load")
    )
    factor = F.try_divide(F.sum("carried"), F.sum(F.col("flown") * F.col("load")))
    return (
        carrier_months.join(multi_carrier_loads, list(_ROUTE_MONTH_KEY))
        .groupBy(*_ROUTE_CARRIER_KEY)
        .agg(factor.alias("carrier_factor"))
    )


def estimate_missing_passengers(master: DataFrame, model_dir: str) -> DataFrame:
    """Impute passengers for records with flights but no passenger count, and for the latest month as a holdout set.

    Falls back to the route's overall load when nearby months have no data, and to the global load for unknown
    routes. Imputed and holdout records are excluded from the fit.
    """
    latest_month = master.agg(F.max(F.col("anmois").cast("int"))).first()[0]
    passengers = F.col("lsn_pax")
    flights = F.col("direct_flights")
    needs_estimate = (
        (F.col("anmois") == f"{latest_month or 0:06d}") & (passengers > 0)
    ) | passengers.isNull()
    is_training = (passengers > 0) & ~needs_estimate

    carrier_months = checkpoint(
        _get_records_with_flights(master)
        .groupBy(*_ROUTE_CARRIER_KEY, MONTH_NO)
        .agg(
            F.sum(F.when(is_training, passengers)).alias("carried"),
            F.sum(F.when(is_training, flights)).alias("flown"),
            F.sum(flights).alias("flights"),
            F.count_if(needs_estimate).alias("wanted"),
        )
    )
    carrier_count = F.count("flown").alias("carriers")
    route_months = checkpoint(
        carrier_months.groupBy(*_ROUTE_MONTH_KEY).agg(
            *sums("carried", "flown", "flights", "wanted"), carrier_count
        )
    )
    load = or_zero(
        F.coalesce("route_load", route_months.agg(_passengers_per_flight()).scalar())
    ) * F.coalesce("carrier_factor", F.lit(1))
    estimates = checkpoint(
        _get_records_with_flights(master.filter(needs_estimate))
        .join(
            broadcast_if_small(_estimate_route_loads(route_months)),
            list(_ROUTE_MONTH_KEY),
            "left",
        )
        .join(
            broadcast_if_small(_compute_carrier_factors(carrier_months, route_months)),
            list(_ROUTE_CARRIER_KEY),
            "left",
        )
        .select(
            *ROUTE_MONTH,
            "lsn_cie",
            flights,
            F.when(passengers.isNull(), "missing").otherwise("holdout").alias("kind"),
            passengers.alias("known_passengers"),
            F.least(flights * load, F.lit(LARGEST_VOLUME)).alias(
                "estimated_passengers"
            ),
        )
    )
    relative_error = F.abs(
        F.col("estimated_passengers") / F.col("known_passengers") - 1
    )
    metrics = [
        F.count(relative_error).alias("holdout_rows"),
        F.percentile_approx(relative_error, 0.5).alias("median_relative_error"),
    ]
    report_evaluation(estimates.agg(*metrics), model_dir)
    return estimates
