"""Alert analytics: volume over time, lifecycle, noisy alerts and gaps in monitor coverage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxwatch.config import DEFAULT_RULES, AlertRules
from paxwatch.functions.numbers import or_zero, percent_change, sum_where
from paxwatch.functions.periods import month_number, month_diff
from paxwatch.operators.monitor import (
    ABOVE_ROLLING_MEAN,
    BELOW_ROLLING_MEAN,
    YOY_DECREASE,
    YOY_INCREASE,
    is_watched,
    severity,
)
from paxwatch.operators.series import latest_date, filter_recent_years, route_window
from paxwatch.schemas import ROUTE, ROUTE_MONTH
from paxwatch.storage.scratch import (
    broadcast_if_small,
    checkpoint,
    broadcast_with_metrics,
)

_REASON_BY_COUNT_COLUMN = {
    "yoy_falls": YOY_DECREASE,
    "yoy_rises": YOY_INCREASE,
    "below_pace": BELOW_ROLLING_MEAN,
    "above_pace": ABOVE_ROLLING_MEAN,
}


def alert_history(monitor: DataFrame) -> DataFrame:
    """Count alerts per month and segment, split by reason, with the share of passengers on flagged routes."""
    watched = is_watched()
    passengers = F.col("passengers")
    return monitor.groupBy("date", "segment_label").agg(
        F.count("*").alias("monitor_rows"),
        F.count_if(watched).alias("watch_rows"),
        *(
            F.count_if(watched & (F.col("alert_reason") == reason)).alias(name)
            for name, reason in _REASON_BY_COUNT_COLUMN.items()
        ),
        F.try_divide(sum_where(watched, passengers), F.sum(passengers)).alias(
            "watched_share"
        ),
    )


def alert_episodes(monitor: DataFrame, anchor: DataFrame | None = None) -> DataFrame:
    """Return one row per run of consecutive months in which the calendar monitor flags a route.

    ``anchor`` is an optional table with the same latest date that is cheaper to scan than an unmaterialized monitor.
    """
    # Gaps and islands: month number minus row number is constant within a run of consecutive months.
    episode_id = month_number("date") - F.row_number().over(
        route_window().orderBy("date")
    )
    episodes = (
        monitor.filter(is_watched())
        .withColumn("episode", episode_id)
        .groupBy(*ROUTE, "episode")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").cast("int").alias("months"),
            F.sum("passengers").alias("passengers"),
            F.min_by("alert_reason", "date").alias("first_reason"),
            F.min_by("date", F.struct(-severity(), "date")).alias("peak_date"),
        )
    )
    is_open = F.col("end_date") == latest_date(monitor if anchor is None else anchor)
    return episodes.drop("episode").withColumn("is_open", is_open)


def alert_transitions(monitor: DataFrame, anchor: DataFrame | None = None) -> DataFrame:
    """Classify each month's calendar monitor alerts as new, continuing, cleared or unreported.

    See :func:`alert_episodes` for ``anchor``.
    """
    date_window = route_window().orderBy("date")
    state = F.struct("passengers", "alert_reason", is_watched().alias("watched"))
    next_month = F.add_months("date", 1)
    route_states = monitor.select(
        *ROUTE_MONTH,
        state.alias("now"),
        F.when(
            F.lag("date").over(date_window) == F.add_months("date", -1),
            F.lag(state).over(date_window),
        ).alias("before"),
        F.lead("date").over(date_window).eqNullSafe(next_month).alias("continues"),
    )
    # Emit a placeholder row for the following month if the route has no row for it.
    is_next_month_missing = ~F.col("continues") & (
        F.col("date") < latest_date(monitor if anchor is None else anchor)
    )
    placeholder = F.struct(
        next_month.alias("date"), F.lit(None).alias("now"), F.col("now").alias("before")
    )
    filled_states = route_states.select(
        *ROUTE,
        F.inline(
            F.array(
                F.struct("date", "now", "before"),
                F.when(is_next_month_missing, placeholder),
            )
        ),
    )
    watched = F.col("now.watched")
    was_watched = F.col("before.watched")
    transition = (
        F.when(watched & was_watched, "continuing")
        .when(watched, "new")
        .when(F.col("now").isNull(), "unreported")
        .otherwise("cleared")
    )
    return filled_states.filter(watched | was_watched).select(
        *ROUTE_MONTH,
        transition.alias("transition"),
        "now.passengers",
        "now.alert_reason",
        F.col("before.passengers").alias("previous_passengers"),
        F.col("before.alert_reason").alias("previous_reason"),
    )


def silent_routes(
    routes: DataFrame,
    min_volume: float = DEFAULT_RULES.min_volume,
    anchor: DataFrame | None = None,
) -> DataFrame:
    """Find routes missing from the latest month that had at least ``min_volume`` passengers a year earlier.

    Monitors cannot flag these routes because there is no row to evaluate. See :func:`alert_episodes` for ``anchor``.
    """
    with_latest_date = routes.withColumn(
        "latest", latest_date(routes if anchor is None else anchor)
    )
    months_ago = month_diff("date", "latest")
    last_seen = with_latest_date.groupBy(*ROUTE).agg(
        F.max(F.when(months_ago == 12, F.col("passengers"))).alias(
            "passengers_last_year"
        ),
        F.max("date").alias("last_date"),
        F.max_by("passengers", "date").alias("last_passengers"),
        F.min(months_ago).alias("silent_months"),
    )
    return last_seen.filter(
        (F.col("silent_months") > 0) & (F.col("passengers_last_year") >= min_volume)
    )


def recurring_seasonal_alerts(monitor: DataFrame, min_years: int = 3) -> DataFrame:
    """Find the calendar monitor's rolling-mean alerts that occur in the same month in at least ``min_years`` years."""
    with_date_parts = monitor.withColumns(
        {"year": F.year("date"), "month": F.month("date")}
    )
    with_year_counts = with_date_parts.withColumn(
        "reported_years", F.count("*").over(route_window("month"))
    )
    rolling_mean_alerts = with_year_counts.filter(
        is_watched()
        & F.col("alert_reason").isin(BELOW_ROLLING_MEAN, ABOVE_ROLLING_MEAN)
    )
    recurrences = rolling_mean_alerts.groupBy(*ROUTE, "month", "alert_reason").agg(
        F.count("*").cast("int").alias("alert_years"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.max("reported_years").cast("int").alias("reported_years"),
    )
    return recurrences.filter(F.col("alert_years") >= min_years)


def market_adjusted_alerts(
    monitor: DataFrame, rules: AlertRules = DEFAULT_RULES
) -> DataFrame:
    """Find high-volume route-months whose YoY growth deviates sharply from comparable routes in their segment.

    Market growth is aggregated and joined back; a window would put a segment's whole month in a single task.
    """
    comparable = checkpoint(
        monitor.filter(F.col("passengers_last_year") > 0).select(
            *ROUTE_MONTH,
            "passengers",
            "passengers_last_year",
            "passengers_yoy_pct",
            "alert_level",
        )
    )
    market_growth = comparable.groupBy("date", "segment_label").agg(
        percent_change(F.sum("passengers"), F.sum("passengers_last_year")).alias(
            "market_yoy_pct"
        )
    )
    joined = comparable.join(
        broadcast_if_small(market_growth), ["date", "segment_label"]
    )
    excess = F.col("passengers_yoy_pct") - F.col("market_yoy_pct")
    return joined.filter(
        (F.col("passengers") >= rules.min_volume) & (F.abs(excess) >= rules.yoy_limit)
    ).select(
        *ROUTE_MONTH,
        "passengers",
        "passengers_yoy_pct",
        "market_yoy_pct",
        excess.alias("excess_points"),
        "alert_level",
    )


def alert_carrier_breakdown(
    alerts: DataFrame, master: DataFrame, rules: AlertRules = DEFAULT_RULES
) -> DataFrame:
    """Break down by carrier the passenger change behind each calendar alert in a single month.

    This distinguishes a market-wide change from one airline entering or leaving. ``base`` is the baseline for the
    alert reason: ``last_year``, or ``rolling_mean``, where a month without the carrier counts as 0.
    ``share_of_change`` sums to 1 per route. ``lsn_cie`` is null for records without a carrier.
    """
    uses_rolling_mean = F.col("alert_reason").isin(
        BELOW_ROLLING_MEAN, ABOVE_ROLLING_MEAN
    )
    flagged_routes, metrics = broadcast_with_metrics(
        alerts.select(*ROUTE_MONTH, "alert_reason"), month=F.max("date")
    )
    months_ago = month_diff("date", F.lit(metrics["month"]).cast("date"))
    passengers = F.col("passengers")
    is_recent = months_ago.between(0, rules.rolling_size - 1)
    is_last_year = months_ago == rules.periods
    carriers = (
        filter_recent_years(master, rules.first_year)
        .filter(is_recent | is_last_year)
        .groupBy(*ROUTE, "lsn_cie")
        .agg(
            F.sum(F.when(months_ago == 0, passengers)).alias("passengers"),
            F.sum(F.when(is_last_year, passengers)).alias("last_year"),
            (F.sum(F.when(is_recent, passengers)) / rules.rolling_size).alias(
                "rolling_mean"
            ),
            F.bool_or(is_recent & (months_ago > 0)).alias("flew_recently"),
        )
    )
    baseline = F.when(uses_rolling_mean, F.col("rolling_mean")).otherwise(
        F.col("last_year")
    )
    was_active = F.when(uses_rolling_mean, F.col("flew_recently")).otherwise(
        baseline.isNotNull()
    )
    change = or_zero(passengers) - or_zero(baseline)
    return (
        carriers.join(flagged_routes, list(ROUTE))
        .filter(passengers.isNotNull() | was_active)
        .select(
            *ROUTE_MONTH,
            "alert_reason",
            F.when(uses_rolling_mean, "rolling_mean")
            .otherwise("last_year")
            .alias("base"),
            "lsn_cie",
            F.when(~was_active, "entered")
            .when(passengers.isNull(), "left")
            .otherwise("stayed")
            .alias("presence"),
            passengers,
            baseline.alias("base_passengers"),
            change.alias("passenger_change"),
            F.try_divide(change, F.sum(change).over(route_window())).alias(
                "share_of_change"
            ),
        )
    )
