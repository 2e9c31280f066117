"""The route monitor: compare each route month with the prior year and its rolling mean, and assign alerts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paxwatch.config import DEFAULT_RULES, AlertRules
from paxwatch.functions.numbers import or_zero
from paxwatch.operators import series
from paxwatch.operators.indicators import route_month_totals
from paxwatch.operators.ordering import with_row_number
from paxwatch.operators.partitioning import repartition_by_keys
from paxwatch.schemas import ROUTE_MONTH, ROUTE_SORT_KEY

# Alert levels and reasons as they are published.
WATCH = "watch"
NORMAL = "normal"
YOY_DECREASE = "Baisse marquee vs N-1"
YOY_INCREASE = "Hausse marquee vs N-1"
BELOW_ROLLING_MEAN = "Sous le rythme recent"
ABOVE_ROLLING_MEAN = "Au-dessus du rythme recent"
NO_REASON = "RAS"

# Tiebreakers appended to every ranking of monitor rows, so that results do not depend on partitioning.
TIEBREAK_ORDER = (
    "destination",
    "segment_label",
    "origin_zone",
    "destination_continent",
)


def is_watched() -> Column:
    """Return whether a monitor row has the ``watch`` alert level."""
    return F.col("alert_level") == WATCH


def severity() -> Column:
    """Return the absolute year-over-year percentage change in passengers, or 0 if there is no baseline."""
    return F.abs(or_zero("passengers_yoy_pct"))


def breaches_thresholds(
    min_volume: float | None, yoy: float | None, gap: float | None
) -> Column:
    """Return whether a row meets the minimum volume and either change threshold. ``None`` disables a threshold."""
    has_deviation = F.lit(False)
    if yoy is not None:
        has_deviation |= severity() >= yoy
    if gap is not None:
        has_deviation |= F.abs(or_zero("rolling_gap_pct")) >= gap
    return (
        has_deviation
        if min_volume is None
        else (F.col("passengers") >= min_volume) & has_deviation
    )


def alert_level(
    df: DataFrame,
    min_volume: float = DEFAULT_RULES.min_volume,
    yoy: float = DEFAULT_RULES.yoy_limit,
    gap: float = DEFAULT_RULES.gap_limit,
) -> DataFrame:
    """Mark each row ``watch`` or ``normal``. All thresholds are inclusive."""
    return df.withColumn(
        "alert_level",
        F.when(breaches_thresholds(min_volume, yoy, gap), WATCH).otherwise(NORMAL),
    )


def _label_breach_direction(
    column: str, threshold: float, below_label: str, above_label: str
) -> Column:
    """Label the direction in which a percentage change breaches the threshold; null if there is no breach."""
    change = or_zero(column)
    return F.when(change <= -threshold, below_label).when(
        change >= threshold, above_label
    )


def alert_reason(
    df: DataFrame,
    yoy: float = DEFAULT_RULES.yoy_limit,
    gap: float = DEFAULT_RULES.gap_limit,
) -> DataFrame:
    """Add ``alert_reason``. A year-over-year breach takes precedence over a rolling mean breach.

    Volume is ignored, so a ``normal`` row can have a reason.
    """
    yoy_reason = _label_breach_direction(
        "passengers_yoy_pct", yoy, YOY_DECREASE, YOY_INCREASE
    )
    rolling_reason = _label_breach_direction(
        "rolling_gap_pct", gap, BELOW_ROLLING_MEAN, ABOVE_ROLLING_MEAN
    )
    return df.withColumn(
        "alert_reason", F.coalesce(yoy_reason, rolling_reason, F.lit(NO_REASON))
    )


def evaluate_alert_rules(
    totals: DataFrame,
    rules: AlertRules = DEFAULT_RULES,
    alignment: series.Alignment = "rows",
) -> DataFrame:
    """Add comparison metrics, alert level and reason to monthly route totals. All windows share one sort."""
    return (
        series.with_route_last_year(totals, rules.periods, alignment)
        .transform(series.rolling_mean, rules.rolling_size, alignment)
        .transform(series.route_yoy)
        .transform(series.rolling_gap)
        .select(
            *totals.columns,
            "passengers_last_year",
            "direct_flights_last_year",
            "passengers_yoy_pct",
            "direct_flights_yoy_pct",
            "rolling_3m_passengers",
            "rolling_gap_pct",
        )
        .transform(alert_level, rules.min_volume, rules.yoy_limit, rules.gap_limit)
        .transform(alert_reason, rules.yoy_limit, rules.gap_limit)
    )


def destination_monitor(
    master: DataFrame, rules: AlertRules = DEFAULT_RULES
) -> DataFrame:
    """Build the standard monitor, with one row per month, route and continent.

    The prior-year baseline is a twelve-row lag, so a missing month shifts it. Years before ``rules.first_year``
    are filtered out first and are never used as a baseline.
    """
    return evaluate_alert_rules(
        route_month_totals(series.filter_recent_years(master, rules.first_year)), rules
    )


def calendar_monitor(
    routes: DataFrame, rules: AlertRules = DEFAULT_RULES, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Build a calendar-aligned monitor from a route series, so that gaps and wrong continents cannot shift baselines.

    The columns in ``extra_cols`` pass through.
    """
    recent = series.filter_recent_years(routes, rules.first_year)
    totals = recent.select(*ROUTE_MONTH, "passengers", "direct_flights", *extra_cols)
    return evaluate_alert_rules(series.with_month_no(totals), rules, "calendar").drop(
        series.MONTH_NO
    )


def severity_order(alerts: DataFrame) -> list[Column | str]:
    """Return sort keys for either monitor: descending severity, descending passengers, then tiebreakers."""
    tiebreakers = [name for name in (*TIEBREAK_ORDER, "date") if name in alerts.columns]
    return [severity().desc(), F.desc("passengers"), *tiebreakers]


def sort_by_severity(alerts: DataFrame) -> DataFrame:
    """Sort alerts by descending severity."""
    return alerts.orderBy(*severity_order(alerts))


def with_severity_rank(alerts: DataFrame) -> DataFrame:
    """Rank alerts by descending severity, starting at 1."""
    return with_row_number(alerts, "severity_rank", severity_order(alerts))


def latest_alerts(monitor: DataFrame, reference: DataFrame | None = None) -> DataFrame:
    """Return the ``watch`` rows of the monitor's latest month, sorted by descending severity.

    The month is selected before filtering on alert level, so a month without alerts yields no rows, not older ones.
    ``reference`` may be a table with the same latest date that is cheaper to read than an unmaterialized monitor.
    """
    latest = series.align_to_latest(
        monitor, monitor if reference is None else reference
    )
    # A sort evaluates its input twice, first to sample it. Rebalancing the few alerts avoids recomputing the monitor.
    return sort_by_severity(latest.filter(is_watched()).hint("rebalance"))


def diff_alerts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the alerts that are ``raised``, ``withdrawn`` or ``reworded`` between two calendar monitors."""
    state = F.struct("passengers", "alert_reason", is_watched().alias("watched"))
    old = before.select(*ROUTE_MONTH, state.alias("old"))
    new = after.select(*ROUTE_MONTH, state.alias("new"))
    join_keys = [*ROUTE_SORT_KEY, "date"]
    joined = repartition_by_keys(old, *join_keys, like=new).join(
        repartition_by_keys(new, *join_keys), join_keys, "full"
    )
    old_watched = F.col("old.watched").eqNullSafe(True)
    new_watched = F.col("new.watched").eqNullSafe(True)
    impact = (
        F.when(new_watched & ~old_watched, "raised")
        .when(old_watched & ~new_watched, "withdrawn")
        .when(
            new_watched & (F.col("old.alert_reason") != F.col("new.alert_reason")),
            "reworded",
        )
    )
    return joined.select(
        *ROUTE_MONTH,
        impact.alias("impact"),
        F.col("old.passengers").alias("old_passengers"),
        F.col("new.passengers").alias("new_passengers"),
        F.col("old.alert_reason").alias("old_reason"),
        F.col("new.alert_reason").alias("new_reason"),
    ).dropna(subset="impact")
