"""The analyses run over a data folder."""

from pyspark.sql import DataFrame, SparkSession

from paxwatch.analytics import alerts, routes, rules, sketches, traffic, vintages
from paxwatch.analytics.verdicts import load_verdicts
from paxwatch.operators.condensing import master_by_segment
from paxwatch.operators.folder_tables import (
    load_destination_master,
    master,
    monitored_months,
    yearly_master,
)
from paxwatch.operators.indicators import year_coverage
from paxwatch.operators.monitor import latest_alerts
from paxwatch.operators.queries import (
    calendar_monitor,
    destination_monitor,
    route_series,
)
from paxwatch.sources.tables import CORRECTIONS, RULES, read_raw, read_table
from paxwatch.storage.scratch import checkpoint, new_scratch_path, write_table


def alert_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many alerts each candidate rule would have raised."""
    return rules.alert_rule_backtest(
        destination_monitor(spark, data_dir), read_table(spark, data_dir, RULES)
    )


def alert_rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each candidate rule against the analysts' verdicts."""
    candidates = read_table(spark, data_dir, RULES)
    return rules.alert_rule_accuracy(
        calendar_monitor(spark, data_dir), candidates, load_verdicts(spark, data_dir)
    )


def alert_budget_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each segment's limits for one alert in twenty busy route months."""
    return rules.alert_budget_thresholds(destination_monitor(spark, data_dir))


def alert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert load of each month and segment."""
    return alerts.alert_history(destination_monitor(spark, data_dir))


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each route's unbroken runs of months under watch."""
    return alerts.alert_episodes(
        calendar_monitor(spark, data_dir), monitored_months(spark, data_dir)
    )


def alert_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's new, continuing, cleared and unreported alerts."""
    return alerts.alert_transitions(
        calendar_monitor(spark, data_dir), monitored_months(spark, data_dir)
    )


def silent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busy routes that reported nothing in the latest month."""
    months = checkpoint(master_by_segment(read_raw(spark, data_dir)))
    # Nothing older than a year before the latest month can matter.
    since = (year_coverage(months).first().last_year or 1) - 1
    return alerts.silent_routes(route_series(spark, data_dir, since), anchor=months)


def recurring_seasonal_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pace alerts that come back every year."""
    return alerts.recurring_seasonal_alerts(calendar_monitor(spark, data_dir))


def market_adjusted_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes that move against their segment."""
    return alerts.market_adjusted_alerts(calendar_monitor(spark, data_dir))


def alert_carrier_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which carriers are behind each of the latest calendar alerts."""
    latest = latest_alerts(
        calendar_monitor(spark, data_dir), monitored_months(spark, data_dir)
    )
    return alerts.alert_carrier_breakdown(latest, master(spark, data_dir))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's ten greatest gains and losses by destination."""
    return traffic.top_movers(load_destination_master(spark, data_dir))


def growth_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each segment's yearly change by routes opened, closed, grown and shrunk."""
    return traffic.growth_bridge(route_series(spark, data_dir))


def traffic_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic by year, segment and continent with every subtotal."""
    return traffic.traffic_subtotals(yearly_master(spark, data_dir))


def annual_destination_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """All destinations ranked by yearly passengers."""
    return traffic.annual_destination_ranking(yearly_master(spark, data_dir))


def active_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Destinations active in each month, in the past twelve, and for the first time."""
    return traffic.active_destinations(load_destination_master(spark, data_dir))


def destination_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each origin depends on few destinations."""
    return traffic.destination_concentration(yearly_master(spark, data_dir))


def route_trough_recovery(
    spark: SparkSession, data_dir: str, base_year: int = 2019
) -> DataFrame:
    """Each route's deepest fall against the base year, and its recovery."""
    return routes.route_trough_recovery(
        route_series(spark, data_dir, base_year), base_year
    )


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each route's twelve seasonal indices."""
    return routes.seasonal_profile(route_series(spark, data_dir))


def route_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-to-date and trailing twelve-month passengers of every route month."""
    return routes.route_running_totals(route_series(spark, data_dir))


def flight_load_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether a route's change comes from more flights or fuller ones."""
    return routes.flight_load_split(calendar_monitor(spark, data_dir))


def revision_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each segment month's totals as they were known after every month of corrections."""
    return vintages.revision_vintages(
        route_series(spark, data_dir), read_table(spark, data_dir, CORRECTIONS)
    )


def approx_distinct_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly destination sketches, and estimate every quarter, year and all time from them."""
    stored = write_table(
        sketches.destination_sketches(master(spark, data_dir)),
        new_scratch_path(spark, "sketches"),
    )
    return sketches.distinct_destinations_by_period(stored)


def approx_monitor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's approximate spread of route volume, growth and pace."""
    return sketches.monitor_quantiles(destination_monitor(spark, data_dir))


def approx_heavy_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each year's dominant destinations, found in bounded memory."""
    return sketches.heavy_destinations(master(spark, data_dir))
