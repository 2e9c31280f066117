"""Correction messages that upsert or delete a whole route month."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paxwatch.config import DEFAULT_RULES, AlertRules
from paxwatch.operators.cleaning import drop_reason, traffic_master
from paxwatch.operators.monitor import diff_alerts, calendar_monitor
from paxwatch.operators.ordering import with_row_number_and_lead
from paxwatch.operators.series import filter_recent_years
from paxwatch.schemas import MEASURES, ROUTE, ROUTE_MONTH, ROUTE_SORT_KEY
from paxwatch.storage.scratch import checkpoint

SET, DELETE = "SET", "DELETE"

_CORRECTION_COLUMNS = ("correction_id", "issued_at", "is_deleted", *MEASURES)


def _has_known_kind() -> Column:
    return F.coalesce(F.col("change_kind").isin(SET, DELETE), F.lit(False))


def clean_corrections(corrections: DataFrame, *extra_cols: str) -> DataFrame:
    """Clean valid corrections, retaining ``extra_cols``. Deletes have null measures, and duplicates are kept."""
    is_deleted = F.col("change_kind") == DELETE
    cleaned = traffic_master(corrections.filter(_has_known_kind()))
    change_cols = {"is_deleted": is_deleted} | {
        name: F.when(~is_deleted, F.col(name)) for name in MEASURES
    }
    return cleaned.withColumns(change_cols).select(
        *ROUTE_MONTH, *_CORRECTION_COLUMNS, *extra_cols
    )


def unusable_corrections(corrections: DataFrame) -> DataFrame:
    """Return the corrections that fail validation, unchanged except for an added ``reason`` column."""
    reason = F.when(_has_known_kind(), drop_reason()).otherwise("unknown_kind")
    return corrections.withColumn("reason", reason).dropna(subset="reason")


def get_latest_corrections(corrections: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return the most recently issued correction for each route month, plus any named ``extra_aggs``.

    This uses an aggregation rather than a window, so that hot keys are reduced map-side before the shuffle.
    """
    latest = F.max(
        F.struct("issued_at", "correction_id", "is_deleted", *MEASURES)
    ).alias("newest")
    grouped = corrections.groupBy(*ROUTE_MONTH).agg(
        latest, *(expr.alias(name) for name, expr in extra_aggs.items())
    )
    return grouped.select(
        *ROUTE_MONTH, *(f"newest.{name}" for name in _CORRECTION_COLUMNS), *extra_aggs
    )


def with_correction_schema(routes: DataFrame) -> DataFrame:
    """Project a route series to the corrected series schema, with a null ``correction_id``."""
    return routes.select(
        *ROUTE_MONTH, *MEASURES, F.lit(None).cast("bigint").alias("correction_id")
    )


def apply_corrections(routes: DataFrame, latest: DataFrame) -> DataFrame:
    """Upsert and delete route months using the output of :func:`get_latest_corrections`.

    The join key is the route, with its corrected months collected into an array, so a table partitioned by route
    is not shuffled again.
    """
    upserts = latest.filter(~F.col("is_deleted")).select(*routes.columns)
    corrected_months = latest.groupBy(
        *(F.col(name).alias(f"_{name}") for name in ROUTE)
    ).agg(F.collect_set("date").alias("_on"))
    join_condition = [
        *(F.col(name) == F.col(f"_{name}") for name in ROUTE),
        F.array_contains("_on", F.col("date")),
    ]
    return routes.join(corrected_months, join_condition, "left_anti").unionByName(
        upserts
    )


def correction_history(corrections: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with every corrected version of each route month and its validity interval."""
    deduplicated = clean_corrections(corrections).distinct()
    versions = with_row_number_and_lead(
        deduplicated,
        "version",
        ["issued_at", "correction_id"],
        (*ROUTE_SORT_KEY, "date"),
        {"valid_to": "issued_at"},
    )
    return versions.select(
        "correction_id",
        *ROUTE_MONTH,
        F.when(F.col("is_deleted"), DELETE).otherwise(SET).alias("change_kind"),
        "version",
        F.col("issued_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        "passengers",
        "direct_flights",
    )


def correction_alert_impact(
    routes: DataFrame, corrections: DataFrame, rules: AlertRules = DEFAULT_RULES
) -> DataFrame:
    """Return the calendar alerts that corrections raise, withdraw or reword, including in affected later months.

    The before and after monitors are computed only for corrected routes, since no other route can change.
    """
    latest = checkpoint(
        get_latest_corrections(
            filter_recent_years(clean_corrections(corrections), rules.first_year)
        )
    )
    before = checkpoint(
        with_correction_schema(routes).join(
            latest.select(*ROUTE).distinct(), list(ROUTE)
        )
    )
    return diff_alerts(
        calendar_monitor(before, rules),
        calendar_monitor(apply_corrections(before, latest), rules),
    )
