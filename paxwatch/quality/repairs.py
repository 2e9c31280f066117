"""Repair route totals by deduplicating records and normalizing spellings, and report the impact on alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxwatch.config import DEFAULT_RULES, AlertRules
from paxwatch.functions.numbers import sums
from paxwatch.operators.cleaning import clean_columns
from paxwatch.operators.condensing import master_by_month, master_by_year
from paxwatch.operators.indicators import route_series
from paxwatch.operators.monitor import diff_alerts, calendar_monitor, is_watched
from paxwatch.operators.partitioning import repartition_by_keys
from paxwatch.quality.labels import spelling_variants
from paxwatch.quality.records import deduplicate_records
from paxwatch.schemas import ROUTE, ROUTE_MONTH
from paxwatch.storage.scratch import broadcast_if_small


def _build_spelling_corrections(raw_df: DataFrame) -> DataFrame:
    variants_df = spelling_variants(master_by_year(raw_df)).filter(
        F.col("destination") != F.col("main_spelling")
    )
    return broadcast_if_small(variants_df.select("destination", "main_spelling"))


def _apply_spelling_corrections(df: DataFrame, spellings_df: DataFrame) -> DataFrame:
    joined_df = df.join(spellings_df, "destination", "left")
    return joined_df.withColumn(
        "destination", F.coalesce("main_spelling", "destination")
    )


def _build_repaired_route_series(
    raw_df: DataFrame, spellings_df: DataFrame
) -> DataFrame:
    return route_series(
        _apply_spelling_corrections(
            clean_columns(deduplicate_records(raw_df)), spellings_df
        )
    )


def repaired_route_series(raw_df: DataFrame) -> DataFrame:
    """Build the route series from deduplicated records, using the canonical spelling of each destination."""
    return _build_repaired_route_series(raw_df, _build_spelling_corrections(raw_df))


def repair_alert_impact(
    raw_df: DataFrame, rules: AlertRules = DEFAULT_RULES
) -> DataFrame:
    """Return the calendar alerts that repairs withdraw (false positives from bad data), raise or give a new reason.

    Both sides are compared on the canonical spelling, so a spelling correction alone is not a change. Before the
    repair, a route month is watched if any of its spelling variants is. It takes the alert reason of the watched
    variant with the most passengers, and sums passengers across all variants.
    """
    spellings_df = _build_spelling_corrections(raw_df)
    monitor_df = calendar_monitor(
        route_series(master_by_month(raw_df, rules.first_year)), rules
    )
    top_variant = F.max(
        F.struct(
            is_watched().alias("watched"), "passengers", "alert_level", "alert_reason"
        )
    )
    before_df = (
        repartition_by_keys(
            _apply_spelling_corrections(monitor_df, spellings_df), *ROUTE
        )
        .groupBy(*ROUTE_MONTH)
        .agg(
            *sums("passengers"),
            *(
                top_variant[name].alias(name)
                for name in ("alert_level", "alert_reason")
            ),
        )
    )
    repaired_df = _build_repaired_route_series(
        raw_df.filter(F.col("anmois") >= f"{rules.first_year:04d}01"), spellings_df
    )
    return diff_alerts(
        before_df, calendar_monitor(repartition_by_keys(repaired_df, *ROUTE), rules)
    )
