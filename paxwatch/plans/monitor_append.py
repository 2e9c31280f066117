"""Incrementally update a stored monitor, one month at a time.

The monitor is partitioned by month. A separate lookback table (``tail``) holds the latest month and, for each route,
the preceding rows within the lookback window. Appending a new month reads only the lookback table, so its cost does
not grow with the length of the history.
"""

import datetime as dt
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxwatch.config import DEFAULT_RULES, AlertRules
from paxwatch.errors import InputError
from paxwatch.operators.condensing import master_by_month
from paxwatch.operators.indicators import MONITOR_GRAIN, route_month_totals
from paxwatch.operators.monitor import (
    evaluate_alert_rules,
    destination_monitor,
    is_watched,
)
from paxwatch.operators.partitioning import repartition_by_keys
from paxwatch.operators.series import route_window
from paxwatch.schemas import MONITOR_COLUMNS, ROUTE
from paxwatch.session import run_concurrently
from paxwatch.storage.exports import ALERTS, MONITOR
from paxwatch.storage.scratch import checkpoint
from paxwatch.storage.table_set import TableSet

_LOOKBACK_TABLE = "tail"
_LOOKBACK_COLUMNS = (*MONITOR_GRAIN, "passengers", "direct_flights", "load_no")


def _get_lookback_rows(
    monitor: DataFrame, latest_month: dt.date | None, rules: AlertRules
) -> DataFrame:
    descending_window = route_window().orderBy(
        F.desc("date"), F.desc("destination_continent")
    )
    rows_back = F.count_if(F.col("date") < F.lit(latest_month)).over(descending_window)
    ranked = repartition_by_keys(monitor, *ROUTE).withColumn("rows_back", rows_back)
    return ranked.filter(F.col("rows_back") <= rules.lookback).select(
        *_LOOKBACK_COLUMNS
    )


def _write_monitor(
    tables: TableSet, monitor: DataFrame, rules: AlertRules, start_month: dt.date
) -> None:
    """Overwrite the partitions from ``start_month`` onward, and refresh the lookback table and the latest alerts."""
    monitor = checkpoint(monitor)
    latest_month = monitor.agg(F.max("date")).first()[0]
    stale_partitions = [
        month for month in tables.parts(MONITOR) if month >= start_month.isoformat()
    ]
    alerts = monitor.filter(
        (F.col("date") == F.lit(latest_month)) & is_watched()
    ).select(*MONITOR_COLUMNS)
    run_concurrently(
        monitor.sparkSession,
        lambda: tables.replace(
            MONITOR,
            monitor.filter(F.col("date") >= start_month.isoformat()),
            F.col("date"),
            stale_partitions,
        ),
        lambda: tables.replace(
            _LOOKBACK_TABLE, _get_lookback_rows(monitor, latest_month, rules)
        ),
        lambda: tables.replace(ALERTS, alerts),
    )


def init_monitor(
    raw: DataFrame, table_dir: str, rules: AlertRules = DEFAULT_RULES
) -> None:
    """Build the monitor from all given records and write it as load 0. The rules are saved for use in later months."""
    tables = TableSet(raw.sparkSession, table_dir)
    monitor = destination_monitor(master_by_month(raw, rules.first_year), rules)
    _write_monitor(tables, monitor.withColumn("load_no", F.lit(0)), rules, dt.date.min)
    tables.commit(rules=asdict(rules), loads=dict.fromkeys(tables.parts(MONITOR), 0))


def append_month(raw: DataFrame, table_dir: str, month: dt.date) -> None:
    """Append one month of records to the stored monitor, or overwrite that month if it already exists.

    Earlier months are never rewritten. Restating a month other than the latest reads the full history and
    recomputes the later months, whose comparisons depend on it.
    """
    month = month.replace(day=1)
    tables = TableSet(raw.sparkSession, table_dir)
    history = tables.read(_LOOKBACK_TABLE)
    rules = AlertRules(**tables.notes["rules"])
    loads = tables.notes["loads"]
    if month.year < rules.first_year:
        raise InputError(
            f"{month:%Y-%m} lies before {rules.first_year}, the first year of the stored monitor"
        )
    load_no = loads.setdefault(month.isoformat(), max(loads.values(), default=0) + 1)

    records = raw.filter(F.col("anmois") == f"{month.year:04d}{month.month:02d}")
    new_totals = checkpoint(
        route_month_totals(master_by_month(records, rules.first_year))
    )
    if (
        month.isoformat() < max(tables.parts(MONITOR), default="")
        or new_totals.isEmpty()
    ):
        history = tables.read(MONITOR).select(*_LOOKBACK_COLUMNS)
    totals = history.filter(F.col("date") != month).unionByName(
        new_totals.withColumn("load_no", F.lit(load_no))
    )
    _write_monitor(
        tables,
        evaluate_alert_rules(repartition_by_keys(totals, *ROUTE), rules).select(
            *MONITOR_COLUMNS, "load_no"
        ),
        rules,
        month,
    )
    tables.commit(loads=loads)


def read_monitor(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the last committed monitor, with the ``load_no`` that added each row."""
    return TableSet(spark, table_dir).read(MONITOR)


def read_latest_alerts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the watch-level rows for the stored monitor's latest month."""
    return TableSet(spark, table_dir).read(ALERTS)
