"""Jobs that build the dashboard and static report tables from the exports."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from paxwatch.config import DEFAULT_RULES, DEFAULT_SOURCE, AlertRules, SourceInfo
from paxwatch.operators import reports, selections
from paxwatch.plans.batch import Source, Tables, load_or_build
from paxwatch.session import run_concurrently
from paxwatch.storage import paths
from paxwatch.storage.exports import ALERTS, MONITOR, MONTHLY, SUMMARY, read_exported
from paxwatch.storage.scratch import checkpoint, write_table


def _publish_tables(
    spark: SparkSession, out_dir: str, builders: Mapping[str, Callable[[], DataFrame]]
) -> Tables:
    def publish(name: str) -> DataFrame:
        return write_table(builders[name](), paths.join(out_dir, name))

    return dict(
        zip(
            builders,
            run_concurrently(spark, *(partial(publish, name) for name in builders)),
        )
    )


def refresh_dashboard(
    spark: SparkSession,
    source: Source,
    export_dir: str,
    dashboard_dir: str,
    rules: AlertRules = DEFAULT_RULES,
    source_info: SourceInfo = DEFAULT_SOURCE,
) -> Tables:
    """Write the headline KPIs, trend, top destinations and alert table for every segment selection.

    The exports are built first if they are missing.
    """
    tables = load_or_build(spark, source, export_dir, rules, source_info).tables
    monthly, alerts = tables[MONTHLY], tables[ALERTS]
    members = selections.materialize_selection_members(monthly)
    filtered_monitor = checkpoint(
        tables[MONITOR].join(members, ["segment_label", "date"], "left_semi")
    )
    return _publish_tables(
        spark,
        dashboard_dir,
        {
            "headline": lambda: selections.selection_kpis(
                members, monthly, filtered_monitor, alerts
            ),
            "trend": lambda: selections.selection_trends(members, monthly),
            "top_destinations": lambda: selections.selection_top_destinations(
                members, filtered_monitor
            ),
            "alert_table": lambda: selections.selection_alerts(members, alerts),
        },
    )


def write_static_report(
    spark: SparkSession, export_dir: str, report_dir: str
) -> Tables:
    """Write the overview, segment trend and annotated top alerts. Fails on a missing export without rebuilding it."""
    monthly, alerts, summary = (
        read_exported(spark, export_dir, name) for name in (MONTHLY, ALERTS, SUMMARY)
    )
    return _publish_tables(
        spark,
        report_dir,
        {
            "overview": lambda: reports.overview_kpis(monthly, alerts, summary),
            "trend_series": lambda: reports.trend_series(
                monthly, reports.CHARTED_SEGMENTS
            ),
            "top_alerts": lambda: reports.alert_chart(alerts),
        },
    )
