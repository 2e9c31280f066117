"""Tests for period-over-period comparisons, alert rules and the latest alerts."""

import math

from paxwatch import AlertRules
from paxwatch.operators import monitor
from paxwatch.operators.cleaning import traffic_master
from paxwatch.operators.indicators import monthly_indicators, route_series
from paxwatch.sources.tables import read_raw
from tests.builders import history, month, record, table
from tests.comparing import assert_same_rows, collect_rows


def build_monitor(spark, records, rules=AlertRules()):
    return monitor.destination_monitor(traffic_master(table(spark, records)), rules)


def values_by_date(df, col_name):
    return {row.date: row[col_name] for row in df.dropna(subset=col_name).collect()}


def test_latest_alerts_exactly_match_reference_values_and_order(spark):
    # Passengers (current month, a year earlier, prior two months combined), YoY change, rolling gap and reason.
    alerts = [
        (
            32313,
            18355,
            59561,
            76.04467447561973,
            5.5129851753488435,
            monitor.YOY_INCREASE,
        ),
        (
            23419,
            36161,
            29437,
            -35.23685738779348,
            32.92152262751627,
            monitor.YOY_DECREASE,
        ),
        (
            83791,
            67138,
            97322,
            24.804134767195926,
            38.7934604363022,
            monitor.ABOVE_ROLLING_MEAN,
        ),
        (
            33121,
            27851,
            91973,
            18.92212128828408,
            -20.569331862439448,
            monitor.BELOW_ROLLING_MEAN,
        ),
    ]
    records = [
        row
        for current, last_year, prior_two_months, *_ in alerts
        for row in history(
            [last_year, *[1] * 10, prior_two_months - 1, current],
            "202312",
            lsn_2=f"ROUTE {current}",
        )
    ]
    latest_df = monitor.latest_alerts(build_monitor(spark, records))
    assert collect_rows(
        latest_df.select("passengers_yoy_pct", "rolling_gap_pct", "alert_reason")
    ) == [a[3:] for a in alerts]


def test_alert_levels_and_reasons_at_threshold_boundaries(spark):
    cases = [
        (20000, 25, 0, "watch", monitor.YOY_INCREASE),
        (19999, 25, 0, "normal", monitor.YOY_INCREASE),
        (20000, -25, 50, "watch", monitor.YOY_DECREASE),
        (20000, 24.99, -20, "watch", monitor.BELOW_ROLLING_MEAN),
        (20000, None, 20, "watch", monitor.ABOVE_ROLLING_MEAN),
        (20000, math.inf, 0, "watch", monitor.YOY_INCREASE),
        (20000, 24.99, 19.99, "normal", monitor.NO_REASON),
        (20000, None, None, "normal", monitor.NO_REASON),
    ]
    input_df = table(
        spark,
        cases,
        "passengers double, passengers_yoy_pct double, rolling_gap_pct double",
    )
    assert collect_rows(monitor.alert_reason(monitor.alert_level(input_df))) == cases


def test_missing_month_shifts_row_based_but_not_calendar_based_windows(spark):
    master_df = traffic_master(
        table(spark, history([1, 2, 3, 4, 5, None, 7, 8, 9, 10, 11, 12, 13, 14]))
    )
    row_based_df = monitor.destination_monitor(master_df)
    calendar_df = monitor.calendar_monitor(route_series(master_df))
    assert values_by_date(row_based_df, "passengers_last_year") == {month(13): 1}
    assert values_by_date(calendar_df, "passengers_last_year") == {
        month(12): 1,
        month(13): 2,
    }
    assert month(7) in values_by_date(
        row_based_df, "rolling_3m_passengers"
    ).keys() - values_by_date(calendar_df, "rolling_3m_passengers")


def test_row_and_calendar_alignments_match_without_gaps(spark):
    master_df = traffic_master(
        table(spark, history([0, 30_000, 21_000, 0, 45_000] * 6))
    )
    calendar_df = monitor.calendar_monitor(route_series(master_df))
    assert_same_rows(
        monitor.destination_monitor(master_df).select(calendar_df.columns), calendar_df
    )
    assert_same_rows(
        monthly_indicators(master_df), monthly_indicators(master_df, "calendar")
    )


def test_year_filter_precedes_windowing_for_monitor_but_not_indicators(spark):
    master_df = traffic_master(table(spark, history(range(1, 30), "201801")))
    assert min(
        values_by_date(monthly_indicators(master_df), "passengers_yoy_pct")
    ) == month(0)
    assert min(
        values_by_date(monitor.destination_monitor(master_df), "passengers_yoy_pct")
    ) == month(12)
    assert min(
        values_by_date(monitor.destination_monitor(master_df), "rolling_3m_passengers")
    ) == month(2)


def test_month_with_two_continents_counts_as_two_rows_in_rolling_window(spark):
    records = [
        record("201901", 30, lsn_2_cont="Z"),
        record("201901", 0, lsn_2_cont="A"),
        *history([60, 90], "201902"),
    ]
    assert values_by_date(build_monitor(spark, records), "rolling_3m_passengers") == {
        month(1): 30,
        month(2): 60,
    }


def test_latest_alerts_are_empty_when_latest_month_is_normal(spark):
    monitor_df = build_monitor(spark, history([10_000, 10_000, 50_000, 10]))
    assert monitor_df.filter(monitor.is_watched()).count() == 1
    assert monitor.latest_alerts(monitor_df).isEmpty()


def test_all_alert_rules_are_configurable(spark):
    rules = AlertRules(
        min_volume=100,
        yoy_limit=10,
        gap_limit=99,
        first_year=2010,
        periods=1,
        rolling_size=2,
    )
    latest = (
        build_monitor(spark, history([100, 110], "201001"), rules)
        .orderBy("date")
        .collect()[-1]
    )
    assert (latest.alert_level, latest.alert_reason, latest.rolling_3m_passengers) == (
        "watch",
        monitor.YOY_INCREASE,
        105,
    )


def test_ranked_monitor_is_independent_of_row_order_and_partitioning(
    spark, awkward_dir, many_partitions
):
    def build_ranked_monitor(raw_df):
        return monitor.with_severity_rank(
            monitor.destination_monitor(traffic_master(raw_df))
        )

    raw_df = read_raw(spark, awkward_dir)
    assert_same_rows(
        build_ranked_monitor(raw_df.repartition(7, "lsn_pax")),
        build_ranked_monitor(raw_df),
    )
