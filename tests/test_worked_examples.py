"""Test analytics and data quality queries on small inputs with hand-calculated expected results."""

import datetime as dt
import math

import pytest

from paxwatch.catalog import all_queries
from paxwatch.operators.monitor import (
    ABOVE_ROLLING_MEAN,
    BELOW_ROLLING_MEAN,
    NO_REASON,
    YOY_INCREASE,
)
from paxwatch.sources import tables
from tests.awkward_data import write_tables
from tests.builders import correction, history, month, record
from tests.comparing import assert_same_rows

RULES = [
    (1, "today", 20_000.0, 25.0, 20.0),
    (2, "no floor", None, 25.0, math.nan),
    (3, "no test", math.nan, None, math.nan),
    (4, "only from zero", 0.0, math.inf, None),
]


@pytest.fixture
def query(spark, tmp_path):
    """Return a function that runs a query on raw records and drops the label columns common to a test's routes."""

    def run_query(
        name, records, extra_tables=None, drop_cols=("segment_label", "origin_zone")
    ):
        return all_queries()[name](
            spark, write_tables(tmp_path, {tables.RAW: records, **(extra_tables or {})})
        ).drop(*drop_cols)

    return run_query


def january_records(**routes):
    """Build January records from each destination's passenger counts, one per year from 2019; ``None`` skips a year."""
    return [
        record(f"{year}01", passengers, lsn_2=destination)
        for destination, passenger_counts in routes.items()
        for year, passengers in enumerate(passenger_counts, 2019)
        if passengers is not None
    ]


def records_with_baseline_year(**routes):
    """Build monthly records per destination: the first passenger count repeats through 2019 and the rest follow it."""
    return [
        row
        for destination, (baseline, *later_counts) in routes.items()
        for row in history([baseline] * 12 + later_counts, lsn_2=destination)
    ]


RULE_RECORDS = records_with_baseline_year(
    A=[16_000, 20_000], B=[0, 10], C=[40_000, 49_999, 30_000]
)


def test_rule_backtest_with_inclusive_null_and_infinite_thresholds(query):
    expected = [
        (1, 2, 2, 1, 0, 0),
        (2, 3, 3, 1, 1, 0),
        (3, 0, 0, 0, 0, 2),
        (4, 1, 1, 0, 1, 2),
    ]
    assert_same_rows(
        query("alert_rule_backtest", RULE_RECORDS, {tables.RULES: RULES}), expected
    )


def test_rule_accuracy_uses_latest_non_null_verdict(query):
    def make_review(review_id, day, destination, incident):
        return record(
            "202001",
            lsn_2=destination,
            review_id=review_id,
            reviewed_at=dt.datetime(2025, 1, day),
            incident=incident,
        )

    reviews = [
        make_review(1, 1, "A", False),
        make_review(2, 1, "a", True),
        make_review(3, 9, "A", None),
        make_review(4, 1, "B", False),
    ]
    reviews += [
        make_review(6, 1, "C", False),
        make_review(5, 2, "C", True),
        make_review(7, 1, "UNKNOWN", True),
    ]
    accuracy_df = query(
        "alert_rule_accuracy",
        RULE_RECORDS,
        {tables.RULES: RULES, tables.REVIEWS: reviews},
    )
    expected = [(1, 1, 0, 1, 1, 1.0, 0.5), (2, 1, 1, 1, 0, 0.5, 0.5)]
    expected += [(3, 0, 0, 2, 1, None, 0.0), (4, 0, 1, 2, 0, 0.0, 0.0)]
    assert_same_rows(accuracy_df, expected)


def test_budget_threshold_is_95th_percentile_and_includes_ties(query):
    routes = {f"R{i}": [40_000, 40_000] for i in range(16)}
    routes |= {
        "A": [40_000, 50_000],
        "B": [40_000, 60_000],
        "C": [40_000, 20_000],
        "D": [40_000, 80_000],
    }
    records = records_with_baseline_year(**routes, Infinite=[0, 30_000], Quiet=[10, 90])
    assert_same_rows(
        query("alert_budget_thresholds", records),
        [("yoy", 20, 50.0, 4, 3), ("gap", 221, 0.0, 4, 221)],
    )


def test_alert_history_share_is_null_when_total_is_zero(query):
    records = records_with_baseline_year(A=[0, 30_000], B=[0, 10_000])
    expected = [
        *((month(n), 2, 0, 0, 0, 0, 0, None) for n in range(12)),
        (month(12), 2, 1, 0, 1, 0, 0, 0.75),
    ]
    assert_same_rows(query("alert_history", records), expected)


# Above the rolling mean in March 2019, below it in April, unreported in May, and above it again in August and October.
VOLATILE_RECORDS = history(
    [30_000, 30_000, 90_000, 30_000, None, 30_000, 30_000, 60_000, 45_000, 90_000],
    lsn_2="A",
)


def test_alert_episode_spans_reason_changes_but_ends_at_gap(query):
    expected = [
        ("A", month(2), month(3), 2, 120_000.0, ABOVE_ROLLING_MEAN, month(2), False),
        ("A", month(7), month(7), 1, 60_000.0, ABOVE_ROLLING_MEAN, month(7), False),
        ("A", month(9), month(9), 1, 90_000.0, ABOVE_ROLLING_MEAN, month(9), True),
    ]
    assert_same_rows(query("alert_episodes", VOLATILE_RECORDS), expected)


def test_alert_transitions_end_at_latest_month(query):
    expected = [
        (month(2), "A", "new", 90_000.0, ABOVE_ROLLING_MEAN, 30_000.0, NO_REASON),
        (
            month(3),
            "A",
            "continuing",
            30_000.0,
            BELOW_ROLLING_MEAN,
            90_000.0,
            ABOVE_ROLLING_MEAN,
        ),
        (month(4), "A", "unreported", None, None, 30_000.0, BELOW_ROLLING_MEAN),
        (month(7), "A", "new", 60_000.0, ABOVE_ROLLING_MEAN, 30_000.0, NO_REASON),
        (month(8), "A", "cleared", 45_000.0, NO_REASON, 60_000.0, ABOVE_ROLLING_MEAN),
        (month(9), "A", "new", 90_000.0, ABOVE_ROLLING_MEAN, 45_000.0, NO_REASON),
    ]
    assert_same_rows(query("alert_transitions", VOLATILE_RECORDS), expected)


def test_silent_routes_exclude_routes_reporting_zero(query):
    records = [
        *january_records(A=[20_000], B=[19_999], C=[50_000, 0]),
        record("201910", 7, lsn_2="A"),
    ]
    assert_same_rows(
        query("silent_routes", records), [("A", 20_000.0, month(9), 7.0, 3)]
    )


def test_recurring_rolling_mean_alert_requires_three_years_and_allows_gaps(query):
    spike = [20_000, 20_000, 50_000]
    flat = [50_000] * 3
    missing_months = [None] * 9
    records = history(
        spike + missing_months + flat + missing_months + (spike + missing_months) * 2,
        lsn_2="A",
    )
    records += history((spike + missing_months) * 2, lsn_2="B")
    assert_same_rows(
        query("recurring_seasonal_alerts", records),
        [("A", 3, ABOVE_ROLLING_MEAN, 3, 2019, 2022, 4)],
    )


def test_market_adjusted_alerts_flag_stable_route_in_declining_market(query):
    records = january_records(A=[20_000, 20_000], B=[180_000, 80_000], C=[0, 90_000])
    expected = [(month(12), "A", 20_000.0, 0.0, -50.0, 50.0, "normal")]
    assert_same_rows(query("market_adjusted_alerts", records), expected)


def test_carrier_breakdown_attributes_yoy_change(query):
    passengers_by_carrier = {
        "QA": [10_000, 15_000],
        "QB": [10_000, None],
        None: [None, 25_000],
    }
    records = [
        row | {"lsn_cie": carrier}
        for carrier, counts in passengers_by_carrier.items()
        for row in january_records(A=counts)
    ]
    expected = [
        (YOY_INCREASE, "last_year", "QA", "stayed", 15_000.0, 10_000.0, 5000.0, 0.25),
        (YOY_INCREASE, "last_year", "QB", "left", None, 10_000.0, -10_000.0, -0.5),
        (YOY_INCREASE, "last_year", None, "entered", 25_000.0, None, 25_000.0, 1.25),
    ]
    assert_same_rows(
        query("alert_carrier_breakdown", records).drop("date", "destination"), expected
    )


def test_carrier_breakdown_uses_rolling_mean_baseline_and_ignores_2018(query):
    records = history([9000, 9000, 12_000], lsn_cie="QA") + history(
        [None, None, 15_000], lsn_cie="QB"
    )
    records += [
        record("201901", 6000, lsn_cie="QC"),
        record("201803", 90_000, lsn_cie="QD"),
    ]
    expected = [
        (
            ABOVE_ROLLING_MEAN,
            "rolling_mean",
            "QA",
            "stayed",
            12_000.0,
            10_000.0,
            2000.0,
            0.2,
        ),
        (
            ABOVE_ROLLING_MEAN,
            "rolling_mean",
            "QB",
            "entered",
            15_000.0,
            5000.0,
            10_000.0,
            1.0,
        ),
        (ABOVE_ROLLING_MEAN, "rolling_mean", "QC", "left", None, 2000.0, -2000.0, -0.2),
    ]
    assert_same_rows(
        query("alert_carrier_breakdown", records).drop("date", "destination"), expected
    )


YOY_CHANGE_RECORDS = january_records(
    A=[10, 30], B=[None, 20], C=[5, None], D=[7, 7], E=[9, 0]
)


def test_top_movers_break_ties_by_name_and_treat_missing_as_zero(query):
    expected = [("up", 1, "A", 30, 10, 20), ("up", 2, "B", 20, 0, 20)]
    expected += [("down", 1, "E", 0, 9, -9), ("down", 2, "C", 0, 5, -5)]
    assert_same_rows(
        query("top_movers", YOY_CHANGE_RECORDS),
        [(month(12), *row[:3], *map(float, row[3:])) for row in expected],
    )


def test_growth_bridge_treats_drop_to_zero_as_decline_not_closure(query):
    assert_same_rows(
        query("growth_bridge", YOY_CHANGE_RECORDS),
        [(month(12), 57.0, 31.0, 20.0, -5.0, 20.0, -9.0)],
    )


def test_subtotals_count_distinct_destinations_at_every_level(query):
    totals_by_year = {
        2019: (2, 3.0, 2.0, 20.0, 1.0, 2),
        2020: (1, 4.0, 1.0, 10.0, 0.5, 1),
        None: (3, 7.0, 3.0, 30.0, 1.5, 2),
    }
    expected = [
        (year, segment, continent, *totals)
        for year, totals in totals_by_year.items()
        for segment in ("International", None)
        for continent in ("Borée", None)
    ]
    assert_same_rows(
        query("traffic_subtotals", january_records(A=[1, 4], B=[2]), drop_cols=()),
        expected,
    )


def test_tied_destinations_share_rank_and_previous_rank_is_null_after_missing_year(
    query,
):
    expected = [
        (2019, "A", 4.0, 1, 0.4, None),
        (2019, "B", 4.0, 1, 0.4, None),
        (2019, "C", 2.0, 3, 0.2, None),
    ]
    expected += [(2020, "C", 0.0, 1, None, 3), (2021, "A", 5.0, 1, 1.0, None)]
    assert_same_rows(
        query(
            "annual_destination_ranking",
            january_records(A=[4, None, 5], B=[4], C=[2, 0]),
        ),
        expected,
    )


def test_destination_stays_active_for_twelve_months(query):
    records = [
        *january_records(A=[5, 0], B=[5, 5], C=[0, 5]),
        record("201912", 0, lsn_2="A"),
    ]
    expected = [(month(0), 2, 2, 2), (month(11), 0, 2, 0), (month(12), 2, 2, 1)]
    assert_same_rows(query("active_destinations", records), expected)


def test_concentration_80_percent_threshold_is_inclusive(query):
    records = january_records(A=[40], B=[40], C=[20], D=[0], E=[-5])
    assert_same_rows(
        query("destination_concentration", records), [(2019, 3, 100.0, 0.4, 0.36, 2)]
    )


def test_recovery_is_measured_from_earliest_trough(query):
    records = january_records(A=[10, 5, 5, 10, 8], B=[10, 10, 20], C=[10, 0], D=[0, 9])
    expected = [
        ("A", month(12), 0.5, month(36), 24, 0.8),
        ("B", month(12), 1.0, None, None, 2.0),
    ]
    assert_same_rows(
        query("route_trough_recovery", records),
        [*expected, ("C", month(12), 0.0, None, None, 0.0)],
    )


def test_seasonal_profile_uses_only_complete_years_with_traffic(query):
    records = history([130] + [10] * 11 + [0] * 12 + [999] * 11, lsn_2="A") + history(
        [5] * 11, lsn_2="B"
    )
    expected = [
        ("A", month_number, 1, 6.5 if month_number == 1 else 0.5)
        for month_number in range(1, 13)
    ]
    assert_same_rows(query("seasonal_profile", records), expected)


def test_running_totals_use_calendar_windows_across_gaps(query):
    records = history([None, 10, None, 30, *[None] * 8, 4, None, 11])
    expected = [
        (month(1), 10.0, 10.0, None, None, 10.0, 1),
        (month(3), 30.0, 40.0, None, None, 40.0, 2),
        (month(12), 4.0, 4.0, None, None, 44.0, 3),
        (month(14), 11.0, 15.0, 10.0, 50.0, 45.0, 3),
    ]
    assert_same_rows(
        query("route_running_totals", records).drop("destination"), expected
    )


def test_passenger_change_decomposes_into_flight_and_load_effects(query):
    records = [
        record("201901", 1000),
        record("202001", 1800, lsn_drt="15"),
        record("202101", 5, lsn_drt="0"),
    ]
    expected = [(month(12), "Orvane", "normal", 120.0, 100.0, 500.0, 300.0)]
    assert_same_rows(query("flight_load_split", records), expected)


def test_dropped_records_report_first_matching_reason(query):
    rollup_labels = {"lsn_1": "_ALL", "lsn_2": "_ALL"}
    records = [
        record("202413", lsn_seg=None),
        record(None),
        record(lsn_seg="NON_RENSEIGNE", **rollup_labels),
    ]
    records += [
        record(**rollup_labels),
        record(lsn_2="_REST"),
        record(lsn_2="_REST"),
        record(lsn_2=" _KEPT"),
    ]
    expected = (
        ["bad_period"] * 2 + ["no_segment", "origin_total"] + ["destination_total"] * 2
    )
    assert_same_rows(query("dropped_records", records).select("reason"), zip(expected))


def test_measure_quality_distinguishes_missing_from_unparseable(query):
    records = [
        record(None, value, lsn_frp=None)
        for value in ("1 234,5", "-3", None, "n.d.", "1d")
    ]
    expected = [
        ("lsn_pax", 5, 1, 2, 1, -3.0, 1234.5, "1d"),
        ("lsn_peq", 5, 0, 0, 0, 1.0, 1.0, None),
        ("lsn_drt", 5, 0, 0, 0, 10.0, 10.0, None),
        ("lsn_frp", 5, 5, 0, 0, None, None, None),
    ]
    assert_same_rows(query("measure_quality", records).drop("source_file"), expected)


def test_duplicate_detection_ignores_source_file_and_is_case_sensitive(query):
    records = [
        record(),
        record(source_file="south/b.csv"),
        record(lsn_2="Orvane"),
        record("202402"),
    ]
    assert_same_rows(
        query("duplicate_records", records), [(month(60), "Orvane", 3, 300.0, 2, 200.0)]
    )


def test_rollup_reconciliation_allows_5_percent_tolerance(query):
    rollup_records = history(
        [100, 100, 100, "n.d."], lsn_seg=None, lsn_1="_ALL", lsn_2="_ALL"
    )
    expected = [
        ("north", month(0), 100.0, 95.0, 5.0, "ok"),
        ("north", month(1), 100.0, 106.0, -6.0, "mismatch"),
        ("north", month(2), 100.0, None, None, "no_detail"),
        ("north", month(3), None, 8.0, None, "no_total"),
    ]
    assert_same_rows(
        query("rollup_reconciliation", rollup_records + history([95, 106, None, 8])),
        expected,
    )


def test_continent_conflicts_break_ties_by_name_and_ignore_nulls(query):
    records = (
        history([1, 2])
        + history([None, 3, 4], lsn_2_cont="AUSTRE")
        + history([9] * 3, lsn_2_cont=None)
    )
    records += [record(lsn_2="B"), record(lsn_2="B", lsn_2_cont=None)]
    expected = [("Orvane", "Austre", 2, 7.0, month(1), month(2), True)]
    expected += [("Orvane", "Borée", 2, 3.0, month(0), month(1), False)]
    assert_same_rows(query("continent_conflicts", records), expected)


def test_spelling_variants_match_ignoring_accents_and_punctuation(query):
    records = [
        record(lsn_2=name)
        for name in ("ÎLE D'OR", "île d'or", "ILE-DOR", "ŒIL", "OEIL", "-", "--")
    ]
    expected = [
        ("Île D'Or", "iledor", 2, 200.0, "Île D'Or"),
        ("Ile-Dor", "iledor", 1, 100.0, "Île D'Or"),
    ]
    assert_same_rows(query("spelling_variants", records), expected)


def test_series_gaps_exclude_zero_passenger_months(query):
    records = history([None, 5, 0, None, None, 7, None])
    assert_same_rows(
        query("series_gaps", records), [("Orvane", month(3), month(4), 2, 0.0, 7.0)]
    )


def test_missing_month_misaligns_lag_within_twelve_row_window(query):
    records = history([10_000, None, *[30_000] * 13])
    assert_same_rows(
        query("lag_alignment_audit", records),
        [(2019, 11, 0, 0, 1, 0), (2020, 3, 2, 1, 1, 1)],
    )


def test_repairs_deduplicate_records_and_merge_spelling_variants(query):
    records = [record(lsn_2="ÎLE"), record(lsn_2="ÎLE"), record(pax=5, lsn_2="ILE")]
    assert_same_rows(
        query("repaired_route_series", records),
        [(month(60), "Île", 2, 105.0, 2.0, 20.0)],
    )


def test_repair_impact_reports_withdrawn_and_raised_alerts_but_ignores_renames(query):
    duplicate_records = history([20_000] * 3, lsn_2="A") + [
        record("201903", 20_000, lsn_2="A")
    ]
    variant_records = history([20_000, 20_000], lsn_2="ÎLE") + [
        record("201903", 50_000, lsn_2="ILE")
    ]
    renamed_records = history(
        [20_000, 20_000, 50_000], lsn_1="OUTRE-MER", lsn_2="COTE"
    ) + history([1] * 4, lsn_2="CÔTE")
    expected = [
        (month(2), "A", "withdrawn", 40_000.0, 20_000.0, ABOVE_ROLLING_MEAN, NO_REASON),
        (month(2), "Île", "raised", 50_000.0, 50_000.0, NO_REASON, ABOVE_ROLLING_MEAN),
    ]
    assert_same_rows(
        query(
            "repair_alert_impact", duplicate_records + variant_records + renamed_records
        ),
        expected,
    )


def test_correction_history_breaks_timestamp_ties_by_id(query):
    messages = [
        correction(2, 1, "SET", "201901", 20),
        correction(1, 1, "SET", "201901", "n.d."),
    ] * 2
    messages += [
        correction(0, 5, "DELETE", "201901"),
        correction(9, 9, "set", "201901"),
    ]
    jan_1 = dt.datetime(2025, 1, 1)
    jan_5 = dt.datetime(2025, 1, 5)
    expected = [
        (1, "SET", 1, jan_1, jan_1, False, 0.0, 10.0),
        (2, "SET", 2, jan_1, jan_5, False, 20.0, 10.0),
        (0, "DELETE", 3, jan_5, None, True, None, None),
    ]
    history_df = query("correction_history", [], {tables.CORRECTIONS: messages})
    assert_same_rows(history_df.drop("date", "destination"), expected)


def test_late_arriving_stale_correction_does_not_change_vintage_totals(query):
    def make_message(
        correction_id, day, operation, destination, passengers, received_month
    ):
        message = correction(
            correction_id, day, operation, "201901", passengers, lsn_2=destination
        )
        return message | {"received_at": dt.datetime(2025, received_month, 9)}

    messages = [
        make_message(1, 5, "SET", "A", 11, 1),
        make_message(1, 5, "SET", "A", 11, 1),
        make_message(2, 1, "SET", "C", 3, 1),
    ]
    messages += [
        make_message(3, 2, "DELETE", "A", None, 3),
        make_message(4, 1, "DELETE", "B", None, 4),
    ]
    expected = [
        (month(0), month(72), 2, 3, 34.0, 30.0, 30.0, 30.0),
        (month(0), month(74), 1, 3, 34.0, 30.0, 30.0, 34.0),
        (month(0), month(75), 1, 2, 14.0, 20.0, 30.0, 34.0),
    ]
    assert_same_rows(
        query(
            "revision_vintages",
            january_records(A=[10], B=[20]),
            {tables.CORRECTIONS: messages},
        ),
        expected,
    )
