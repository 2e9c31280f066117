"""Tests for the physical plan properties that queries need to scale on a large cluster."""

import re

import pytest

from paxwatch.catalog import all_queries

ROUTE_QUERIES = [
    "route_series",
    "destination_monitor",
    "calendar_monitor",
    "series_gaps",
    "recurring_seasonal_alerts",
    "route_trough_recovery",
    "seasonal_profile",
    "route_running_totals",
    "flight_load_split",
]


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain(name, mode="simple"):
        all_queries()[name](spark, small_dir).explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", ROUTE_QUERIES)
def test_route_queries_scan_once_and_aggregate_before_both_shuffles(plan_of, name):
    plan = plan_of(name)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 2)
    assert "HashAggregate" in plan.rsplit("Exchange", 1)[1]


@pytest.mark.parametrize("name", ["destination_monitor", "calendar_monitor"])
def test_monitors_sort_once_push_down_filters_and_prune_columns(plan_of, name):
    plan = plan_of(name, "formatted")
    assert (
        len(re.findall(r"\) Sort\b", plan))
        == len(re.findall(r"\) Window\b", plan))
        == 1
    )
    assert "GreaterThanOrEqual(anmois,201901)" in plan
    assert not re.search("lsn_obs|lsn_frp|source_file", plan)


@pytest.mark.parametrize(
    "name",
    [
        *ROUTE_QUERIES,
        "traffic_master",
        "executive_summary",
        "run_report",
        "header_drift_report",
        "top_movers",
    ],
)
def test_core_queries_avoid_python_udfs_and_cross_joins(plan_of, name):
    assert not re.search("Python|InPandas|InArrow|Cartesian|NestedLoop", plan_of(name))


@pytest.mark.parametrize("name", ["top_movers", "top_destinations"])
def test_top_k_queries_apply_partial_limit_before_shuffle(plan_of, name):
    assert re.search("WindowGroupLimit.*Partial", plan_of(name))


def test_filters_do_not_duplicate_record_split(plan_of):
    assert plan_of("redelivery_diff").count("split(_record") == 1


@pytest.mark.parametrize(
    "name",
    ["traffic_subtotals", "monthly_indicators", "active_destinations", *ROUTE_QUERIES],
)
def test_labels_are_normalized_after_aggregation(plan_of, name):
    assert not re.search("initcap|Python", plan_of(name).rsplit("Exchange", 1)[1])
