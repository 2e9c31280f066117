"""Check that route query parallelism scales with input size. All records are synthetic."""

import math
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from paxwatch.catalog import all_queries
from paxwatch.operators import partitioning
from paxwatch.operators.cleaning import traffic_master
from paxwatch.operators.condensing import master_by_month
from paxwatch.operators.indicators import route_series
from paxwatch.schemas import RAW_SCHEMA
from paxwatch.sources.tables import read_raw
from paxwatch.storage.scratch import checkpoint
from tests.builders import arrow_table, history, record, table
from tests.comparing import assert_same_rows

TASKS = 13

SIZED_QUERIES = [
    "growth_bridge",
    "alert_transitions",
    "route_running_totals",
    "repair_alert_impact",
    "recurring_seasonal_alerts",
    "top_movers",
    "alert_budget_thresholds",
    "passenger_forecast",
    "alert_rule_backtest",
    "approx_monitor_quantiles",
    "calendar_monitor",
    "clipped_change_bands",
    "flight_load_split",
    "monitor_month_append",
]


@pytest.fixture
def large_dir(tmp_path, monkeypatch):
    """Create a data directory and lower the bytes-per-task target so its raw table needs ``TASKS`` tasks."""
    raw_path = tmp_path / "traffic_raw.parquet"
    pq.write_table(arrow_table(history(range(30_000, 30_040)), RAW_SCHEMA), raw_path)
    rules = arrow_table(
        [(1, 1.0, 1.0, 1.0)],
        "rule_id bigint, min_volume double, yoy_limit double, gap_limit double",
    )
    pq.write_table(rules, tmp_path / "alert_rules.parquet")
    monkeypatch.setattr(
        partitioning,
        "STORED_BYTES_PER_TASK",
        math.ceil(raw_path.stat().st_size / TASKS),
    )
    return str(tmp_path)


@pytest.mark.parametrize("name", SIZED_QUERIES)
def test_route_shuffle_partitions_scale_with_input_size(spark, large_dir, plans, name):
    all_queries()[name](spark, large_dir).explain()
    route_pattern = r"Exchange hashpartitioning\((?:(?:segment_label|origin_zone)#\d+, )*destination#\d+, "
    shuffles = re.findall(
        route_pattern + r"(?:(?:segment_label|origin_zone)#\d+, )*(\d+)\), (\w+)",
        plans(),
    )
    assert (str(TASKS), "REPARTITION_BY_NUM") in shuffles
    assert "REPARTITION_BY_COL" not in {
        shuffle_origin for _, shuffle_origin in shuffles
    }


def test_doubling_input_doubles_partition_count(spark, large_dir):
    raw_df = read_raw(spark, large_dir)
    assert [
        master_by_month(df).rdd.getNumPartitions()
        for df in (raw_df, raw_df.union(raw_df))
    ] == [TASKS, 2 * TASKS]


def test_task_count_ignores_inflated_join_size_estimate(spark):
    ids_df = spark.range(100_000)
    assert (
        partitioning.estimate_task_count(
            checkpoint(ids_df.join(ids_df, "id").coalesce(1))
        )
        == 0
    )


def test_monthly_aggregation_keeps_null_measure_months_and_omits_missing_months(spark):
    raw_df = table(
        spark,
        [
            record("201912", None),
            record("202001", 5),
            record("202001", 7),
            record("000103", 1),
        ],
    )
    totals_df = route_series(master_by_month(raw_df))
    assert_same_rows(totals_df, route_series(traffic_master(raw_df)))
    assert_same_rows(
        totals_df.select(F.month("date"), "records", "passengers"),
        [(12, 1, 0.0), (1, 2, 12.0), (3, 1, 1.0)],
    )
