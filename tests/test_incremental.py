"""Tests for incremental loads: batch order, replays and interruptions must not change the result."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from paxwatch.errors import InputError
from paxwatch.operators.cleaning import traffic_master
from paxwatch.operators.indicators import route_series
from paxwatch.operators.monitor import destination_monitor, latest_alerts
from paxwatch.plans import (
    backfill,
    corrections,
    monitor_append,
    redeliveries,
    star_schema,
)
from paxwatch.plans.quarantine import BAD_PERIODS_TABLE, quarantine_path
from paxwatch.schemas import CORRECTION_SCHEMA, DELIVERY_SCHEMA, MASTER_COLUMNS
from paxwatch.sources.tables import read_raw
from paxwatch.storage.exports import MASTER
from paxwatch.storage.table_set import TableSet
from tests.builders import (
    HEADER,
    column,
    correction,
    csv_text,
    delivery,
    history,
    month,
    table,
)
from tests.comparing import assert_same_rows
from tests.costs import touching_at_most
from tests.stops import stopped_at_commit


def series(spark, records):
    return route_series(traffic_master(table(spark, records)))


def test_backfill_resumes_without_rewriting_completed_years(
    spark, awkward_dir, tmp_path
):
    raw_df = read_raw(spark, awkward_dir)
    # Let the run registration and the first step commit, then interrupt the second step at its commit.
    with stopped_at_commit(spared=2):
        backfill.backfill_master(raw_df, tmp_path, years_per_step=3)
    committed_files = set(Path(backfill.master_path(tmp_path)).glob("year=2018/*"))
    assert backfill.read_master(spark, tmp_path).agg(F.max("year")).first()[0] == 2018

    assert backfill.backfill_master(raw_df, tmp_path) == list(range(2019, 2026))
    assert backfill.backfill_master(raw_df, tmp_path) == []
    assert committed_files and all(file.exists() for file in committed_files)
    assert_same_rows(
        backfill.read_master(spark, tmp_path).select(*MASTER_COLUMNS),
        traffic_master(raw_df),
    )
    assert (
        column(
            backfill.backfill_status(spark, tmp_path).orderBy("year"), "written_by_run"
        )
        == [1] * 3 + [2] * 7
    )
    assert (
        spark.read.parquet(quarantine_path(tmp_path, BAD_PERIODS_TABLE)).count() == 175
    )


def test_empty_backfill_run_increments_run_number(spark, tmp_path):
    raw_df = table(spark, history([1]))
    assert backfill.backfill_master(raw_df, tmp_path, before=2019) == []
    backfill.backfill_master(raw_df, tmp_path)
    assert backfill.read_finished_years(spark, tmp_path) == {2019: 2}


def assert_stored_monitor_matches(spark, table_dir, raw_df):
    expected_df = destination_monitor(traffic_master(raw_df))
    assert_same_rows(
        monitor_append.read_monitor(spark, table_dir).drop("load_no"), expected_df
    )
    assert_same_rows(
        monitor_append.read_latest_alerts(spark, table_dir), latest_alerts(expected_df)
    )


def test_append_month_looks_back_across_multi_year_gap_without_rewriting_other_months(
    spark, tmp_path
):
    sparse_records = history(
        [*range(20_000, 20_015), *[None] * 40, 90_000], lsn_2="SLEEPER"
    )
    raw_df = table(spark, sparse_records + history(range(56)))
    monitor_append.init_monitor(raw_df.filter("anmois < '202307'"), tmp_path)
    initial_files = set(monitor_append.read_monitor(spark, tmp_path).inputFiles())
    monitor_append.append_month(raw_df, tmp_path, dt.date(2023, 7, 1))
    with stopped_at_commit():
        monitor_append.append_month(raw_df, tmp_path, dt.date(2023, 8, 1))
    monitor_append.append_month(raw_df, tmp_path, dt.date(2023, 8, 1))
    assert_stored_monitor_matches(spark, tmp_path, raw_df)
    assert initial_files < set(
        monitor_append.read_monitor(spark, tmp_path).inputFiles()
    )


@pytest.mark.parametrize(
    ("offset", "value"), [(14, 70_000), (14, None), (2, 5), (2, None)]
)
def test_restating_or_deleting_month_recomputes_dependent_rows(
    spark, tmp_path, offset, value
):
    values = list(range(30_000, 30_015))
    monitor_append.init_monitor(table(spark, history(values)), tmp_path)
    values[offset] = value
    restated_df = table(spark, history(values))
    monitor_append.append_month(restated_df, tmp_path, month(offset))
    assert_stored_monitor_matches(spark, tmp_path, restated_df)
    assert set(column(monitor_append.read_monitor(spark, tmp_path), "load_no")) == {0}


def test_single_redelivery_has_bounded_io_and_compaction_preserves_result(
    spark, tmp_path
):
    deliveries = [
        delivery(file_id, f"office {file_id}", 1, csv_text(history(range(10))))
        for file_id in range(500)
    ]
    redeliveries.merge_deliveries(table(spark, deliveries, DELIVERY_SCHEMA), tmp_path)
    redelivery_df = table(
        spark, [delivery(900, "office 7", 2, csv_text(history([5])))], DELIVERY_SCHEMA
    )
    with touching_at_most(tmp_path, read=20, written=20):
        redeliveries.merge_deliveries(redelivery_df, tmp_path)
    pre_compaction_df = redeliveries.read_current_master(spark, tmp_path)
    redeliveries.compact_master(spark, tmp_path)
    assert TableSet(spark, tmp_path).read(MASTER).count() == 4991
    assert_same_rows(
        redeliveries.read_current_master(spark, tmp_path), pre_compaction_df
    )


def test_strict_merge_rejects_unclosed_quote(spark, tmp_path):
    malformed_df = table(
        spark, [delivery(7, "a.csv", 1, f'{HEADER}\n"2019')], DELIVERY_SCHEMA
    )
    with pytest.raises(InputError, match="a.csv: unclosed_quote"):
        redeliveries.merge_deliveries(malformed_df, tmp_path, strict=True)


def test_merge_rejects_batch_with_duplicate_delivery(spark, tmp_path):
    with pytest.raises(InputError, match="delivery 7 more than once"):
        redeliveries.merge_deliveries(
            table(spark, [delivery(7, "a", 1, HEADER)] * 2, DELIVERY_SCHEMA), tmp_path
        )


@pytest.mark.parametrize("order", [(0, 1, 0), (1, 0)])
def test_older_correction_never_overwrites_newer_correction(spark, tmp_path, order):
    older = [
        (9, 1, "SET", "201901", 11),
        (1, 1, "DELETE", "201902"),
        (5, 1, "set", "201903"),
    ]
    newer = [
        (2, 2, "DELETE", "201901"),
        (3, 1, "SET", "201902", 22),
        (4, 1, "SET", "201904"),
    ]
    batch_dfs = [
        table(spark, [correction(*message) for message in batch] * 2, CORRECTION_SCHEMA)
        for batch in (older, newer)
    ]
    corrections.init_route_table(series(spark, history([1, 2, 3])), tmp_path)
    for index in order:
        corrections.merge_corrections(batch_dfs[index], tmp_path)
    corrected_df = corrections.read_corrected_routes(spark, tmp_path).select(
        "date", "passengers", "correction_id"
    )
    assert_same_rows(
        corrected_df, [(month(1), 22.0, 3), (month(2), 3.0, None), (month(3), 0.0, 4)]
    )
    assert column(
        corrections.read_quarantined_corrections(spark, tmp_path), "reason"
    ) == ["unknown_kind"]

    corrections.compact_corrections(spark, tmp_path)
    assert TableSet(spark, tmp_path).read(corrections.CORRECTIONS_TABLE).count() == 3
    corrections.merge_corrections(batch_dfs[0], tmp_path)
    assert_same_rows(
        corrections.read_corrected_routes(spark, tmp_path).select(corrected_df.columns),
        corrected_df,
    )


def test_single_correction_does_not_read_or_rewrite_existing_rows(spark, tmp_path):
    records = [
        row
        for route_no in range(200)
        for row in history(range(12), lsn_2=str(route_no))
    ]
    corrections.init_route_table(series(spark, records), tmp_path)
    batch_df = table(
        spark, [correction(1, 1, "DELETE", "201901", lsn_2="7")], CORRECTION_SCHEMA
    )
    with touching_at_most(tmp_path, read=0, written=1):
        corrections.merge_corrections(batch_df, tmp_path)
    assert corrections.read_corrected_routes(spark, tmp_path).count() == 2399


def test_interrupted_merge_leaves_table_unchanged_and_rebuild_preserves_corrections(
    spark, tmp_path
):
    batch_df = table(spark, [correction(1, 1, "DELETE", "201901")], CORRECTION_SCHEMA)
    corrections.init_route_table(series(spark, history([1])), tmp_path)
    with stopped_at_commit():
        corrections.merge_corrections(batch_df, tmp_path)
    assert column(corrections.read_corrected_routes(spark, tmp_path), "passengers") == [
        1
    ]
    corrections.merge_corrections(batch_df, tmp_path)
    corrections.init_route_table(series(spark, history([1, 2])), tmp_path)
    assert column(corrections.read_corrected_routes(spark, tmp_path), "passengers") == [
        2
    ]


def test_route_ids_are_stable_and_facts_are_upserted(spark, tmp_path):
    star_schema.publish_star_schema(series(spark, history([1, 2], lsn_2="M")), tmp_path)
    star_schema.publish_star_schema(
        series(spark, history([None, 20, 30], lsn_2="M") + history([5], lsn_2="A")),
        tmp_path,
    )
    routes_df = star_schema.route_overview(spark, tmp_path)
    expected = [("M", 1, 1, 3, 51.0), ("A", 2, 2, 1, 5.0)]
    assert_same_rows(
        routes_df.select(
            "destination", "route_id", "first_load", "months", "passengers"
        ),
        expected,
    )
    month_dim_df = TableSet(spark, tmp_path).read(star_schema.MONTH_DIMENSION_TABLE)
    assert sorted(column(month_dim_df, "label")) == ["2019-01", "2019-02", "2019-03"]
