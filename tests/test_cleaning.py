"""Test cleaning raw records into the master table."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException

from paxwatch.errors import BadPeriodError, MissingColumnsError
from paxwatch.operators import cleaning
from paxwatch.operators.combining import union_by_name
from paxwatch.operators.condensing import master_by_month
from paxwatch.operators.indicators import route_series
from paxwatch.plans.quarantine import BAD_PERIODS_TABLE, clean_records, quarantine_path
from paxwatch.quality.records import dropped_records
from paxwatch.schemas import MASTER_SCHEMA, column_types
from paxwatch.sources.tables import read_raw
from tests.builders import column, record, table
from tests.comparing import assert_same_rows


def test_casts_types_and_derives_labels(spark):
    raw = table(
        spark, [record("202412", "45 847", lsn_2="CÔTE D'IVOIRE", lsn_drt="n.d.")]
    )
    master = cleaning.traffic_master(raw)
    row = master.first()
    assert master.dtypes == list(column_types(MASTER_SCHEMA).items())
    assert (row.date, row.year, row.month) == (dt.date(2024, 12, 1), 2024, 12)
    assert (row.segment_label, row.origin_zone, row.destination) == (
        "International",
        "Metropole",
        "Côte D'Ivoire",
    )
    assert row.route_label == "MÉTROPOLE -> CÔTE D'IVOIRE"
    assert (row.passengers, row.lsn_drt, row.direct_flights, row.lsn_frp) == (
        45847,
        None,
        0,
        0.5,
    )


def test_null_locations_get_defaults_and_unknown_codes_pass_through(spark):
    raw = table(
        spark,
        [
            record(lsn_1=None, lsn_2=None),
            record(lsn_seg="intl", lsn_1="Métropole", lsn_2=" _X"),
        ],
    )
    labels = cleaning.traffic_master(raw).select(
        "segment_label", "origin_zone", "destination"
    )
    assert_same_rows(
        labels,
        [
            ("International", "NON_RENSEIGNE", "Non_Renseigne"),
            ("intl", "Métropole", " _X"),
        ],
    )


def test_dropped_records_report_first_matching_reason(spark):
    totals = {"lsn_1": "_TOTAL", "lsn_2": "_AUTRES"}
    rows = [
        record(None, lsn_seg=None),
        record(lsn_seg=None, **totals),
        record(**totals),
        record(lsn_2="_"),
    ]
    reasons = column(dropped_records(table(spark, [*rows, record()])), "reason")
    assert reasons == ["bad_period", "no_segment", "origin_total", "destination_total"]


def test_master_and_dropped_counts_sum_to_raw_count(spark, awkward_dir):
    raw = read_raw(spark, awkward_dir)
    assert (
        cleaning.traffic_master(raw).count() + dropped_records(raw).count()
        == raw.count()
    )


def test_preaggregated_master_preserves_totals(spark, awkward_dir):
    raw = read_raw(spark, awkward_dir)
    assert_same_rows(
        route_series(master_by_month(raw)), route_series(cleaning.traffic_master(raw))
    )


def test_upper_case_column_names_are_accepted(spark):
    raw = table(spark, [record()])
    assert (
        cleaning.traffic_master(raw.toDF(*map(str.upper, raw.columns)))
        .first()
        .passengers
        == 100
    )


def test_missing_columns_fail_fast(spark):
    with pytest.raises(MissingColumnsError, match="lsn_seg, lsn_frp"):
        cleaning.traffic_master(table(spark, [record()]).drop("lsn_seg", "lsn_frp"))


def test_bad_periods_are_quarantined(spark, tmp_path):
    master = clean_records(
        table(spark, [record(), record("202413"), record(None)]), tmp_path
    )
    assert master.count() == 1
    assert set(
        column(
            spark.read.parquet(quarantine_path(tmp_path, BAD_PERIODS_TABLE)), "anmois"
        )
    ) == {"202413", None}


def test_strict_cleaning_raises_on_bad_period_even_in_total_row(spark, tmp_path):
    with pytest.raises(BadPeriodError, match="'2022-07' in north/traffic.csv"):
        clean_records(
            table(spark, [record(), record("2022-07", lsn_seg=None)]),
            tmp_path,
            strict=True,
        )


@pytest.mark.parametrize("period", ["202413", None])
def test_period_parsing_is_strict_by_default(spark, period):
    with pytest.raises(PySparkException, match="Not a YYYYMM period"):
        cleaning.period_to_date(table(spark, [record(period)])).collect()


def test_union_aligns_columns_by_name(spark):
    first = table(spark, [(1, 2)], "a int, b int")
    second = table(spark, [(3, 4)], "c int, a int")
    assert_same_rows(
        union_by_name([first, second, first]),
        [(1, 2, None), (4, None, 3), (1, 2, None)],
    )
