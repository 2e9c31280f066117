"""Tests for the disk usage and shuffle cost of exports. All records are synthetic."""

import csv
import gzip

import pytest
from pyspark.sql import functions as F
from paxwatch.plans import publishing
from paxwatch.storage import exports
from tests.builders import history, table
from tests.comparing import assert_same_rows

RECORDS = [
    row
    for name in ("ORVANE", 'A, "B"\nC')
    for row in history(range(30_000, 30_014), lsn_2=name)
]


@pytest.fixture
def few_plain_rows(monkeypatch):
    monkeypatch.setattr(exports, "MAX_PLAIN_ROWS", 20)


def read_gzipped_rows(export_dir):
    assert not list(export_dir.glob("*.csv"))
    rows = []
    for path in sorted(export_dir.glob("*.csv.gz")):
        with gzip.open(path, "rt", newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def test_line_numbering_does_not_checkpoint_full_dataset(spark, tmp_path, monkeypatch):
    dates_df = spark.range(25_000, numPartitions=1).select(
        F.date_from_unix_date(F.col("id").cast("int")).alias("date")
    )
    monitor_df = dates_df.unionByName(
        table(spark, [], exports.SCHEMAS[exports.MONITOR]), allowMissingColumns=True
    )
    # The first two files are each longer than one Arrow batch.
    monkeypatch.setitem(exports._WRITE_OPTIONS, "maxRecordsPerFile", 12_000)
    exports.write_export(monitor_df, tmp_path, exports.MONITOR)
    checkpointed_dfs = []
    original_checkpoint = exports.checkpoint
    monkeypatch.setattr(
        exports,
        "checkpoint",
        lambda df: checkpointed_dfs.append(df) or original_checkpoint(df),
    )
    numbered_df = exports.with_line_numbers(
        exports.read_exported(spark, tmp_path, exports.MONITOR)
    )
    sample_df = numbered_df.select(F.unix_date("date").alias("day"), "line_no").filter(
        "day % 7 = 0"
    )
    assert_same_rows(sample_df, [(day, day + 1) for day in range(0, 25_000, 7)])
    assert [df.count() for df in checkpointed_dfs] == [3]


def test_dashboard_refresh_reads_gzipped_exports(spark, tmp_path, few_plain_rows):
    tables = publishing.refresh_dashboard(
        spark, lambda: table(spark, RECORDS), tmp_path / "in", tmp_path / "out"
    )
    assert read_gzipped_rows(tmp_path / "in" / exports.MONITOR)
    expected = [("Tous", 60_026, 2), ("International", 60_026, 2)]
    assert_same_rows(
        tables["headline"].select("selection", "passengers", "destinations"), expected
    )
