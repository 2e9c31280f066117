"""Tests for header-based parsing of delimited text. Malformed inputs are synthetic."""

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from paxwatch.errors import InputError, RejectedFileError
from paxwatch.schemas import DELIVERY_SCHEMA
from paxwatch.sources.delimited import read_delimited
from paxwatch.sources.deliveries import (
    parse_delivery_records,
    header_drift_report,
    rejected_deliveries,
)
from tests.builders import column, csv_text, delivery, history, table
from tests.comparing import assert_same_rows, collect_rows

CSV_FRAGMENTS = [
    "a",
    "é",
    " ",
    ";",
    ";",
    '"',
    '"',
    "\n",
    "\r\n",
    "\\",
    "\N{AIRPLANE DEPARTURE}",
]


def parse_with_python_csv(text):
    return [
        fields
        for fields in csv.reader(io.StringIO(text, newline=""), delimiter=";")
        if fields
    ]


@pytest.mark.parametrize("large_bytes", [64, 1 << 20])
def test_reads_directory_with_source_file_per_record(spark, tmp_path, large_bytes):
    input_dir = tmp_path / "boîte [à] 100%"
    (input_dir / "a b+c").mkdir(parents=True)
    (input_dir / "a b+c" / "é%20.csv").write_text(
        csv_text(history(range(30), lsn_2="X\nY"), ["LSN_PAX", "LSN_2"])
    )
    (input_dir / "small.csv").write_text("LSN_2;LSN_PAX\nZ;7\n")
    (input_dir / "empty.csv").touch()
    (input_dir / "notes.txt").write_text("LSN_2\nnot a delivery\n")
    records_df = read_delimited(spark, input_dir, large_bytes=large_bytes).select(
        "source_file", "lsn_2", "lsn_pax"
    )
    assert_same_rows(
        records_df,
        [("a b+c/é%20.csv", "X\nY", str(n)) for n in range(30)]
        + [("small.csv", "Z", "7")],
    )


@pytest.mark.parametrize("sep", [",", "|", "\t", "^"])
def test_reads_single_file_with_custom_delimiter(spark, tmp_path, sep):
    (tmp_path / "a.csv").write_text(f'LSN_1{sep}LSN_2\nx;y{sep}"z{sep}"\n')
    records_df = read_delimited(spark, tmp_path / "a.csv", sep)
    assert collect_rows(records_df.select("source_file", "lsn_1", "lsn_2")) == [
        ("a.csv", "x;y", f"z{sep}")
    ]


def test_source_file_is_relative_to_common_parent_of_input_paths(spark, tmp_path):
    for office in ("north", "northeast", "south"):
        (tmp_path / office).mkdir()
        (tmp_path / office / "a.csv").write_text("LSN_PAX\n1\n")
    records_df = read_delimited(
        spark, [tmp_path / "north", tmp_path / "northeast" / "a.csv"]
    )
    assert sorted(column(records_df, "source_file")) == [
        "north/a.csv",
        "northeast/a.csv",
    ]


def test_large_delivery_is_parsed_across_multiple_partitions(spark, many_partitions):
    texts = [csv_text(history(range(200))), csv_text(history([1]))]
    deliveries_df = table(
        spark,
        [delivery(n, "a.csv", 1, text) for n, text in enumerate(texts)],
        DELIVERY_SCHEMA,
    )
    partitioned_df = parse_delivery_records(deliveries_df, large_bytes=1000)
    assert_same_rows(partitioned_df, parse_delivery_records(deliveries_df))
    assert partitioned_df.select(F.spark_partition_id()).distinct().count() > 4


def test_encoding_error_includes_file_name(spark, tmp_path):
    (tmp_path / "old.csv").write_text(csv_text(history([1])), encoding="latin-1")
    with pytest.raises(RejectedFileError, match="old.csv: unreadable .*utf-8"):
        read_delimited(spark, tmp_path, strict=True)


def test_missing_directory_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="does not exist"):
        read_delimited(spark, tmp_path / "absent")


def test_empty_path_list_raises_input_error(spark):
    with pytest.raises(InputError, match="at least one path"):
        read_delimited(spark, [])


def test_rejects_delivery_with_null_content(spark):
    assert (
        rejected_deliveries(
            table(spark, [delivery(1, "a.csv", 1, None)], DELIVERY_SCHEMA)
        ).count()
        == 1
    )
