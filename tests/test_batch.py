"""Test the batch job's exports and their reuse. The malformed inputs are synthetic."""

import csv
import random

import pytest

from paxwatch.errors import MissingExportError
from paxwatch.operators.cleaning import traffic_master
from paxwatch.plans import publishing
from paxwatch.schemas import REQUIRED_HEADERS
from paxwatch.storage import exports
from tests.builders import csv_text, history, record, table, zip_bytes
from tests.comparing import assert_same_rows

RECORDS = history([10_000, 10_000, 12_000_000], lsn_lot="L1")


def read_exported_rows(out_dir, name):
    rows = []
    for path in sorted((out_dir / name).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def write_archive(archive_dir, name, records):
    archive_dir.mkdir(exist_ok=True)
    (archive_dir / name).write_bytes(
        zip_bytes({"2019.csv": csv_text(records, [*REQUIRED_HEADERS, "LSN_LOT"])})
    )
    return archive_dir


def test_export_round_trips_labels_with_control_characters_and_quotes(spark, tmp_path):
    rng = random.Random(1)
    labels = [
        "".join(rng.choices('a \t\r\n\0",\\#', k=rng.randrange(5))) for _ in range(1000)
    ]
    master = traffic_master(table(spark, [record(lsn_2=label) for label in labels]))
    exports.export_tables({exports.MASTER: master}, tmp_path)
    assert_same_rows(exports.read_exported(spark, tmp_path, exports.MASTER), master)


def test_static_report_does_not_rebuild_missing_export(spark, tmp_path):
    with pytest.raises(
        MissingExportError, match="monthly_indicators is missing or unfinished"
    ):
        publishing.write_static_report(spark, tmp_path / "exports", tmp_path / "report")
    assert not list(tmp_path.iterdir())
