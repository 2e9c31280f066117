"""Test the CLI end to end, from input files to output tables."""

import pyarrow.parquet as pq
import pytest

from paxwatch.cli import main
from paxwatch.plans import (
    backfill,
    corrections,
    monitor_append,
    redeliveries,
    star_schema,
)
from paxwatch.schemas import CORRECTION_SCHEMA, DELIVERY_SCHEMA
from paxwatch.storage import exports
from paxwatch.streaming.traffic import read_alerts
from tests.builders import (
    arrow_table,
    column,
    correction,
    csv_text,
    delivery,
    history,
    zip_bytes,
)

TEXT = csv_text(history([100, 100, 900]))


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@name`` to a path under ``tmp_path`` and checks the exit status."""
    (tmp_path / "traffic.zip").write_bytes(zip_bytes({"2019.csv": TEXT}))
    (tmp_path / "traffic.csv").write_text(TEXT, encoding="utf-8")

    def run_command(line, status=0):
        assert (
            main([arg.replace("@", f"{tmp_path}/") for arg in line.split()]) == status
        )

    return run_command


def test_builds_exports_and_report_from_archive(spark, run, tmp_path):
    run("run @traffic.zip @exports --strict --min-volume 500 --source-label Essai")
    run("report @exports @report")
    assert column(
        exports.read_exported(spark, tmp_path / "exports", exports.SUMMARY),
        "source_label",
    ) == ["Essai"]
    row_counts = {
        table_dir.name: pq.read_table(table_dir).num_rows
        for table_dir in (tmp_path / "report").iterdir()
    }
    assert row_counts == {"overview": 1, "trend_series": 3, "top_alerts": 1}


def test_dashboard_builds_missing_exports(run, tmp_path):
    run("dashboard @traffic.zip @exports @dashboard --min-volume 500")
    row_counts = {
        table_dir.name: pq.read_table(table_dir).num_rows
        for table_dir in (tmp_path / "dashboard").iterdir()
    }
    assert row_counts == {
        "headline": 2,
        "trend": 6,
        "top_destinations": 2,
        "alert_table": 2,
    }


def test_load_and_merge_commands_populate_stored_tables(spark, run, tmp_path):
    pq.write_table(
        arrow_table([correction(1, 1, "DELETE", "201901")], CORRECTION_SCHEMA),
        tmp_path / "corrections",
    )
    pq.write_table(
        arrow_table([delivery(1, "a.csv", 1, TEXT)], DELIVERY_SCHEMA),
        tmp_path / "deliveries",
    )
    run("load-archives @traffic.zip @raw")
    run("backfill @raw @master")
    run("start-monitor @raw @monitor --min-volume 500")
    run("append-month @raw @monitor 2019-03")
    run("start-routes @raw @routes")
    run("merge-corrections @corrections @routes")
    run("merge-deliveries @deliveries @current")
    run("compact-corrections @routes")
    run("compact-deliveries @current")
    run("publish-star @raw @star")
    assert (
        column(backfill.read_master(spark, tmp_path / "master"), "source_file")
        == ["traffic/2019.csv"] * 3
    )
    assert monitor_append.read_latest_alerts(spark, tmp_path / "monitor").count() == 1
    assert corrections.read_corrected_routes(spark, tmp_path / "routes").count() == 2
    assert redeliveries.read_current_master(spark, tmp_path / "current").count() == 3
    assert (
        star_schema.route_overview(spark, tmp_path / "star").first().passengers == 1100
    )


def test_loads_mixed_downloads_and_validated_deliveries_into_raw_tables(run, tmp_path):
    pq.write_table(
        arrow_table([delivery(1, "a.csv", 1, TEXT)], DELIVERY_SCHEMA),
        tmp_path / "deliveries",
    )
    run("load-downloads @ @refused --strict", status=1)
    run("load-downloads @ @landed")
    run("load-deliveries @deliveries @screened --strict")
    row_counts = [
        pq.read_table(tmp_path / name / "traffic_raw.parquet").num_rows
        for name in ("landed", "screened")
    ]
    assert row_counts == [6, 3]


def test_stream_processes_backlog_and_rejects_restart_with_changed_rules(
    spark, run, tmp_path
):
    run("load-files @traffic.csv @inbox")
    run("stream alerts @inbox @alerts --min-volume 500")
    assert column(read_alerts(spark, tmp_path / "alerts"), "passengers") == [900]
    run("stream alerts @inbox @alerts --min-volume 1", status=1)


def test_named_query_prints_or_writes_results(run, tmp_path, capsys):
    run("load-files @traffic.csv @traffic_raw.parquet")
    run("query segment_options @")
    assert "International" in capsys.readouterr().out
    run("query route_series @ --out @result")
    assert pq.read_table(tmp_path / "result").num_rows == 3


@pytest.mark.parametrize(
    "line", ["run @absent @out", "report @absent @out", "backfill @absent @out"]
)
def test_missing_input_prints_single_line_error(run, capsys, line):
    run(line, status=1)
    (message,) = capsys.readouterr().err.splitlines()
    assert "absent" in message
