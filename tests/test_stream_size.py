"""Tests for micro-batch partitioning in the alert stream. All records are synthetic."""

import re

from paxwatch.operators import partitioning
from paxwatch.schemas import RAW_SCHEMA
from paxwatch.streaming import traffic
from paxwatch.streaming.runtime import await_all, read_inbox
from tests.builders import column, history, table


def test_route_shuffle_partitions_scale_with_batch_size(
    spark, tmp_path, monkeypatch, plans
):
    inbox_dir = str(tmp_path / "inbox")
    table_dir = str(tmp_path / "tables")
    table(spark, history([30_000, 30_000, 90_000])).coalesce(1).write.parquet(inbox_dir)
    monkeypatch.setattr(partitioning, "STORED_BYTES_PER_TASK", 300)
    await_all(
        traffic.follow_route_alerts(read_inbox(spark, inbox_dir, RAW_SCHEMA), table_dir)
    )
    assert column(traffic.read_alerts(spark, table_dir), "passengers") == [90_000]
    assert set(re.findall(r"REPARTITION_BY_\w+", plans())) == {"REPARTITION_BY_NUM"}
