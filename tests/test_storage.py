"""Tests for shared scratch storage and incrementally loaded tables."""

from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from paxwatch.storage import scratch, table_set
from paxwatch.storage.table_set import TableSet
from tests.builders import column


def read_stored_ids(spark, table_dir, partitions=None):
    return sorted(column(TableSet(spark, table_dir).read("numbers", partitions), "id"))


def test_staging_uses_configured_checkpoint_folder(spark):
    assert (
        spark.conf.get(scratch.CHECKPOINT_SETTING)
        in scratch.stage(spark.range(1), "test").inputFiles()[0]
    )
    assert scratch.get_checkpoint_folder(spark) == scratch.get_checkpoint_folder(spark)


def test_cluster_requires_configured_checkpoint_folder():
    cluster_session = Mock(
        **{
            "sparkContext.getCheckpointDir.return_value": None,
            "conf.get.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(cluster_session)


@pytest.mark.parametrize(
    ("max_bytes", "join"), [(10_000, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_broadcasts_only_when_measured_size_is_within_threshold(
    spark, capsys, monkeypatch, max_bytes, join
):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", max_bytes)
    spark.range(5).join(scratch.broadcast_if_small(spark.range(50)), "id").explain()
    assert join in capsys.readouterr().out


def test_changes_are_visible_only_after_commit(spark, tmp_path):
    tables = TableSet(spark, tmp_path)
    tables.replace("numbers", spark.range(2))
    with pytest.raises(FileNotFoundError, match="no finished table"):
        read_stored_ids(spark, tmp_path)
    tables.commit(loads=1)
    tables.append("numbers", spark.range(5, 6))
    assert (read_stored_ids(spark, tmp_path), TableSet(spark, tmp_path).notes) == (
        [0, 1],
        {"loads": 1},
    )
    tables.commit()
    assert read_stored_ids(spark, tmp_path) == [0, 1, 5]


def test_partition_overwrite_can_empty_a_partition_and_preserves_others(
    spark, tmp_path
):
    tables = TableSet(spark, tmp_path)
    partition_expr = F.col("id") % 3
    tables.replace("numbers", spark.range(6), partition_expr)
    original_files = set(tables.read("numbers", [2]).inputFiles())
    tables.replace("numbers", spark.range(9, 10), partition_expr, parts=[0, 1])
    tables.commit()
    assert (
        read_stored_ids(spark, tmp_path),
        read_stored_ids(spark, tmp_path, [1]),
    ) == ([2, 5, 9], [])
    assert original_files < set(tables.read("numbers").inputFiles())
    assert tables.superseded_folders() == []


def test_superseded_folders_exclude_current_and_uncommitted_data(spark, tmp_path):
    tables = TableSet(spark, tmp_path)
    for _ in range(2):
        tables.replace("numbers", spark.range(1))
        tables.commit()
    tables.replace("numbers", spark.range(1))
    superseded_dir, _current_dir, _uncommitted_dir = sorted(
        (tmp_path / "numbers").iterdir()
    )
    assert TableSet(spark, tmp_path).superseded_folders() == [str(superseded_dir)]


def test_concurrent_writer_cannot_overwrite_commit(spark, tmp_path):
    first_writer = TableSet(spark, tmp_path)
    second_writer = TableSet(spark, tmp_path)
    first_writer.commit()
    with pytest.raises(FileExistsError):
        second_writer.commit()


def test_append_compaction_rewrites_each_row_at_most_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(table_set, "MAX_FOLDERS_PER_PART", 2)
    tables = TableSet(spark, tmp_path)
    for row_id in range(7):
        assert column(
            tables.append("numbers", spark.range(row_id, row_id + 1)), "id"
        ) == [row_id]
    tables.commit()
    assert read_stored_ids(spark, tmp_path) == list(range(7))
    assert sorted(
        column(spark.read.parquet(*tables.superseded_folders()), "id")
    ) == list(range(6))
