"""Shared fixtures for the Spark session and test data folders."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from paxwatch.session import build_session
from tests.awkward_data import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.buffer.pageSize": "1m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so that small shuffles use all partitions, as large ones do."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def plans(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch, capsys: pytest.CaptureFixture
) -> Callable[[], str]:
    """Provide a function that returns the physical plans of all DataFrames explained, checkpointed or written."""
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    original_write = dataframe_cls.write.fget
    monkeypatch.setattr(
        dataframe_cls, "checkpoint", lambda df: df.explain() or original_checkpoint(df)
    )
    monkeypatch.setattr(
        dataframe_cls, "write", property(lambda df: df.explain() or original_write(df))
    )
    return lambda: capsys.readouterr().out


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample data folders",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))
