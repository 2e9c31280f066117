"""The input tables of a data folder, each stored as ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from paxwatch.errors import InputError
from paxwatch.storage import paths

RAW = "traffic_raw"
ARCHIVES = "traffic_archives"
DELIVERIES = "traffic_files"
CORRECTIONS = "traffic_corrections"
REVIEWS = "alert_reviews"
RULES = "alert_rules"

ALL = (RAW, ARCHIVES, DELIVERIES, CORRECTIONS, REVIEWS, RULES)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table with its stored schema, so missing and extra columns can be detected."""
    paths.require(spark, path)
    return spark.read.parquet(str(path))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from a data folder."""
    return read_parquet(spark, paths.join(data_dir, f"{name}.parquet"))


def new_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path for a new input table. Raises ``InputError`` if it exists, as inputs are never overwritten."""
    path = paths.join(data_dir, f"{name}.parquet")
    if paths.exists(spark, path):
        raise InputError(f"{path} exists already; load into a new folder")
    return path


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw traffic records, whose columns are all strings."""
    return read_table(spark, data_dir, RAW)
