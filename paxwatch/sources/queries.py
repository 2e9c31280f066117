"""Ingestion checks on the archives and deliveries in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from paxwatch.sources import deliveries
from paxwatch.sources.tables import ARCHIVES, DELIVERIES, read_table


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each delivered file's header differs from the expected header."""
    return deliveries.header_drift_report(read_table(spark, data_dir, DELIVERIES))
