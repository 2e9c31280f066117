"""Merge batches of corrections into a stored route table.

The table is merge-on-read. A merge appends its corrections to a separate table without reading or rewriting existing
rows, so its cost scales with the batch size. Readers apply the latest correction for each route month to the routes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxwatch.operators.corrections import (
    apply_corrections,
    get_latest_corrections,
    with_correction_schema,
    unusable_corrections,
    clean_corrections,
)
from paxwatch.session import run_concurrently
from paxwatch.storage.table_set import TableSet

ROUTES_TABLE = "routes"
CORRECTIONS_TABLE = "statements"
INVALID_CORRECTIONS_TABLE = "unusable_corrections"


def init_route_table(routes: DataFrame, table_dir: str) -> None:
    """Write a route series, partitioned by year, as the base table for correction merges.

    Corrections merged into a previous table in this directory still apply.
    """
    tables = TableSet(routes.sparkSession, table_dir)
    tables.replace(ROUTES_TABLE, with_correction_schema(routes), F.year("date"))
    tables.commit()


def merge_corrections(corrections: DataFrame, table_dir: str) -> None:
    """Commit a batch's inserts, updates and deletes, and quarantine its invalid corrections.

    Deletes are stored as tombstones, so an older correction that arrives late, or a replayed batch, does not change
    the result.
    """
    tables = TableSet(corrections.sparkSession, table_dir)
    tables.require(ROUTES_TABLE)
    run_concurrently(
        corrections.sparkSession,
        lambda: tables.append(
            CORRECTIONS_TABLE, get_latest_corrections(clean_corrections(corrections))
        ),
        lambda: tables.append(
            INVALID_CORRECTIONS_TABLE, unusable_corrections(corrections).distinct()
        ),
    )
    tables.commit()


def read_latest_corrections(tables: TableSet) -> DataFrame:
    """Read the latest correction for each route month, with the correction count if a streaming job stored one."""
    corrections = tables.read(CORRECTIONS_TABLE)
    extra_aggs = (
        {"corrections": F.max("corrections")}
        if "corrections" in corrections.columns
        else {}
    )
    return get_latest_corrections(corrections, **extra_aggs)


def compact_corrections(spark: SparkSession, table_dir: str) -> None:
    """Drop superseded corrections to reduce read cost. Also works on the output of a stopped stream."""
    tables = TableSet(spark, table_dir)
    tables.replace(CORRECTIONS_TABLE, read_latest_corrections(tables))
    tables.commit()


def read_corrected_routes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the route table as of the last committed merge, with the ``correction_id`` of each corrected row."""
    tables = TableSet(spark, table_dir)
    routes = tables.read(ROUTES_TABLE)
    return (
        apply_corrections(routes, read_latest_corrections(tables))
        if CORRECTIONS_TABLE in tables
        else routes
    )


def read_quarantined_corrections(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the deduplicated invalid corrections from all merges, with their rejection reasons."""
    return TableSet(spark, table_dir).read(INVALID_CORRECTIONS_TABLE).distinct()
