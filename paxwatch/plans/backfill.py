"""Resumable, batched backfill of a master table partitioned by year."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxwatch.operators.cleaning import traffic_master
from paxwatch.operators.condensing import master_by_segment
from paxwatch.plans import quarantine
from paxwatch.schemas import MASTER_SCHEMA
from paxwatch.storage import paths
from paxwatch.storage.table_set import affected_partitions

YEARS_PER_BATCH = 8

_FINISHED_YEARS_TABLE = "finished_years"
_RUNS_TABLE = "runs"


def master_path(table_dir: str) -> str:
    """Return the path of the master Parquet table, partitioned by ``year``."""
    return paths.join(table_dir, "master")


def read_finished_years(spark: SparkSession, table_dir: str) -> dict[int, int]:
    """Return a mapping from each finished year to the number of the run that wrote it."""
    files = paths.list_json_files(spark, paths.join(table_dir, _FINISHED_YEARS_TABLE))
    entries = [json.loads(paths.read_text(spark, file)) for file in files]
    return {year: entry["run"] for entry in entries for year in entry["years"]}


def _register_run(spark: SparkSession, table_dir: str, pending_years: list[int]) -> int:
    """Record the start of a run and its pending years, and return the run number."""
    runs_dir = paths.join(table_dir, _RUNS_TABLE)
    run_number = len(paths.list_json_files(spark, runs_dir)) + 1
    paths.publish_text(
        spark,
        paths.join(runs_dir, f"{run_number:06d}.json"),
        json.dumps({"pending": pending_years}),
    )
    return run_number


def backfill_master(
    raw: DataFrame,
    table_dir: str,
    before: int | None = None,
    years_per_step: int = YEARS_PER_BATCH,
) -> list[int]:
    """Write the pending year partitions, oldest first, and return the years written.

    A year is marked as finished only after its data is committed, and partial output from an interrupted run
    is overwritten. Late-arriving records are partitioned by the year of their period, not of their source file.

    Args:
        before: Exclusive upper bound on the years to write in this run.
        years_per_step: Years written per source scan. Smaller batches lose less work on failure but need more scans.
    """
    spark = raw.sparkSession
    finished_years = read_finished_years(spark, table_dir)
    years = affected_partitions(master_by_segment(raw), F.col("year"))
    pending_years = [
        year
        for year in years
        if year not in finished_years and (before is None or year < before)
    ]
    if pending_years or not finished_years:
        quarantine.quarantine_bad_periods(raw, table_dir)

    run_number = _register_run(spark, table_dir, pending_years)
    for start in range(0, len(pending_years), years_per_step):
        batch_years = pending_years[start : start + years_per_step]
        raw_batch = raw.filter(
            F.col("anmois").between(
                f"{batch_years[0]:04d}01", f"{batch_years[-1]:04d}12"
            )
        )
        master_batch = (
            traffic_master(raw_batch)
            .filter(F.col("year").isin(batch_years))
            .hint("rebalance", "year")
        )
        writer = master_batch.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("year").parquet(master_path(table_dir))
        marker_path = paths.join(
            table_dir,
            _FINISHED_YEARS_TABLE,
            f"{batch_years[0]:04d}-{batch_years[-1]:04d}.json",
        )
        paths.publish_text(
            spark, marker_path, json.dumps({"run": run_number, "years": batch_years})
        )
    return pending_years


def read_master(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the finished year partitions of the master table."""
    years = list(read_finished_years(spark, table_dir))
    if not years:
        return spark.createDataFrame([], MASTER_SCHEMA)
    return spark.read.parquet(master_path(table_dir)).filter(F.col("year").isin(years))


def backfill_status(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return control totals for each finished year, with the run that wrote it."""
    run_by_year = F.create_map(
        *(
            F.lit(value)
            for pair in read_finished_years(spark, table_dir).items()
            for value in pair
        )
    )
    totals = (
        read_master(spark, table_dir)
        .groupBy("year")
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("source_file").alias("source_files"),
            F.sum("passengers").alias("passengers"),
            F.sum("direct_flights").alias("direct_flights"),
        )
    )
    return totals.withColumn(
        "written_by_run", run_by_year.cast("map<int, int>")[F.col("year")]
    )
