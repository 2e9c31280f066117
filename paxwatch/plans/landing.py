"""Ingest a landing directory of mixed downloads, detecting file types by content rather than by name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxwatch.functions.numbers import french_number, sum_where
from paxwatch.operators.cleaning import drop_reason
from paxwatch.plans.quarantine import quarantine_path
from paxwatch.sources import intake
from paxwatch.sources.files import list_files
from paxwatch.sources.tables import RAW, new_table_path
from paxwatch.storage import paths
from paxwatch.storage.scratch import write_table

MANIFEST_TABLE = "manifest"


def load_landing_folder(
    spark: SparkSession, source: str, out_dir: str, strict: bool = False
) -> DataFrame:
    """Recursively load every valid archive and text file at ``source``, and write a manifest of all files.

    ``out_dir`` becomes a new data directory whose raw records include ``file_name`` and ``member``. Returns the written
    manifest, which has each file's ``kind`` and ``status``, the number of ``records`` loaded, the number of
    ``master_records`` that cleaning will keep, and their total ``passengers``. Error details are quarantined.
    In ``strict`` mode, a rejected file or an unclosed quote fails the load before anything is written.
    """
    raw_path = new_table_path(spark, out_dir, RAW)
    relative_path = intake.name_below(paths.qualify(spark, source), F.col("path"))
    file_intake = intake.Intake.of(
        intake.listed_blocks(
            list_files(spark, [source]), relative_path, kind=F.lit(None)
        )
    )
    problems = intake.report_problems(
        file_intake.problems(), quarantine_path(out_dir), strict
    )

    records = file_intake.records(problems).withColumn(
        "source_file", F.concat_ws("/", "file", "member")
    )
    raw = write_table(records.withColumnRenamed("file", "file_name"), raw_path)
    passes_cleaning = drop_reason().isNull()
    totals = raw.groupBy("file_name").agg(
        F.count("*").alias("records"),
        F.count_if(passes_cleaning).alias("master_records"),
        sum_where(passes_cleaning, french_number(F.col("lsn_pax"))).alias("passengers"),
    )
    file_statuses = file_intake.statuses().select(
        F.col("file").alias("file_name"), "kind", "status"
    )
    return write_table(
        file_statuses.join(totals, "file_name", "left").fillna(0),
        paths.join(out_dir, MANIFEST_TABLE),
    )
