"""Validate CSV deliveries and exclude malformed files from a load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxwatch.plans.quarantine import write_quarantine
from paxwatch.quality.malformed import validate_csv
from paxwatch.session import run_concurrently
from paxwatch.sources.files import LARGE_FILE_BYTES
from paxwatch.sources.intake import OK, refuse_problems
from paxwatch.sources.parsing import parse_records
from paxwatch.sources.tables import RAW, new_table_path
from paxwatch.storage.scratch import stage, write_table

MALFORMED_FILES_TABLE = "malformed_files"


def load_well_formed(
    deliveries: DataFrame, out_dir: str, strict: bool = False
) -> DataFrame:
    """Load the well-formed deliveries (``file_path``, ``content``) and quarantine malformed files in full.

    ``out_dir`` becomes a new data directory. Extra columns, such as an ID, are preserved on each file and its records.
    Returns the ``validate_csv`` results for all files. In ``strict`` mode, a malformed file fails the load before any
    output is written.
    """
    raw_path = new_table_path(deliveries.sparkSession, out_dir, RAW)
    validated = stage(validate_csv(deliveries), "judged-files")
    malformed = validated.filter(F.col("status") != OK)
    if strict:
        error_location = F.concat(F.lit("line "), "fault_line").alias("detail")
        refuse_problems(
            malformed.select(F.col("file_path").alias("file"), "status", error_location)
        )
    well_formed = (
        validated.filter(F.col("status") == OK)
        .select(deliveries.columns)
        .withColumnRenamed("file_path", "source_file")
    )
    run_concurrently(
        deliveries.sparkSession,
        lambda: write_quarantine(malformed, out_dir, MALFORMED_FILES_TABLE),
        lambda: write_table(
            parse_records(well_formed, large_bytes=LARGE_FILE_BYTES), raw_path
        ),
    )
    return validated.drop("content")
