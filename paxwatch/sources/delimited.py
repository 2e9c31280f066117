"""Read a folder of delimited files, resolving columns from each file's own header."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxwatch.schemas import RAW_HEADERS
from paxwatch.sources import intake
from paxwatch.sources.blocks import TEXT
from paxwatch.sources.files import LARGE_FILE_BYTES, list_files
from paxwatch.storage import paths


def with_source_file(scan_df: DataFrame, folder: str) -> DataFrame:
    """Add a ``source_file`` column to a file scan, holding each row's file path relative to ``folder``."""
    path = F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )
    return scan_df.withColumn(
        "source_file",
        intake.name_below(paths.qualify(scan_df.sparkSession, folder), path),
    )


def read_delimited(
    spark: SparkSession,
    source: str | list[str],
    sep: str = ";",
    headers: Mapping[str, str] = RAW_HEADERS,
    large_bytes: int = LARGE_FILE_BYTES,
    report_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Read all ``.csv`` files under a folder into string columns matched by header, plus ``source_file``.

    ``source`` may also be a single file with any extension, or a list of files and folders, in which case paths are
    relative to their common parent. Non-UTF-8 files produce no rows. They are listed by ``intake.report_problems``
    along with skipped files and files with an unclosed quote; in ``strict`` mode, any of these fails the read.
    """
    locations = source if isinstance(source, list) else [source]
    relative_path = intake.name_below(
        paths.common_parent(spark, locations), F.col("path")
    )
    listing = list_files(spark, locations)
    file_type = intake.kind_by_name(".csv", TEXT)
    reader = intake.Intake.of(
        intake.listed_blocks(listing, relative_path, file_type, sep, large_bytes),
        headers,
        sep,
    )
    problems = intake.report_problems(
        reader.unread().union(reader.unclosed_quotes()), report_dir, strict
    )
    return reader.records(problems).select(F.col("file").alias("source_file"), *headers)
