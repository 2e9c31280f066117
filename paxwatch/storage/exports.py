"""The five CSV exports: one folder per table, containing sorted, comma-separated files with a header row."""

from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxwatch import schemas
from paxwatch.errors import MissingExportError
from paxwatch.functions.formatting import (
    NEGATIVE_INFINITY,
    POSITIVE_INFINITY,
    plain_number,
)
from paxwatch.functions.numbers import sums
from paxwatch.operators.combining import union_by_name
from paxwatch.operators.monitor import is_watched, severity_order
from paxwatch.operators.ordering import with_running_total
from paxwatch.session import run_concurrently
from paxwatch.storage import paths
from paxwatch.storage.scratch import broadcast_if_small, checkpoint

MASTER = "traffic_master"
MONTHLY = "monthly_indicators"
MONITOR = "destination_monitor"
ALERTS = "latest_alerts"
SUMMARY = "executive_summary"

REPORTING_TABLES = (MONTHLY, MONITOR, ALERTS, SUMMARY)

# Roughly a spreadsheet's row limit. Larger exports are gzipped, as plain CSV is many times the size of Parquet.
MAX_PLAIN_ROWS = 1_000_000

SCHEMAS = {
    MASTER: schemas.MASTER_SCHEMA,
    MONTHLY: schemas.MONTHLY_SCHEMA,
    MONITOR: schemas.MONITOR_SCHEMA,
    ALERTS: schemas.MONITOR_SCHEMA,
    SUMMARY: schemas.SUMMARY_SCHEMA,
}

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {
    # Multiline CSV files are not splittable, so cap their size.
    "maxRecordsPerFile": 1_000_000,
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
}
_READ_OPTIONS = {
    "multiLine": True,
    "mode": "FAILFAST",
    "positiveInf": POSITIVE_INFINITY,
    "negativeInf": NEGATIVE_INFINITY,
    # With a null sentinel that never occurs, an unquoted empty field is null and a quoted one stays an empty string.
    "nullValue": "\0null\0",
}


def sort_for_export(df: DataFrame, table_name: str) -> DataFrame:
    """Sort a result table in its export order."""
    sort_keys = {
        # The partition ID lets the sort spread a skewed month across several tasks.
        MASTER: ["date", F.spark_partition_id()],
        MONTHLY: ["date", "segment_label"],
        MONITOR: [
            "destination",
            "date",
            "segment_label",
            "origin_zone",
            "destination_continent",
        ],
        ALERTS: severity_order(df),
        SUMMARY: ["date", "segment_label"],
    }
    return df.orderBy(*sort_keys[table_name])


def write_export(df: DataFrame, out_dir: str, name: str, rows: int = 0) -> None:
    """Overwrite one export with an already sorted DataFrame. Its ``_SUCCESS`` marker is written last.

    ``rows`` is the row count, if known. The files are gzipped when it exceeds ``MAX_PLAIN_ROWS``.
    """
    formatted_columns = {
        column: plain_number(df[column])
        for column, dtype in df.dtypes
        if dtype == "double"
    }
    writer = (
        df.withColumns(formatted_columns)
        .write.mode("overwrite")
        .options(**_CSV_OPTIONS, **_WRITE_OPTIONS)
    )
    writer.csv(
        paths.join(out_dir, name), compression="gzip" if rows > MAX_PLAIN_ROWS else None
    )


def export_tables(tables: Mapping[str, DataFrame], out_dir: str) -> None:
    """Sort the given result tables and overwrite their exports concurrently."""
    writes = [
        partial(write_export, sort_for_export(df, name), out_dir, name)
        for name, df in tables.items()
    ]
    if writes:
        run_concurrently(next(iter(tables.values())).sparkSession, *writes)


def is_complete(spark: SparkSession, out_dir: str, name: str) -> bool:
    """Return whether an export has its ``_SUCCESS`` marker."""
    return paths.exists(spark, paths.join(out_dir, name, "_SUCCESS"))


def read_exported(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """Read a completed export with its declared schema. Extra columns in the master table are read as strings."""
    folder = paths.join(out_dir, name)
    if not is_complete(spark, out_dir, name):
        raise MissingExportError(f"The export {folder} is missing or unfinished")
    reader = spark.read.options(**_CSV_OPTIONS, **_READ_OPTIONS)
    schema = SCHEMAS[name]
    if name == MASTER:
        types = schemas.column_types(schema)
        schema = ", ".join(
            f"`{column}` {types.get(column, 'string')}"
            for column in reader.csv(folder).columns
        )
    return reader.schema(schema).csv(folder)


def _line_numbers_in_file(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    row_counts = Counter()
    for file_names in batches:
        runs = pc.run_end_encode(file_names)
        line_numbers = np.arange(1, len(file_names) + 1, dtype=np.int64)
        for file_name, (start, end) in zip(
            runs.values.to_pylist(), pairwise([0, *runs.run_ends.to_pylist()])
        ):
            line_numbers[start:end] += row_counts[file_name] - start
            row_counts[file_name] += end - start
        yield pa.array(line_numbers)


def with_line_numbers(export_df: DataFrame) -> DataFrame:
    """Add a 1-based ``line_no`` to the output of :func:`read_exported`, ordered by file name and position in the file.

    A single task reads each file in order and numbers its rows during the scan, so no rows are materialized or
    shuffled. Only the per-file row counts need to be sorted.
    """
    rows_df = export_df.withColumn("_file", F.col("_metadata.file_name"))
    file_counts_df = checkpoint(
        rows_df.groupBy("_file").agg(F.count("*").alias("_lines"))
    )
    end_offsets_df = broadcast_if_small(
        with_running_total(file_counts_df, "_lines", ["_file"])
    )
    # Mark the UDF nondeterministic so Spark does not push later filters down below the numbering.
    line_number_udf = F.arrow_udf(_line_numbers_in_file, "bigint").asNondeterministic()
    numbered_df = rows_df.withColumn("_line", line_number_udf("_file"))
    line_no = F.col("running_total") - F.col("_lines") + F.col("_line")
    return numbered_df.join(end_offsets_df, "_file").select(
        *export_df.columns, line_no.alias("line_no")
    )


def describe_exports(spark: SparkSession, out_dir: str) -> DataFrame:
    """Compute control totals for the five exports by reading back their files."""
    return describe_tables(
        {name: read_exported(spark, out_dir, name) for name in SCHEMAS}
    )


def describe_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of control totals for each result table."""
    return union_by_name(
        df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            *sums("passengers", "direct_flights"),
            (
                F.count_if(is_watched())
                if "alert_level" in df.columns
                else F.lit(None).cast("long")
            ).alias("watch_rows"),
        )
        for name, df in tables.items()
    )
