"""Streaming ingestion and cleaning of CSV deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paxwatch.operators.cleaning import BAD_PERIOD, clean_columns, drop_reason
from paxwatch.schemas import (
    DELIVERY_SCHEMA,
    MASTER_COLUMNS,
    MASTER_SCHEMA,
    RAW_HEADERS,
    RAW_SCHEMA,
)
from paxwatch.sources.deliveries import (
    accepted_deliveries,
    parse_delivery_records,
    rejected_deliveries,
    unclosed_quotes,
)
from paxwatch.sources.intake import PROBLEM_SCHEMA, PROBLEMS
from paxwatch.storage import paths
from paxwatch.streaming.runtime import parquet_append_writer

_RECORDS = "records"
_REJECTED = "rejected_deliveries"
_VALID_OUTCOME = "kept"


def ingest_deliveries(
    deliveries: DataFrame, table_dir: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Append the cleaned records of each accepted delivery exactly once, and quarantine invalid input.

    Valid and bad-period records go to two partitions of one file sink, so each file is parsed once and both
    are committed atomically. The job is stateless, and only records from very large files are shuffled.
    """
    outcome = F.coalesce(drop_reason(), F.lit(_VALID_OUTCOME))
    raw_record = F.when(
        F.col("outcome") == BAD_PERIOD, F.struct(*RAW_HEADERS, "source_file")
    )
    records = (
        parse_delivery_records(accepted_deliveries(deliveries))
        .withColumn("outcome", outcome)
        .filter(F.col("outcome").isin(_VALID_OUTCOME, BAD_PERIOD))
        .withColumn("as_delivered", raw_record)
        .transform(clean_columns)
    )
    writers = [
        parquet_append_writer(records, table_dir, _RECORDS, interval).partitionBy(
            "outcome"
        ),
        parquet_append_writer(
            rejected_deliveries(deliveries), table_dir, _REJECTED, interval
        ),
        parquet_append_writer(
            unclosed_quotes(deliveries), table_dir, PROBLEMS, interval
        ),
    ]
    return [writer.start() for writer in writers]


def _read_records_by_outcome(
    spark: SparkSession, table_dir: str, outcome: str
) -> DataFrame:
    schema = f"file_id bigint, {MASTER_SCHEMA}, as_delivered struct<{RAW_SCHEMA}>, outcome string"
    return (
        spark.read.schema(schema)
        .parquet(paths.join(table_dir, _RECORDS))
        .filter(F.col("outcome") == outcome)
    )


def read_ingested_records(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the master rows ingested so far, with their ``file_id``."""
    return _read_records_by_outcome(spark, table_dir, _VALID_OUTCOME).select(
        "file_id", *MASTER_COLUMNS
    )


def read_quarantined_records(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the raw records from accepted deliveries that were quarantined for a bad period."""
    return _read_records_by_outcome(spark, table_dir, BAD_PERIOD).select(
        "file_id", "as_delivered.*"
    )


def read_quarantined_deliveries(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the deliveries that were rejected for missing required headers."""
    return spark.read.schema(f"{DELIVERY_SCHEMA}, missing_required string").parquet(
        paths.join(table_dir, _REJECTED)
    )


def read_malformed_deliveries(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the deliveries whose trailing records could not be parsed because of an unclosed quote."""
    return spark.read.schema(PROBLEM_SCHEMA).parquet(paths.join(table_dir, PROBLEMS))
