"""Delivery tables: one row per CSV file submitted by an office, including its full content."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paxwatch.functions.delimited import (
    BYTE_ORDER_MARK,
    ends_inside_quotes,
    header_names,
    split_records,
)
from paxwatch.schemas import REQUIRED_HEADERS
from paxwatch.sources.files import LARGE_FILE_BYTES
from paxwatch.sources.intake import UNCLOSED_QUOTE
from paxwatch.sources.parsing import missing_headers, parse_records


def missing_required_headers() -> Column:
    """Return a delivery's missing required headers as a comma-separated string, empty if none are missing."""
    return F.array_join(missing_headers(header_names(F.col("content"))), ",")


def accepted_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Return the deliveries that have every required header."""
    return deliveries_df.filter(missing_required_headers() == "")


def rejected_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Return the deliveries that lack required headers, adding a ``missing_required`` column that lists them."""
    return deliveries_df.withColumn(
        "missing_required", missing_required_headers()
    ).filter(F.col("missing_required") != "")


def unclosed_quotes(deliveries_df: DataFrame) -> DataFrame:
    """Return a problem row for each delivery with an unclosed quote, with its ``file_id`` as ``detail``.

    An unclosed quote causes the remaining records to be parsed as a single field.
    """
    return deliveries_df.filter(ends_inside_quotes(F.col("content"))).select(
        F.col("file_path").alias("file"),
        F.lit(UNCLOSED_QUOTE).alias("status"),
        F.col("file_id").cast("string").alias("detail"),
    )


def latest_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Return the ``delivered_at`` and ``file_id`` of the latest delivery for each file path."""
    latest_delivery = F.max(F.struct("delivered_at", "file_id")).alias("newest")
    return (
        deliveries_df.groupBy("file_path")
        .agg(latest_delivery)
        .select("file_path", "newest.*")
    )


def parse_delivery_records(
    deliveries_df: DataFrame, large_bytes: int = LARGE_FILE_BYTES
) -> DataFrame:
    """Parse deliveries into raw records, keeping their ``file_id`` and their path as ``source_file``."""
    contents_df = deliveries_df.select(
        "file_id", F.col("file_path").alias("source_file"), "content"
    )
    return parse_records(contents_df, large_bytes=large_bytes)


def header_drift_report(deliveries_df: DataFrame) -> DataFrame:
    """Report how each delivery's header differs from the expected header, and whether the file is accepted."""
    content = F.col("content")
    header = F.col("header")
    required = F.lit(list(REQUIRED_HEADERS))
    missing = missing_headers(header)
    return deliveries_df.withColumn("header", header_names(content)).select(
        "file_id",
        "file_path",
        F.array_join(missing, ",").alias("missing_required"),
        F.array_join(
            F.filter(header, lambda name: ~name.isin(*REQUIRED_HEADERS)), ","
        ).alias("extra_columns"),
        (
            F.array_intersect(header, required) != F.array_intersect(required, header)
        ).alias("reordered"),
        content.startswith(BYTE_ORDER_MARK).alias("has_bom"),
        F.greatest(F.size(split_records(content)) - 1, F.lit(0))
        .cast("bigint")
        .alias("records"),
        (F.size(missing) == 0).alias("accepted"),
    )
