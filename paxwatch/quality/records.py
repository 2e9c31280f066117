"""Checks on raw records: what is dropped, unreadable, repeated or at odds with the published totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxwatch.functions.numbers import french_number, or_zero, sums
from paxwatch.operators import cleaning
from paxwatch.operators.wide_rows import distinct_with_count
from paxwatch.schemas import RAW_MEASURES, ROUTE_MONTH


def dropped_records(raw: DataFrame) -> DataFrame:
    """Every record that cleaning leaves out, unchanged, with the first ``reason`` that applies."""
    return raw.withColumn("reason", cleaning.drop_reason()).dropna(subset="reason")


def measure_quality(raw: DataFrame) -> DataFrame:
    """For each file and measure, how many figures are missing, unreadable or negative, and their range.

    The first aggregation groups by the rare unreadable texts instead of taking their minimum. With numbers alone
    in its buffers it can hash, and need not sort the records.
    """
    cells = raw.unpivot("source_file", list(RAW_MEASURES), "measure", "text")
    text, value = F.col("text"), F.col("value")
    by_text = (
        cells.withColumn("value", french_number(text))
        .groupBy(
            "source_file", "measure", F.when(value.isNull(), text).alias("example")
        )
        .agg(
            F.count("*").alias("records"),
            F.count_if(text.isNull()).alias("missing"),
            F.count_if(text.isNotNull() & value.isNull()).alias("unreadable"),
            F.count_if(value < 0).alias("negative"),
            F.min(value).alias("least_value"),
            F.max(value).alias("greatest_value"),
        )
    )
    return by_text.groupBy("source_file", "measure").agg(
        *sums("records", "missing", "unreadable", "negative"),
        F.min("least_value").alias("least_value"),
        F.max("greatest_value").alias("greatest_value"),
        F.min("example").alias("example"),
    )


def deduplicate_records(raw: DataFrame) -> DataFrame:
    """Each kept raw record once, with its number of ``_copies``: records that are equal in all but their file."""
    content = [name for name in raw.columns if name != "source_file"]
    return distinct_with_count(
        cleaning.filter_valid_records(raw).select(*content), "_copies"
    )


def duplicate_records(raw: DataFrame) -> DataFrame:
    """Route months inflated by repeated records, and their totals without the copies."""
    totals = (
        cleaning.clean_columns(deduplicate_records(raw))
        .groupBy(*ROUTE_MONTH)
        .agg(
            F.sum("_copies").alias("records"),
            F.sum(F.col("passengers") * F.col("_copies")).alias("passengers"),
            F.count("*").alias("distinct_records"),
            F.sum("passengers").alias("distinct_passengers"),
        )
    )
    return totals.filter(F.col("distinct_records") < F.col("records"))


def rollup_reconciliation(raw: DataFrame, one_part_in: float = 20) -> DataFrame:
    """Each office's published monthly total against its kept detail; they may differ by ``one_part_in`` of it."""
    is_total = (
        F.col("lsn_seg").isNull()
        & F.col("lsn_1").startswith(cleaning.TOTAL_PREFIX)
        & F.col("lsn_2").startswith(cleaning.TOTAL_PREFIX)
    )
    is_detail = cleaning.drop_reason().isNull()
    passengers = F.col("lsn_pax")
    sides = (
        cleaning.clean_numbers(
            raw.filter(cleaning.has_valid_period() & (is_total | is_detail))
        )
        .groupBy(F.substring_index("source_file", "/", 1).alias("office"), "anmois")
        .agg(
            F.sum(F.when(is_total, passengers)).alias("published"),
            F.sum(F.when(is_detail, or_zero(passengers))).alias("detail"),
        )
    )
    published = F.col("published")
    detail = F.col("detail")
    status = (
        F.when(published.isNull(), "no_total")
        .when(detail.isNull(), "no_detail")
        .when(one_part_in * F.abs(published - detail) <= F.abs(published), "ok")
        .otherwise("mismatch")
    )
    return cleaning.period_to_date(sides).select(
        "office",
        "date",
        published,
        detail,
        (published - detail).alias("difference"),
        status.alias("status"),
    )
