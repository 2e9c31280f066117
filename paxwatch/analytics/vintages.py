"""Revision history of published totals as corrections arrive, showing when a month's figures have stabilized."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paxwatch.functions.numbers import sum_where, sums
from paxwatch.operators.corrections import clean_corrections
from paxwatch.operators.series import route_window
from paxwatch.schemas import ROUTE_MONTH

_SEGMENT_MONTH = ["date", "segment_label"]
_METRIC_COLUMNS = ("passengers", "direct_flights")


def _build_version_history(routes: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return route month versions, valid from ``vintage`` (null if original) to ``until`` (null if current)."""
    deduplicated = clean_corrections(corrections, "received_at").distinct()
    revisions = deduplicated.groupBy(
        *ROUTE_MONTH, F.trunc("received_at", "month").alias("vintage")
    ).agg(
        F.count("*").alias("corrections"),
        F.max(F.struct("issued_at", "correction_id", *_METRIC_COLUMNS)).alias("newest"),
    )
    vintage_window = route_window("date").orderBy("vintage")
    versions = routes.select(*ROUTE_MONTH, *_METRIC_COLUMNS).unionByName(
        revisions, allowMissingColumns=True
    )
    return versions.withColumn("winner", F.max("newest").over(vintage_window)).select(
        *_SEGMENT_MONTH,
        "vintage",
        F.lead("vintage").over(vintage_window).alias("until"),
        "corrections",
        *(F.coalesce(name, f"winner.{name}").alias(name) for name in _METRIC_COLUMNS),
    )


def revision_vintages(routes: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return each segment month's totals as of the end of every month in which it received corrections.

    Route months are pre-aggregated by validity interval. The number of intervals is bounded by the calendar,
    so the route table is scanned once and its rows are never duplicated per vintage.
    """
    intervals = (
        _build_version_history(routes, corrections)
        .groupBy(*_SEGMENT_MONTH, "vintage", "until")
        .agg(
            F.count("passengers").alias("routes"),
            *sums("corrections", *_METRIC_COLUMNS),
        )
    )
    segment_month_window = Window.partitionBy(*_SEGMENT_MONTH)
    with_vintages = intervals.withColumn(
        "vintages", F.collect_set("vintage").over(segment_month_window)
    )
    exploded = with_vintages.withColumnRenamed("vintage", "since").withColumn(
        "vintage", F.explode("vintages")
    )

    valid_from = F.col("since")
    valid_to = F.col("until")
    vintage = F.col("vintage")
    is_effective = (valid_from.isNull() | (valid_from <= vintage)) & (
        valid_to.isNull() | (valid_to > vintage)
    )
    totals = exploded.groupBy(*_SEGMENT_MONTH, "vintage").agg(
        sum_where(valid_from == vintage, F.col("corrections")).alias("corrections"),
        *(
            sum_where(is_effective, F.col(name)).alias(name)
            for name in ("routes", *_METRIC_COLUMNS)
        ),
        sum_where(valid_from.isNull(), F.col("passengers")).alias(
            "original_passengers"
        ),
    )
    previous_passengers = F.lag("passengers").over(
        segment_month_window.orderBy("vintage")
    )
    return totals.withColumn(
        "previous_passengers", F.coalesce(previous_passengers, "original_passengers")
    )
