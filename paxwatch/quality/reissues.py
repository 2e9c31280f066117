"""Change detection between consecutive deliveries of a yearly file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxwatch.functions.numbers import sums
from paxwatch.operators.cleaning import traffic_master
from paxwatch.operators.ordering import with_row_number_and_lead
from paxwatch.schemas import ROUTE_MONTH
from paxwatch.sources.deliveries import (
    accepted_deliveries,
    parse_delivery_records,
    unclosed_quotes,
)
from paxwatch.sources.intake import report_problems
from paxwatch.storage.scratch import stage

_COMPARED_MEASURES = ("passengers", "direct_flights")


def _pair_changed_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Return an ``old`` and a ``new`` row for each accepted delivery whose content differs from the previous one."""
    versions_df = accepted_deliveries(deliveries_df).select(
        "file_path", "delivered_at", "file_id", F.sha2("content", 256).alias("digest")
    )
    lead_columns = {"later_file_id": "file_id", "later_digest": "digest"}
    pairs_df = with_row_number_and_lead(
        versions_df,
        "issue_no",
        ["delivered_at", "file_id"],
        ["file_path"],
        lead_columns,
    )
    file_id_by_side = F.create_map(
        F.lit("old"), "file_id", F.lit("new"), "later_file_id"
    )
    return pairs_df.filter(F.col("digest") != F.col("later_digest")).select(
        "later_file_id",
        F.col("file_id").alias("previous_file_id"),
        F.explode(file_id_by_side).alias("side", "file_id"),
    )


def redelivery_diff(
    deliveries_df: DataFrame, tolerance: float = 1e-6, report_dir: str | None = None
) -> DataFrame:
    """Return the route months added, removed or changed by each redelivery. Files that never changed are not parsed.

    An unclosed quote makes the records after it look removed, so such files are listed by ``report_problems``.
    """
    report_problems(unclosed_quotes(deliveries_df), report_dir)
    pairs_df = stage(_pair_changed_deliveries(deliveries_df), "reissues")
    records_df = traffic_master(
        parse_delivery_records(deliveries_df.join(pairs_df, "file_id", "left_semi"))
    )
    totals_df = records_df.groupBy("file_id", *ROUTE_MONTH).agg(
        *sums(*_COMPARED_MEASURES)
    )
    aggregates = {
        f"{side}_{name}": F.sum(F.when(F.col("side") == side, F.col(name)))
        for name in _COMPARED_MEASURES
        for side in ("old", "new")
    }
    pivoted_df = (
        totals_df.join(pairs_df, "file_id")
        .groupBy(
            F.col("later_file_id").alias("file_id"), "previous_file_id", *ROUTE_MONTH
        )
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
    )
    max_abs_change = F.greatest(
        *(
            F.abs(F.col(f"new_{name}") - F.col(f"old_{name}"))
            for name in _COMPARED_MEASURES
        )
    )
    change_type = (
        F.when(F.col("old_passengers").isNull(), "added")
        .when(F.col("new_passengers").isNull(), "removed")
        .when(max_abs_change > tolerance, "changed")
    )
    return pivoted_df.select(
        "file_id",
        "previous_file_id",
        *ROUTE_MONTH,
        change_type.alias("difference"),
        *aggregates,
    ).dropna(subset="difference")
