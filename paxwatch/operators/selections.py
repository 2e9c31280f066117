"""Dashboard tables precomputed for every segment selection, so the page only has to filter them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paxwatch.operators import reports
from paxwatch.operators.ordering import top_k_per_group, with_row_number
from paxwatch.storage.scratch import broadcast_if_small

# Label of the selection that includes all segments.
ALL_SEGMENTS = "Tous"

SELECTION_KEY = ("option_no", "selection")


def build_selection_members(monthly: DataFrame) -> DataFrame:
    """Return one row per selection and member segment, with the selection's latest ``date``.

    Option 0 includes all segments; the others include one each. Each segment thus appears in exactly two rows, so
    joining a table to this one at most doubles its row count. Only ``segment_label`` and ``date`` are read.
    """
    # A single-partition window is safe here: it receives only one row per segment.
    latest_dates = monthly.groupBy("segment_label").agg(F.max("date").alias("date"))
    global_window = Window.partitionBy(F.lit(0))
    numbered = latest_dates.withColumns(
        {
            "option_no": F.row_number().over(global_window.orderBy("segment_label")),
            "last": F.max("date").over(global_window),
        }
    )
    segment_option = F.struct(
        "option_no", F.col("segment_label").alias("selection"), "date"
    )
    all_segments_option = F.struct(
        F.lit(0).alias("option_no"),
        F.lit(ALL_SEGMENTS).alias("selection"),
        F.col("last").alias("date"),
    )
    return numbered.select(
        "segment_label", F.inline(F.array(all_segments_option, segment_option))
    )


def materialize_selection_members(monthly: DataFrame) -> DataFrame:
    """Materialize :func:`build_selection_members` for reuse across joins."""
    return broadcast_if_small(build_selection_members(monthly))


def _join_all_months(df: DataFrame, members: DataFrame) -> DataFrame:
    return df.join(members.drop("date"), "segment_label")


def _join_latest_month(df: DataFrame, members: DataFrame) -> DataFrame:
    return df.join(members, ["segment_label", "date"])


def selection_kpis(
    members: DataFrame, monthly: DataFrame, monitor: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Compute the KPIs for each selection."""
    return reports.compute_kpis(
        _join_latest_month(monthly, members),
        _join_latest_month(monitor, members),
        _join_all_months(alerts, members),
        SELECTION_KEY,
    )


def selection_trends(members: DataFrame, monthly: DataFrame) -> DataFrame:
    """Return monthly passenger totals per selection and segment."""
    return _join_all_months(monthly, members).select(
        *SELECTION_KEY, "segment_label", "date", "passengers"
    )


def top_routes_per_selection(
    members: DataFrame, totals: DataFrame, k: int = reports.TOP_DESTINATIONS
) -> DataFrame:
    """Return the top ``k`` route totals by passengers in each selection's latest month, with the rank in ``place``."""
    return top_k_per_group(
        _join_latest_month(totals, members),
        "place",
        reports.destination_rank_order(),
        ["option_no"],
        k,
    )


def selection_top_destinations(
    members: DataFrame, monitor: DataFrame, k: int = reports.TOP_DESTINATIONS
) -> DataFrame:
    """Return the top ``k`` monitor rows by passengers in each selection's latest month."""
    return top_routes_per_selection(members, monitor, k).select(
        *SELECTION_KEY,
        "place",
        "date",
        "segment_label",
        "origin_zone",
        "destination",
        "destination_continent",
        "passengers",
        "passengers_yoy_pct",
    )


def selection_alerts(members: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return all alerts for each selection, ranked by passengers descending."""
    joined = _join_all_months(alerts.select(*reports.ALERT_TABLE_COLUMNS), members)
    ranked = with_row_number(
        joined, "place", reports.alert_table_order(), ["option_no"]
    )
    return ranked.select(*SELECTION_KEY, "place", *reports.ALERT_TABLE_COLUMNS)
