"""Traffic distribution and trends: top movers, rankings, subtotals, active destinations and concentration."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paxwatch.functions.numbers import or_zero, sum_where, sums
from paxwatch.operators.condensing import record_count
from paxwatch.operators.ordering import (
    top_k_per_group,
    with_row_number,
    with_running_total,
)
from paxwatch.schemas import MEASURES, ROUTE
from paxwatch.storage.scratch import broadcast_if_small


def _sum_passengers_by(master: DataFrame, *keys: str) -> DataFrame:
    return master.groupBy(*keys).agg(*sums("passengers"))


def _with_prior_year(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return current and prior-year passengers per key and month, with null where either period has no row.

    Each row is also emitted with its date shifted forward 12 months, giving a full outer join in a single scan.
    """
    passengers = F.col("passengers")
    null_double = F.lit(None).cast("double")
    current_row = F.struct(
        "date", passengers, null_double.alias("passengers_last_year")
    )
    shifted_row = F.struct(
        F.add_months("date", 12).alias("date"),
        null_double.alias("passengers"),
        passengers.alias("passengers_last_year"),
    )
    exploded = totals.select(*keys, F.inline(F.array(current_row, shifted_row)))
    return exploded.groupBy("date", *keys).agg(
        *sums("passengers", "passengers_last_year")
    )


def top_movers(master: DataFrame, k: int = 10) -> DataFrame:
    """Return each month's top ``k`` destinations by year-over-year passenger gain and top ``k`` by loss."""
    months = master.select("date").distinct().withColumn("passengers", F.lit(0.0))
    comparable_months = _with_prior_year(months, []).dropna().select("date")
    yoy_totals = _with_prior_year(
        _sum_passengers_by(master, "date", "destination"), ["destination"]
    ).fillna(0)
    change = F.col("passengers") - F.col("passengers_last_year")
    movers = yoy_totals.filter(change != 0).withColumns(
        {
            "direction": F.when(change > 0, "up").otherwise("down"),
            "passenger_change": change,
        }
    )
    ranked = top_k_per_group(
        movers,
        "place",
        [F.abs("passenger_change").desc(), "destination"],
        ["date", "direction"],
        k,
    )
    # Safe to broadcast: at most one row per calendar month.
    return ranked.join(F.broadcast(comparable_months), "date").select(
        "date",
        "direction",
        "place",
        "destination",
        "passengers",
        "passengers_last_year",
        "passenger_change",
    )


def growth_bridge(routes: DataFrame) -> DataFrame:
    """Break down each segment's year-over-year change into opened, closed, growing and shrinking routes."""
    current = F.col("passengers")
    prior = F.col("passengers_last_year")
    bridge = (
        _with_prior_year(routes, ROUTE)
        .groupBy("date", "segment_label")
        .agg(
            *sums("passengers", "passengers_last_year"),
            sum_where(prior.isNull(), current).alias("opened"),
            sum_where(current.isNull(), -prior).alias("closed"),
            sum_where(current > prior, current - prior).alias("grown"),
            sum_where(current < prior, current - prior).alias("shrunk"),
        )
    )
    return bridge.dropna(subset=["passengers", "passengers_last_year"])


def traffic_subtotals(master: DataFrame) -> DataFrame:
    """Aggregate traffic, freight and exact destination counts over a cube of year, segment and continent.

    A null dimension means "all". Pre-aggregating by destination avoids expanding every record in the cube.
    """
    dimensions = ("year", "segment_label", "destination_continent")
    destination_totals = master.groupBy(*dimensions, "destination").agg(
        record_count(master).alias("records"),
        *sums(*MEASURES),
        F.sum(or_zero("lsn_frp")).alias("freight"),
    )
    return destination_totals.cube(*dimensions).agg(
        *sums("records", *MEASURES, "freight"),
        F.count_distinct("destination").alias("destinations"),
    )


def annual_destination_ranking(master: DataFrame) -> DataFrame:
    """Rank destinations by annual passengers, with market share and prior-year rank. Ties share a rank."""
    totals = _sum_passengers_by(master, "year", "destination")
    ranked = with_row_number(
        totals, "place", [F.desc("passengers"), "destination"], ["year"]
    )
    rank_groups = ranked.groupBy("year", "passengers").agg(
        F.min("place").alias("shared_place"), F.count("*").alias("tied")
    )
    ties = broadcast_if_small(rank_groups.filter(F.col("tied") > 1))
    rank = F.coalesce("shared_place", "place")
    annual_totals = ranked.groupBy("year").agg(
        F.sum("passengers").alias("year_passengers")
    )
    prior_year_window = (
        Window.partitionBy("destination").orderBy("year").rangeBetween(-1, -1)
    )
    # The annual totals are safe to broadcast: one row per year.
    return (
        ranked.join(ties, ["year", "passengers"], "left")
        .join(F.broadcast(annual_totals), "year")
        .select(
            "year",
            "destination",
            "passengers",
            rank.alias("traffic_rank"),
            F.try_divide("passengers", "year_passengers").alias("share"),
            F.max(rank).over(prior_year_window).alias("previous_rank"),
        )
    )


def active_destinations(master: DataFrame, window_months: int = 12) -> DataFrame:
    """Count active destinations per month and segment: current, over the last ``window_months``, and first-time.

    Each active month emits an entry event for its destination, and an exit event when it leaves the window or at
    the next active month, whichever comes first. The running sum of entries minus exits gives the exact rolling
    distinct count without collecting sets of destinations.
    """
    totals = _sum_passengers_by(master, "segment_label", "destination", "date")
    is_active = F.col("passengers") > 0
    activity_window = Window.partitionBy(
        "destination", "segment_label", is_active
    ).orderBy("date")
    intervals = totals.select(
        "segment_label",
        "date",
        is_active.alias("active"),
        (is_active & F.lag("date").over(activity_window).isNull()).alias("is_first"),
        F.when(
            is_active,
            F.least(
                F.lead("date").over(activity_window),
                F.add_months("date", window_months),
            ),
        ).alias("exit_date"),
    )
    events = intervals.select(
        "segment_label",
        "active",
        "is_first",
        F.posexplode(F.array("date", "exit_date")).alias("kind", "date"),
    )
    is_report = F.col("kind") == 0
    monthly_counts = (
        events.dropna(subset="date")
        .groupBy("date", "segment_label")
        .agg(
            F.count_if(is_report).alias("reported"),
            F.count_if(is_report & F.col("active")).alias("active_now"),
            F.count_if(is_report & F.col("is_first")).alias("first_time"),
            F.count_if(~is_report).alias("exits"),
        )
    )
    rolling_count = F.sum(F.col("active_now") - F.col("exits")).over(
        Window.partitionBy("segment_label").orderBy("date")
    )
    reported_months = monthly_counts.withColumn("active_12m", rolling_count).filter(
        F.col("reported") > 0
    )
    return reported_months.select(
        "date", "segment_label", "active_now", "active_12m", "first_time"
    )


def destination_concentration(master: DataFrame) -> DataFrame:
    """Return the top share, Herfindahl index and destination count covering 80% of passengers per year and origin."""
    group_keys = ["year", "origin_zone"]
    passengers = F.col("passengers")
    total = F.col("group_total")
    totals = _sum_passengers_by(master, *group_keys, "destination").filter(
        passengers > 0
    )
    ranked = with_running_total(
        totals, "passengers", [passengers.desc(), "destination"], group_keys
    )
    share = passengers / total
    return ranked.groupBy(*group_keys).agg(
        F.count("*").alias("destinations"),
        F.max(total).alias("passengers"),
        F.max(share).alias("top_share"),
        F.sum(share * share).alias("concentration"),
        F.count_if(5 * (F.col("running_total") - passengers) < 4 * total).alias(
            "destinations_for_80pct"
        ),
    )
