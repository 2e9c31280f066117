"""Approximate aggregations using mergeable sketches of bounded size."""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxwatch.functions.numbers import is_finite, sums
from paxwatch.operators.condensing import record_count
from paxwatch.storage.scratch import checkpoint

_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
_WEIGHTS_SCHEMA = pa.schema(
    [("destination", pa.string()), ("passengers", pa.float64())]
)
_MONITOR_METRICS = ["passengers", "passengers_yoy_pct", "rolling_gap_pct"]


def destination_sketches(master: DataFrame, precision: int = 14) -> DataFrame:
    """Build a HyperLogLog sketch of destinations for each segment and month.

    A sketch takes ``2 ** precision`` bytes; the default has a standard error under 1%. Names are hashed first
    because the sketch ignores empty strings.
    """
    return master.groupBy("segment_label", "date").agg(
        record_count(master).alias("records"),
        F.hll_sketch_agg(F.xxhash64("destination"), precision).alias("sketch"),
    )


def distinct_destinations_by_period(sketches: DataFrame) -> DataFrame:
    """Merge the monthly sketches to estimate distinct destinations per quarter, per year and overall."""
    year = F.date_format("date", "yyyy")
    periods = F.array(
        F.concat(year, F.lit("-Q"), F.quarter("date")), year, F.lit("all")
    )
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("segment_label", "period")
        .agg(
            *sums("records"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
                "destinations_estimate"
            )
        )
    )


def monitor_quantiles(monitor: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate monthly quantiles of route volume, YoY growth and rolling-mean gap, within ``1 / accuracy`` in rank."""
    values = monitor.unpivot("date", _MONITOR_METRICS, "metric", "value").filter(
        is_finite(F.col("value"))
    )
    quantiles = F.percentile_approx("value", list(_QUANTILES.values()), accuracy)
    return values.groupBy("date", "metric").agg(
        F.count("*").alias("value_count"),
        *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES))
    )


def _prune_counters(weights: pa.Table, max_counters: int) -> pa.Table:
    """Sum weights by destination, then decrement all totals equally so at most ``max_counters`` remain positive."""
    totals = weights.group_by("destination", use_threads=False).aggregate(
        [("passengers", "sum")]
    )
    passengers = totals["passengers_sum"].to_numpy()
    if len(passengers) > max_counters:
        passengers = (
            passengers - np.partition(passengers, -max_counters - 1)[-max_counters - 1]
        )
    return pa.table(
        {"destination": totals["destination"], "passengers": passengers}
    ).filter(passengers > 0)


def _summarise_partition(
    batches: Iterator[pa.RecordBatch], max_counters: int
) -> Iterator[pa.RecordBatch]:
    """Yield a weighted Misra-Gries summary per year for one partition (Agarwal et al., Mergeable Summaries).

    Each year's exact total is emitted as an extra row with a null destination.
    """
    summaries = defaultdict(_WEIGHTS_SCHEMA.empty_table)
    totals = defaultdict(float)
    for batch in batches:
        for year in batch["year"].unique():
            weights = (
                pa.table(batch.filter(pc.equal(batch["year"], year)))
                .select(_WEIGHTS_SCHEMA.names)
                .cast(_WEIGHTS_SCHEMA)
            )
            totals[year] += pc.sum(weights["passengers"]).as_py()
            summaries[year] = _prune_counters(
                pa.concat_tables([summaries[year], weights]), max_counters
            )
    for year, summary in summaries.items():
        with_total = pa.concat_tables(
            [summary, pa.table([[None], [totals[year]]], schema=_WEIGHTS_SCHEMA)]
        )
        yield from with_total.add_column(
            0, "year", pa.repeat(year, len(with_total))
        ).to_batches()


def heavy_destinations(master: DataFrame, share: float = 0.002) -> DataFrame:
    """Find yearly heavy hitters: all destinations with at least ``share`` of passengers, and none below ``share / 2``.

    Estimates never overcount, and undercount by at most ``share / 4`` of the year's total. Each task keeps
    ``4 / share`` counters per year, and only those are shuffled.
    """
    max_counters = math.ceil(4 / share)
    traffic = master.filter(F.col("passengers") > 0).select(
        "year", "destination", "passengers"
    )
    summaries = traffic.mapInArrow(
        lambda batches: _summarise_partition(batches, max_counters),
        "year int, destination string, passengers double",
    )
    merged = checkpoint(
        summaries.groupBy("year", "destination").agg(*sums("passengers"))
    )
    is_total = F.col("destination").isNull()
    yearly_totals = merged.filter(is_total).select(
        "year", F.col("passengers").alias("year_passengers")
    )
    # Safe to broadcast: there is only one row per year.
    candidates = merged.filter(~is_total).join(F.broadcast(yearly_totals), "year")
    # Midpoint between the lowest estimate for a destination that must be included and the highest for one that must
    # be excluded.
    threshold = (0.75 * share + 0.5 * share) / 2
    return candidates.filter(
        F.col("passengers") >= threshold * F.col("year_passengers")
    ).select(
        "year",
        "destination",
        "year_passengers",
        F.col("passengers").alias("passengers_estimate"),
    )
