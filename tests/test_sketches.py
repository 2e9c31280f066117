"""Check that approximate results stay within their documented error bounds."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from paxwatch.analytics import queries, sketches
from paxwatch.operators.folder_tables import master
from paxwatch.operators.queries import destination_monitor
from tests.builders import table


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_destinations_per_period(spark, data_dir):
    master_pdf = (
        master(spark, data_dir)
        .select("segment_label", "year", "month", "destination")
        .toPandas()
    )
    year = master_pdf["year"].map("{:04d}".format)
    periods = [year + "-Q" + ((master_pdf["month"] + 2) // 3).astype(str), year, "all"]
    groups = pd.concat(master_pdf.assign(period=period) for period in periods).groupby(
        ["segment_label", "period"]
    )
    estimated = (
        queries.approx_distinct_destinations(spark, data_dir)
        .toPandas()
        .set_index(groups.keys)
        .sort_index()
    )
    exact_counts = groups["destination"].nunique()
    assert estimated["records"].to_dict() == groups.size().to_dict()
    assert (
        (estimated["destinations_estimate"] - exact_counts).abs()
        <= np.maximum(0.05 * exact_counts, 2)
    ).all()


def test_sketches_stay_small_and_merge_without_double_counting(spark):
    row_id = F.col("id")
    traffic_df = spark.range(600_000).select(
        F.lit("International").alias("segment_label"),
        F.make_date(F.lit(2024), row_id % 3 + 1, F.lit(1)).alias("date"),
        (row_id % 200_000).cast("string").alias("destination"),
    )
    sketches_df = sketches.destination_sketches(traffic_df)
    assert all(
        len(row.sketch) == pytest.approx(2**14, abs=64) for row in sketches_df.collect()
    )
    for row in sketches.distinct_destinations_by_period(sketches_df).collect():
        assert row.destinations_estimate == pytest.approx(200_000, rel=0.05)


def test_quantiles_are_within_rank_error_bound(spark, data_dir):
    metrics = ["passengers", "passengers_yoy_pct", "rolling_gap_pct"]
    metrics_pdf = (
        destination_monitor(spark, data_dir).toPandas().melt("date", metrics, "metric")
    )
    groups = metrics_pdf[np.isfinite(metrics_pdf["value"])].groupby(["date", "metric"])[
        "value"
    ]
    rows = queries.approx_monitor_quantiles(spark, data_dir).collect()
    assert len(rows) == groups.ngroups
    for row in rows:
        sorted_values = np.sort(groups.get_group((row.date, row.metric)))
        assert row.value_count == len(sorted_values) and row.p05 <= row.p50 <= row.p95
        for quantile, value in [(0.05, row.p05), (0.5, row.p50), (0.95, row.p95)]:
            ranks = np.flatnonzero(sorted_values == value) + 1
            assert (
                np.abs(ranks - quantile * len(sorted_values)).min()
                <= 0.01 * len(sorted_values) + 1
            )


def assert_heavy_hitters(result_df, traffic_df, min_share):
    positive_df = traffic_df.where("passengers > 0")
    yearly_totals = dict(positive_df.groupBy("year").sum("passengers").collect())
    destination_totals = (
        positive_df.groupBy("year", "destination").sum("passengers").collect()
    )
    exact_shares = {
        (year, destination): passengers / yearly_totals[year]
        for year, destination, passengers in destination_totals
    }
    rows = result_df.collect()
    result_keys = {row[:2] for row in rows}
    assert len(result_keys) == len(rows) > 0 and result_keys >= {
        key for key, share in exact_shares.items() if share >= min_share
    }
    for row in rows:
        assert (
            row.year_passengers == pytest.approx(yearly_totals[row.year])
            and exact_shares[row[:2]] >= min_share / 2
        )
        assert (
            -1e-12
            <= exact_shares[row[:2]] - row.passengers_estimate / yearly_totals[row.year]
            <= min_share / 4
        )


def test_heavy_destinations(spark, data_dir):
    assert_heavy_hitters(
        queries.approx_heavy_destinations(spark, data_dir),
        master(spark, data_dir),
        0.002,
    )


def test_heavy_destinations_when_cardinality_exceeds_sketch_capacity(spark):
    rng = random.Random(1)
    destinations = [f"\0{int(rng.paretovariate(0.2))}" for _ in range(60_000)]
    rows = [
        (rng.choice([2023, 2024]), destination, rng.uniform(-5, 100))
        for destination in destinations
    ]
    traffic_df = table(
        spark, rows, "year int, destination string, passengers double"
    ).repartition(3)
    assert_heavy_hitters(
        sketches.heavy_destinations(traffic_df, share=0.02), traffic_df, 0.02
    )
