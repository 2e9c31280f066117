"""Tests for fitted models: holdout accuracy and absence of data leakage."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from paxwatch.analytics.queries import seasonal_profile
from paxwatch.analytics.routes import seasonal_profile as profile_of
from paxwatch.analytics.verdicts import load_verdicts
from paxwatch.models import (
    anomalies,
    clusters,
    forecast,
    imputation,
    incidents,
    queries,
)
from paxwatch.models.evaluation import read_evaluation
from paxwatch.operators.cleaning import traffic_master
from paxwatch.operators.folder_tables import master
from paxwatch.operators.queries import calendar_monitor, route_series
from paxwatch.schemas import ROUTE, ROUTE_MONTH
from tests.builders import column, history, month, record, routes_table, table
from tests.comparing import assert_same_rows


def pairwise_auc(scored_df, score_col):
    labeled_pdf = scored_df.dropna(subset="verdict").toPandas()
    pos_scores, neg_scores = (
        labeled_pdf.loc[labeled_pdf["verdict"] == label, score_col].to_numpy()
        for label in (True, False)
    )
    assert min(len(pos_scores), len(neg_scores)) >= 100
    return (np.sign(pos_scores[:, None] - neg_scores) + 1).mean() / 2


def triple_passengers_after(routes_df, cutoff):
    passengers = F.col("passengers")
    return routes_df.withColumn(
        "passengers",
        F.when(F.col("date") > cutoff, 3 * passengers + 1).otherwise(passengers),
    )


# The 2020 traffic drop cannot be predicted from earlier data, so it dominates both errors over that full year.
@pytest.mark.parametrize(
    ("end", "bound"),
    [("2020-04", 0.95), ("2020-12", 0.97), ("2022-12", 0.95), ("9999-12", 0.95)],
)
def test_forecast_outperforms_seasonal_naive_baseline(
    spark, medium_dir, tmp_path, end, bound
):
    routes_df = route_series(spark, medium_dir).where(f"date <= '{end}-01'")
    backtest_pdf = forecast.passenger_forecast(routes_df, tmp_path).toPandas()
    log_volumes = np.log1p(
        backtest_pdf[["passengers", "naive_passengers", "forecast_passengers"]].clip(
            lower=0
        )
    )
    _, naive_error, forecast_error = (
        log_volumes.sub(log_volumes["passengers"], axis=0).abs().mean()
    )
    assert len(backtest_pdf) >= 1000 and forecast_error <= bound * naive_error
    expected = {
        "rows": len(backtest_pdf),
        "forecast_error": forecast_error,
        "naive_error": naive_error,
    }
    assert read_evaluation(spark, tmp_path) == pytest.approx(expected)


def test_forecast_covers_holdout_year_without_leakage(spark, awkward_dir, tmp_path):
    routes_df = route_series(spark, awkward_dir)
    forecasts_df = queries.passenger_forecast(spark, awkward_dir)
    naive_col = F.col("passengers").alias("naive_passengers")
    prior_year_df = routes_df.select(
        F.add_months("date", 12).alias("date"), *ROUTE, naive_col
    )
    holdout_df = (
        routes_df.where("year(date) = 2025")
        .select(*ROUTE_MONTH, "passengers")
        .join(prior_year_df, list(ROUTE_MONTH))
    )
    assert_same_rows(forecasts_df.drop("forecast_passengers"), holdout_df)
    assert all(
        0 <= value < np.inf for value in column(forecasts_df, "forecast_passengers")
    )
    perturbed_df = forecast.passenger_forecast(
        triple_passengers_after(routes_df, "2024-12-01"), tmp_path
    )
    assert_same_rows(perturbed_df.drop("passengers"), forecasts_df.drop("passengers"))


def test_prior_year_outlook_matches_backtest_forecast(spark, small_dir, tmp_path):
    routes_df = route_series(spark, small_dir)
    train_df = routes_df.where(
        F.add_months("date", 12) <= routes_df.agg(F.max("date")).first()[0]
    )
    backtest_df = queries.passenger_forecast(spark, small_dir).drop("passengers")
    outlook_df = forecast.passenger_outlook(train_df, tmp_path)
    assert_same_rows(
        outlook_df.join(backtest_df, list(ROUTE_MONTH), "left_semi"), backtest_df
    )


def test_outlook_covers_twelve_months_for_routes_active_in_last_year(spark, tmp_path):
    series = {
        "patchy": [500, None] * 12,
        "new": [None] * 23 + [80],
        "closed": [300] * 12,
    }
    outlook_df = forecast.passenger_outlook(routes_table(spark, series), tmp_path)
    expected = [
        (month(24 + n), "patchy", None if n % 2 else 500.0, 500.0) for n in range(12)
    ]
    expected += [
        (month(24 + n), "new", 80.0 if n == 11 else None, 80.0) for n in range(12)
    ]
    assert_same_rows(outlook_df.drop("segment_label", "origin_zone"), expected)


def test_forecast_falls_back_to_route_level_with_insufficient_history(spark, tmp_path):
    routes_df = routes_table(spark, {"steady": [500] * 13, "idle": [0] * 13})
    forecasts_df = forecast.passenger_forecast(routes_df, tmp_path).select(
        "destination", "forecast_passengers"
    )
    assert_same_rows(forecasts_df, [("steady", 500.0), ("idle", 0.0)])


def test_forecast_is_zero_for_seasonal_closure_but_not_one_off_outage(spark, tmp_path):
    routes_df = routes_table(
        spark,
        {
            "seasonal": ([0] + [500] * 11) * 3 + [0],
            "outage": [500] * 24 + [0] + [500] * 12,
        },
    )
    january_df = forecast.passenger_forecast(routes_df, tmp_path).where(
        F.col("date") == month(36)
    )
    assert_same_rows(
        january_df.select("destination", "forecast_passengers"),
        [("seasonal", 0.0), ("outage", 500.0)],
    )


def test_classifier_meets_holdout_auc_threshold(spark, medium_dir, tmp_path):
    scored_df = incidents.incident_classifier(
        route_series(spark, medium_dir), load_verdicts(spark, medium_dir), tmp_path
    )
    auc = pairwise_auc(scored_df, "incident_probability")
    assert auc >= 0.8 and read_evaluation(spark, tmp_path)[
        "area_under_roc"
    ] == pytest.approx(auc)


def test_classifier_has_no_leakage_from_future_traffic_or_holdout_labels(
    spark, awkward_dir, tmp_path
):
    scored_df = queries.incident_classifier(spark, awkward_dir)
    monitor_df = calendar_monitor(spark, awkward_dir).where("year(date) >= 2024")
    assert_same_rows(
        scored_df.select(*ROUTE_MONTH, "alert_level"),
        monitor_df.select(*ROUTE_MONTH, "alert_level"),
    )

    flipped_labels_df = load_verdicts(spark, awkward_dir).withColumn(
        "verdict", F.expr("verdict = (year(date) < 2024)")
    )
    routes_df = triple_passengers_after(route_series(spark, awkward_dir), "2024-06-01")
    perturbed_df = incidents.incident_classifier(routes_df, flipped_labels_df, tmp_path)
    assert_same_rows(
        *(
            df.where("date <= '2024-06-01'").drop("verdict")
            for df in (perturbed_df, scored_df)
        )
    )


def test_classifier_handles_empty_labels(spark, small_dir, tmp_path):
    routes_df = routes_table(spark, {"a": [100] * 20 + [900]}, "202301")
    scored_df = incidents.incident_classifier(
        routes_df, load_verdicts(spark, small_dir).limit(0), tmp_path
    )
    *baseline_probs, spike_prob = column(
        scored_df.orderBy("date"), "incident_probability"
    )
    assert 0 <= max(baseline_probs) < spike_prob <= 1


def test_anomaly_scores_meet_auc_threshold(spark, medium_dir):
    assert (
        pairwise_auc(queries.route_anomaly_scores(spark, medium_dir), "anomaly_score")
        >= 0.8
    )


def test_every_monitor_row_has_finite_anomaly_score(spark, awkward_dir):
    scored_df = queries.route_anomaly_scores(spark, awkward_dir)
    compare_cols = [*ROUTE_MONTH, "passengers"]
    assert_same_rows(
        scored_df.select(compare_cols),
        calendar_monitor(spark, awkward_dir).select(compare_cols),
    )
    assert all(0 <= score < np.inf for score in column(scored_df, "anomaly_score"))


def test_route_specific_drop_scores_higher_than_seasonality_and_market_wide_drop(spark):
    baseline = [
        1000 * (3 if offset % 12 == 6 else 1) * (0.2 if 14 <= offset < 20 else 1)
        for offset in range(60)
    ]
    halved = [
        value / 2 if offset == 40 else value for offset, value in enumerate(baseline)
    ]
    routes_df = routes_table(
        spark, {"halved": halved} | {str(route_no): baseline for route_no in range(20)}
    )
    first, second = (
        anomalies.route_anomaly_scores(routes_df)
        .orderBy(F.desc("anomaly_score"))
        .take(2)
    )
    assert (first.destination, first.date) == (
        "halved",
        month(40),
    ) and first.anomaly_score > 5 * second.anomaly_score


def test_clusters_have_low_inertia_and_assign_routes_to_nearest_centroid(
    spark, medium_dir, tmp_path
):
    profile_df = seasonal_profile(spark, medium_dir)
    routes_pdf = (
        clusters.seasonal_clusters(profile_df, tmp_path)
        .toPandas()
        .set_index(list(ROUTE))
        .sort_index()
    )
    features = (
        profile_df.where("full_years >= 3")
        .toPandas()
        .pivot(index=list(ROUTE), columns="month")["seasonal_index"]
    )
    assert (
        routes_pdf.index.equals(features.index)
        and routes_pdf["peak_month"].eq(features.idxmax(axis=1)).all()
    )

    centroids = features.groupby(routes_pdf["cluster_no"]).mean()
    saved_centroids_df = spark.read.parquet(str(tmp_path / "centres")).orderBy(
        "cluster_no"
    )
    assert list(centroids.index) == [0, 1, 2, 3] and np.allclose(
        column(saved_centroids_df, "centre"), centroids
    )
    min_distances = np.linalg.norm(
        features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).min(axis=1)
    assert np.allclose(routes_pdf["distance"], min_distances)
    assert (min_distances**2).sum() <= (
        (features - features.mean()) ** 2
    ).to_numpy().sum() / 2


@pytest.mark.parametrize("shapes", [0, 1, 3])
def test_cluster_count_is_capped_by_distinct_profiles(spark, tmp_path, shapes):
    series = {
        f"peak {peak}, size {size}": [
            size * (2 if offset % 12 == peak else 1) for offset in range(36)
        ]
        for peak in range(shapes)
        for size in (1, 2)
    }
    clustered_df = clusters.seasonal_clusters(
        profile_of(routes_table(spark, series)), tmp_path
    )
    assert sorted(column(clustered_df, "cluster_no")) == sorted([*range(shapes)] * 2)


@pytest.mark.parametrize("flat_routes", [1, 120])
def test_four_unevenly_spaced_profiles_produce_four_clusters(
    spark, tmp_path, flat_routes
):
    annual_patterns = {
        "nearly flat": [1010] + [1000] * 11,
        "peaked": [1000] * 11 + [1300],
        "one month": [1000] + [0] * 11,
    }
    annual_patterns |= {
        f"flat {route_no}": [1000] * 12 for route_no in range(flat_routes)
    }
    profile_df = profile_of(
        routes_table(
            spark, {name: pattern * 3 for name, pattern in annual_patterns.items()}
        )
    )
    assert set(
        column(clusters.seasonal_clusters(profile_df, tmp_path), "cluster_no")
    ) == {0, 1, 2, 3}


@pytest.mark.parametrize(
    "records",
    [
        history(
            (1200 if offset % 12 == 7 else 1000) * (0.5 if offset > 60 else 1)
            for offset in range(68)
        ),
        history([600] * 82 + [60, 600]),
        history([300] * 60, lsn_cie="OLD")
        + history([None] * 60 + [600] * 24, lsn_cie="NEW"),
    ],
    ids=["season and lasting fall", "one freak month", "change of carrier"],
)
def test_imputation_tracks_level_shifts_and_ignores_outliers(spark, tmp_path, records):
    estimate = imputation.estimate_missing_passengers(
        traffic_master(table(spark, records)), tmp_path
    ).first()
    assert estimate.estimated_passengers == pytest.approx(600, rel=0.03)


def test_imputed_values_are_finite_with_extreme_inputs(spark, tmp_path):
    master_df = traffic_master(
        table(
            spark,
            [record(pax="1e308")] * 2 + [record("202402"), record(pax=None, lsn_2="B")],
        )
    )
    estimates = column(
        imputation.estimate_missing_passengers(master_df, tmp_path),
        "estimated_passengers",
    )
    assert len(estimates) == 2 and np.isfinite(estimates).all()


# The April 2020 traffic drop was four times the largest earlier drop, and many records have only a few flights.
@pytest.mark.parametrize(
    ("end", "bound"),
    [("202004", 0.2), ("202012", 0.1), ("202212", 0.1), ("999912", 0.1)],
)
def test_imputation_error_is_within_tolerance_on_latest_month(
    spark, medium_dir, tmp_path, end, bound
):
    master_df = master(spark, medium_dir).where(F.col("anmois") <= end)
    estimates_pdf = imputation.estimate_missing_passengers(
        master_df, tmp_path
    ).toPandas()
    errors = (
        (estimates_pdf["estimated_passengers"] / estimates_pdf["known_passengers"] - 1)
        .abs()
        .dropna()
    )
    assert (
        len(errors) >= 100
        and errors.median() <= bound
        and estimates_pdf["estimated_passengers"].between(0, 1e12).all()
    )
    assert read_evaluation(spark, tmp_path)["median_relative_error"] == pytest.approx(
        errors.median(), rel=0.05
    )


def test_imputation_falls_back_from_carrier_to_route_to_all_routes(spark, tmp_path):
    train_records = [
        record(pax=1000, lsn_cie="A"),
        record(pax=2000),
        record(pax=6000, lsn_2="OTHER"),
    ]
    missing_pax_records = [
        record(pax="n.d."),
        record(pax=None, lsn_cie="NEW"),
        record(pax=None, lsn_2="NEW"),
    ]
    other_records = [
        record("202402", 999_999, lsn_cie="A"),
        record(pax=None, lsn_drt="0"),
        record("202402", 0),
    ]
    master_df = traffic_master(
        table(spark, train_records + missing_pax_records + other_records)
    )
    estimates_df = imputation.estimate_missing_passengers(master_df, tmp_path)
    expected = [
        ("missing", 2000.0),
        ("missing", 1500.0),
        ("missing", 3000.0),
        ("holdout", 1000.0),
    ]
    assert_same_rows(estimates_df.select("kind", "estimated_passengers"), expected)
