"""Entry points that run the models on a data directory. Fitted models and metrics go to new shared scratch paths."""

from pyspark.sql import DataFrame, SparkSession

from paxwatch.analytics.queries import seasonal_profile
from paxwatch.analytics.verdicts import load_verdicts
from paxwatch.models import (
    anomalies,
    change_bands,
    clusters,
    forecast,
    imputation,
    incidents,
    level_breaks,
    smoothing,
    traffic_index,
)
from paxwatch.operators.folder_tables import master
from paxwatch.operators.queries import destination_monitor, route_series
from paxwatch.schemas import ROUTE_MONTH
from paxwatch.storage.scratch import new_scratch_path


def like_for_like_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's monthly traffic index, controlling for routes that open, close or have missing months."""
    return traffic_index.like_for_like_index(route_series(spark, data_dir))


def clipped_change_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and standard deviation of each segment's year-over-year growth, excluding outliers."""
    return change_bands.clipped_change_bands(destination_monitor(spark, data_dir))


def smoothed_route_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a smoothed expected value for every route month."""
    return smoothing.smoothed_route_baseline(route_series(spark, data_dir))


def route_level_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each route's history at persistent level shifts."""
    return level_breaks.detect_level_breaks(route_series(spark, data_dir))


def passenger_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest on the last twelve months, returning forecasts alongside actuals and prior-year values."""
    return forecast.passenger_forecast(
        route_series(spark, data_dir), new_scratch_path(spark, "forecast")
    )


def passenger_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the twelve months after the latest month in the data."""
    return forecast.passenger_outlook(
        route_series(spark, data_dir), new_scratch_path(spark, "outlook")
    )


def incident_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each recent route month is a real incident."""
    routes = route_series(spark, data_dir)
    return incidents.incident_classifier(
        routes, load_verdicts(spark, data_dir), new_scratch_path(spark, "incidents")
    )


def route_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an anomaly score per monitored route month. Verdicts are joined for validation and do not affect scores."""
    scores = anomalies.route_anomaly_scores(route_series(spark, data_dir))
    labelled = scores.join(load_verdicts(spark, data_dir), list(ROUTE_MONTH), "left")
    return labelled.select(*ROUTE_MONTH, "passengers", "verdict", "anomaly_score")


def seasonal_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group routes into four clusters by seasonal profile."""
    return clusters.seasonal_clusters(
        seasonal_profile(spark, data_dir), new_scratch_path(spark, "clusters")
    )


def missing_passenger_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute passengers for records whose count is missing or unparseable."""
    return imputation.estimate_missing_passengers(
        master(spark, data_dir), new_scratch_path(spark, "estimates")
    )
