"""Passenger forecasts for each route, up to a year ahead.

The baseline is the route's recent median level plus its median seasonal component, both on the log scale, so a single
outlier month is not carried forward. A linear model trained on several earlier cut-offs corrects the baseline using
the route's trend, its level over the last year and the month's residual from that level. It minimises absolute error
to stay robust to a few extreme drops or spikes.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paxwatch.functions.numbers import log_volume, or_zero
from paxwatch.functions.periods import month_number, month_start
from paxwatch.models.evaluation import report_evaluation
from paxwatch.operators.combining import union_by_name
from paxwatch.operators.partitioning import repartition_by_keys
from paxwatch.operators.series import MONTH_NO, route_window, with_month_no
from paxwatch.schemas import ROUTE, ROUTE_MONTH
from paxwatch.storage import paths
from paxwatch.storage.scratch import checkpoint, checkpoint_with_metrics

_HORIZON = 12
_FEATURE_COUNT = 3
_RECENT_MONTHS = 5
_MIN_MONTHS_FOR_A_YEARLY_MEAN = 9

# Offsets of the training cut-offs, in months before the forecast cut-off.
_TRAINING_LAGS = (12, 18, 24)

# Iteratively reweighted least squares approximates L1 loss by weighting rows by 1 / |error|, with this error floor.
_MIN_ABS_ERROR = 0.05
_REWEIGHTING_ITERATIONS = 3


def _filter_forecast_horizon(routes: DataFrame, cutoff: int) -> DataFrame:
    return routes.filter(month_number("date").between(cutoff + 1, cutoff + _HORIZON))


def _prepare_history(routes: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint the passenger history and return it with its latest month number."""
    history, metrics = checkpoint_with_metrics(
        routes.select(*ROUTE_MONTH, "passengers"), latest=F.max(month_number("date"))
    )
    return history, metrics["latest"] or 0


def _pad_last_year(routes: DataFrame, cutoff: int) -> DataFrame:
    """Return rows up to the cut-off, null-padding the last year's missing months for routes that reported in it."""
    history = repartition_by_keys(
        with_month_no(routes).filter(F.col(MONTH_NO) <= cutoff), *ROUTE
    )
    reported_months = F.collect_list(
        F.when(F.col(MONTH_NO) > cutoff - _HORIZON, F.col(MONTH_NO))
    ).over(route_window())
    missing_months = F.array_except(
        F.sequence(F.lit(cutoff - _HORIZON + 1), F.lit(cutoff)), "reported"
    )
    padding = F.when(
        F.col(MONTH_NO) == F.array_max("reported"), missing_months
    ).otherwise(F.array())
    months = F.posexplode(F.array_prepend(padding, F.col(MONTH_NO))).alias(
        "place", MONTH_NO
    )
    padded = history.withColumn("reported", reported_months).select(
        *ROUTE, "passengers", months
    )
    return padded.withColumn(
        "passengers", F.when(F.col("place") == 0, F.col("passengers"))
    )


def build_forecast_features(routes: DataFrame, cutoff: int) -> DataFrame:
    """Build ``baseline`` and ``features`` for the months after month number ``cutoff``, using only rows up to it.

    Every route that reported in the year up to the cut-off gets all twelve months.
    """
    age = F.col("age")
    log_pax = F.col("flown")
    deseasonalised = F.col("flown") - F.col("season")
    full_route_window = route_window()
    year_window = route_window(F.floor(age / 12))
    same_month_window = route_window(age % 12).orderBy(MONTH_NO)
    all_years_window = same_month_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    detrended = F.when(
        F.count(log_pax).over(year_window) >= _MIN_MONTHS_FOR_A_YEARLY_MEAN,
        log_pax - F.avg(log_pax).over(year_window),
    )
    decomposed = (
        _pad_last_year(routes, cutoff)
        .withColumn("age", cutoff - F.col(MONTH_NO))
        .withColumn(
            "flown", F.when(F.col("passengers") > 0, log_volume(F.col("passengers")))
        )
        .withColumn("above_year", detrended)
        .withColumns(
            {
                "season": or_zero(
                    F.percentile("above_year", 0.5).over(all_years_window)
                ),
                "growth": log_pax - F.lag(log_pax).over(same_month_window),
                "out_of_season": F.count_if(F.col("passengers") <= 0).over(
                    same_month_window.rowsBetween(-1, 0)
                )
                == 2,
            }
        )
        .withColumns(
            {
                "year_level": F.median(F.when(age < _HORIZON, deseasonalised)).over(
                    full_route_window
                ),
                "recent_level": F.median(
                    F.when(age < _RECENT_MONTHS, deseasonalised)
                ).over(full_route_window),
                "trend": F.median("growth").over(full_route_window),
            }
        )
    )
    level = F.coalesce("recent_level", "year_level")
    features = [
        F.col("trend"),
        F.col("year_level") - level,
        deseasonalised - F.col("year_level"),
    ]
    return decomposed.filter(age < _HORIZON).select(
        month_start(F.col(MONTH_NO) + _HORIZON).alias("date"),
        *ROUTE,
        F.col("passengers").alias("naive_passengers"),
        F.when(~F.col("out_of_season"), level + F.col("season")).alias("baseline"),
        F.array(*map(or_zero, features)).alias("features"),
    )


def _build_training_examples(routes: DataFrame, cutoff: int) -> DataFrame:
    examples = build_forecast_features(routes, cutoff).join(
        _filter_forecast_horizon(routes, cutoff), list(ROUTE_MONTH)
    )
    valid_examples = examples.filter(
        (F.col("passengers") > 0) & F.col("baseline").isNotNull()
    )
    return valid_examples.select(
        "features", (log_volume(F.col("passengers")) - F.col("baseline")).alias("label")
    )


def train_forecast_model(routes: DataFrame, cutoff: int, model_dir: str) -> None:
    """Fit and save the model, training on rolling-origin forecasts whose horizons end by the cut-off."""
    examples = union_by_name(
        _build_training_examples(routes, cutoff - lag) for lag in _TRAINING_LAGS
    )
    # Add one synthetic example (zero features, zero correction) so the model can be fitted on a short history.
    prior = routes.sparkSession.range(1, numPartitions=1).select(
        F.lit([0.0] * _FEATURE_COUNT), F.lit(0.0)
    )
    training = checkpoint(examples.union(prior)).withColumn(
        "features", array_to_vector(F.col("features"))
    )
    regression = LinearRegression(
        solver="normal", regParam=1e-3, fitIntercept=False, weightCol="weight"
    )
    weight = 1 / F.greatest(
        F.abs(F.col("label") - F.col("prediction")), F.lit(_MIN_ABS_ERROR)
    )
    predictions = training.withColumn("prediction", F.lit(0.0))
    for _ in range(_REWEIGHTING_ITERATIONS):
        model = regression.fit(
            predictions.withColumn("weight", weight).drop("prediction")
        )
        predictions = model.transform(training)
    model.write().overwrite().save(paths.join(model_dir, "model"))


def forecast_next_year(routes: DataFrame, cutoff: int, model_dir: str) -> DataFrame:
    """Return the saved model's ``forecast_passengers`` and the seasonal naive forecast for the year after the cut-off.

    The forecast is zero for routes with no passengers in the last year, and for calendar months with no passengers
    in both of the last two years.
    """
    model = LinearRegressionModel.load(paths.join(model_dir, "model"))
    features = build_forecast_features(routes, cutoff).withColumn(
        "features", array_to_vector(F.col("features"))
    )
    forecast = F.greatest(F.expm1(F.col("baseline") + F.col("prediction")), F.lit(0.0))
    return model.transform(features).select(
        *ROUTE_MONTH, "naive_passengers", forecast.alias("forecast_passengers")
    )


def passenger_forecast(routes: DataFrame, model_dir: str) -> DataFrame:
    """Hold out the last twelve months, forecast them, and report the model and seasonal naive errors."""
    history, latest_month = _prepare_history(routes)
    cutoff = latest_month - _HORIZON
    train_forecast_model(history, cutoff, model_dir)
    forecasts = forecast_next_year(history, cutoff, model_dir).dropna(
        subset="naive_passengers"
    )
    backtest_results = checkpoint(
        _filter_forecast_horizon(history, cutoff).join(forecasts, list(ROUTE_MONTH))
    )

    def mean_abs_log_error(prefix: str) -> Column:
        return F.avg(
            F.abs(
                log_volume(F.col(f"{prefix}_passengers"))
                - log_volume(F.col("passengers"))
            )
        )

    errors = [
        mean_abs_log_error(prefix).alias(f"{prefix}_error")
        for prefix in ("forecast", "naive")
    ]
    report_evaluation(
        backtest_results.agg(F.count("*").alias("rows"), *errors), model_dir
    )
    return backtest_results


def passenger_outlook(routes: DataFrame, model_dir: str) -> DataFrame:
    """Train on the full history and forecast the next twelve months for each route that reported in the last year.

    ``naive_passengers`` is null where the route has no row for that month last year.
    """
    history, latest_month = _prepare_history(routes)
    train_forecast_model(history, latest_month, model_dir)
    return forecast_next_year(history, latest_month, model_dir)
