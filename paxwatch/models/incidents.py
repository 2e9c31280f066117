"""Incident classification for route months, trained on analysts' verdicts."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paxwatch.config import DEFAULT_RULES, AlertRules
from paxwatch.models.deviation import with_deviation
from paxwatch.models.evaluation import compute_roc_auc, report_evaluation
from paxwatch.operators.monitor import evaluate_alert_rules
from paxwatch.operators.series import filter_recent_years, with_month_no
from paxwatch.schemas import ROUTE_MONTH
from paxwatch.storage import paths
from paxwatch.storage.scratch import checkpoint

# Encode the deviation as piecewise linear features so the model can learn the threshold between noise and incidents.
_DEVIATION_KNOTS = (0.0, 0.15, 0.25, 0.4, 1.0)


def _features() -> Column:
    intervals = zip(_DEVIATION_KNOTS, _DEVIATION_KNOTS[1:])
    ramps = [
        F.least(
            F.greatest((F.col("deviation") - low) / (high - low), F.lit(0)), F.lit(1)
        )
        for low, high in intervals
    ]
    no_passengers = F.col("passengers") <= 0
    indicators = [
        no_passengers,
        no_passengers & (F.col("direct_flights") > 0),
        F.col("record_shift") != 0,
        F.col("neighbours") < 3,
    ]
    return F.array(*(feature.cast("double") for feature in ramps + indicators))


def build_incident_features(
    routes: DataFrame, rules: AlertRules = DEFAULT_RULES
) -> DataFrame:
    """Return the calendar monitor's rows with ``alert_level`` and ``features`` computed without look-ahead."""
    history = checkpoint(
        routes.select(*ROUTE_MONTH, "records", "passengers", "direct_flights")
    )
    recent = filter_recent_years(
        with_deviation(history, past_only=True), rules.first_year
    )
    monitor = evaluate_alert_rules(with_month_no(recent), rules, "calendar")
    return monitor.select(*ROUTE_MONTH, "alert_level", _features().alias("features"))


def train_incident_model(examples: DataFrame, model_dir: str) -> None:
    """Fit a logistic regression to ``features`` and ``verdict``, and save it.

    Two synthetic examples, a high-deviation positive and a zero-deviation negative, keep the fit well defined
    when labels are scarce, absent or all of one class.
    """
    prior = examples.sparkSession.range(2, numPartitions=1).withColumns(
        {
            "verdict": F.col("id") == 1,
            "deviation": F.col("id") * _DEVIATION_KNOTS[-1],
            "record_shift": F.lit(0),
            "neighbours": F.lit(12),
            "passengers": F.lit(1),
            "direct_flights": F.lit(1),
        }
    )
    all_examples = examples.select("features", "verdict").union(
        prior.select(_features(), "verdict")
    )
    training = all_examples.withColumns(
        {
            "features": array_to_vector(F.col("features")),
            "label": F.col("verdict").cast("int"),
        }
    )
    model = LogisticRegression(regParam=0.01, maxIter=50, tol=1e-5).fit(training)
    model.write().overwrite().save(paths.join(model_dir, "model"))


def score_incidents(features: DataFrame, model_dir: str) -> DataFrame:
    """Score rows with the saved model, replacing ``features`` with ``incident_probability``."""
    model = LogisticRegressionModel.load(paths.join(model_dir, "model"))
    scored = model.transform(
        features.withColumn("features", array_to_vector(F.col("features")))
    )
    passthrough_cols = [name for name in features.columns if name != "features"]
    return scored.select(
        *passthrough_cols,
        vector_to_array(F.col("probability"))[1].alias("incident_probability")
    )


def incident_classifier(
    routes: DataFrame,
    verdicts: DataFrame,
    model_dir: str,
    split_year: int = 2024,
    rules: AlertRules = DEFAULT_RULES,
) -> DataFrame:
    """Train on verdicts before ``split_year``, score all route months from that year onwards and report ROC AUC."""
    is_training = F.year("date") < split_year
    labelled = build_incident_features(routes, rules).join(
        verdicts, list(ROUTE_MONTH), "left"
    )
    dataset = checkpoint(labelled.filter(~is_training | F.col("verdict").isNotNull()))
    train_incident_model(dataset.filter(is_training), model_dir)
    scored = score_incidents(dataset.filter(~is_training), model_dir)
    report_evaluation(compute_roc_auc(scored, "incident_probability"), model_dir)
    return scored
