"""Model evaluation on holdout data, and storage of the resulting metrics."""

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxwatch.operators.ordering import with_running_total
from paxwatch.storage import paths

log = logging.getLogger(__name__)

_REPORT = "evaluation"


def compute_roc_auc(
    scored: DataFrame, score_col: str, label_col: str = "verdict"
) -> DataFrame:
    """Return one row with the exact ROC AUC (ties count as half) and the row count of each class.

    Uses a cumulative count over distinct scores to avoid a pairwise join.
    """
    positives = F.col("true_rows")
    negatives = F.col("false_rows")
    counts_by_score = (
        scored.dropna(subset=label_col)
        .groupBy(score_col)
        .agg(
            F.count_if(label_col).alias("true_rows"),
            F.count_if(~F.col(label_col)).alias("false_rows"),
        )
    )
    ranked = with_running_total(counts_by_score, "false_rows", [score_col])
    u_statistic = F.sum(positives * (F.col("running_total") - negatives / 2))
    return ranked.agg(
        F.try_divide(
            u_statistic, F.sum(positives).cast("double") * F.sum(negatives)
        ).alias("area_under_roc"),
        F.sum(positives).alias("true_rows"),
        F.sum(negatives).alias("false_rows"),
    )


def report_evaluation(metrics: DataFrame, model_dir: str) -> dict:
    """Write a single row of metrics as JSON under ``model_dir``, then log and return them."""
    metrics.write.mode("overwrite").json(
        paths.join(model_dir, _REPORT), ignoreNullFields=False
    )
    report = read_evaluation(metrics.sparkSession, model_dir)
    log.info("Evaluation of %s: %s", model_dir, report)
    return report


def read_evaluation(spark: SparkSession, model_dir: str) -> dict:
    """Read the metrics last written by :func:`report_evaluation`."""
    return json.loads(spark.read.text(paths.join(model_dir, _REPORT)).first().value)
