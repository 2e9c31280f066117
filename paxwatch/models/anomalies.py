"""Unsupervised anomaly scoring for route months."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxwatch.config import DEFAULT_RULES
from paxwatch.models.deviation import with_deviation
from paxwatch.operators.series import filter_recent_years
from paxwatch.schemas import ROUTE_MONTH
from paxwatch.storage.scratch import checkpoint


def route_anomaly_scores(
    routes: DataFrame, first_year: int = DEFAULT_RULES.first_year
) -> DataFrame:
    """Score each route month from ``first_year`` onwards against a baseline from the route's full history.

    The score is an absolute log deviation: 0.69 means half or double the expected traffic.
    """
    history = checkpoint(routes.select(*ROUTE_MONTH, "records", "passengers"))
    scored = filter_recent_years(with_deviation(history, past_only=False), first_year)
    return scored.select(
        *ROUTE_MONTH, "passengers", F.col("deviation").alias("anomaly_score")
    )
