"""Analysts' verdicts on route months."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxwatch.operators.cleaning import with_route_month
from paxwatch.schemas import ROUTE_MONTH
from paxwatch.sources.tables import REVIEWS, read_table


def latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null ``incident`` flag for each route month as its verdict."""
    labeled_reviews = with_route_month(reviews.filter(F.col("incident").isNotNull()))
    return labeled_reviews.groupBy(*ROUTE_MONTH).agg(
        F.max_by("incident", F.struct("reviewed_at", "review_id")).alias("verdict")
    )


def load_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the reviews table from ``data_dir`` and return its :func:`latest_verdicts`."""
    return latest_verdicts(read_table(spark, data_dir, REVIEWS))
