"""Typical year-over-year growth of high-volume routes, estimated by iterative sigma clipping.

Each iteration is a distributed aggregation. The retained values always form an interval, so a group's only state is
a pair of bounds. A group has converged, and leaves the loop, once an iteration removes no outliers.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxwatch.config import DEFAULT_RULES
from paxwatch.functions.numbers import is_finite, sum_where
from paxwatch.operators.combining import union_by_name
from paxwatch.storage.scratch import (
    checkpoint,
    broadcast_with_metrics,
    checkpoint_with_metrics,
)

_GROUP_KEYS = ["year", "segment_label"]
_TOLERANCE = 1e-9


def clipped_change_bands(
    monitor: DataFrame,
    deviations: float = 3.0,
    min_volume: float = DEFAULT_RULES.min_volume,
) -> DataFrame:
    """Return the mean and standard deviation of growth per year and segment, clipped at ``deviations`` sigmas."""
    if deviations < 1:
        raise ValueError("With deviations under 1, a clip could discard every value")
    growth = F.col("passengers_yoy_pct")
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    margin = deviations * F.col("deviation_pct") + _TOLERANCE
    new_bounds = {
        "low": F.greatest(low, F.col("mean_pct") - margin),
        "high": F.least(high, F.col("mean_pct") + margin),
    }
    has_outliers = (F.col("least") < low) | (F.col("greatest") > high)

    high_volume = monitor.filter(
        (F.col("passengers") >= min_volume) & is_finite(growth)
    )
    values, checkpoint_metrics = checkpoint_with_metrics(
        high_volume.select(*_GROUP_KEYS, growth.alias("value")), rows=F.count(value)
    )
    inliers = values.withColumns(
        {"value_count": F.lit(None), "low": F.lit(-math.inf), "high": F.lit(math.inf)}
    )
    converged_bands = []
    while True:
        moments = inliers.groupBy(*_GROUP_KEYS, "low", "high").agg(
            F.coalesce(F.max(F.col("value_count").cast("long")), F.count(value)).alias(
                "value_count"
            ),
            F.count(value).alias("kept_count"),
            F.lit(len(converged_bands)).alias("rounds"),
            F.avg(value).alias("mean_pct"),
            F.stddev_pop(value).alias("deviation_pct"),
            F.min(value).alias("least"),
            F.max(value).alias("greatest"),
        )
        bands, pending_metrics = broadcast_with_metrics(
            moments.withColumns(new_bounds),
            rows=sum_where(has_outliers, F.col("kept_count")),
        )
        converged_bands.append(
            bands.filter(~has_outliers).drop("low", "high", "least", "greatest")
        )
        if not pending_metrics["rows"]:
            return union_by_name(converged_bands)
        bounds = bands.filter(has_outliers).select(
            *_GROUP_KEYS, "value_count", "low", "high"
        )
        if 2 * pending_metrics["rows"] <= checkpoint_metrics["rows"]:
            values = checkpoint(values.join(bounds, _GROUP_KEYS, "left_semi"))
            checkpoint_metrics = pending_metrics
        inliers = values.join(bounds, _GROUP_KEYS).filter(value.between(low, high))
