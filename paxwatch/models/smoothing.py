"""Expected passengers per route and month, using exponential smoothing with level and seasonal components."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxwatch.models.histories import (
    flatten_list_array,
    log_volumes,
    collect_route_histories,
)
from paxwatch.schemas import ROUTE


def _compute_expected_passengers(
    dates: pa.Array, passengers: pa.Array, level_gain: float, season_gain: float
) -> pa.Array:
    """Compute one-step-ahead forecasts, vectorized across all routes in a batch."""
    values, offsets = flatten_list_array(passengers)
    volumes = log_volumes(values)
    months = flatten_list_array(dates)[0].astype("datetime64[M]").astype(int) % 12
    starts, lengths = offsets[:-1], np.diff(offsets)

    level = volumes[starts]
    season = np.zeros((len(starts), 12))
    fitted = np.full(len(volumes), np.nan)
    for step in range(1, lengths.max(initial=0)):
        active_routes = np.flatnonzero(lengths > step)
        idx = starts[active_routes] + step
        fitted[idx] = level[active_routes] + season[active_routes, months[idx]]
        error = volumes[idx] - fitted[idx]
        level[active_routes] += level_gain * error
        season[active_routes, months[idx]] += season_gain * error
    return pa.ListArray.from_arrays(
        offsets, pa.array(np.maximum(np.expm1(fitted), 0), from_pandas=True)
    )


def smoothed_route_baseline(
    routes: DataFrame, level_gain: float = 0.3, season_gain: float = 0.2
) -> DataFrame:
    """Add ``expected_passengers`` by seasonal exponential smoothing of log traffic.

    Each forecast uses only the route's earlier months, so the first one is null.
    """

    @F.arrow_udf("array<double>")
    def forecast_passengers(dates: pa.Array, passengers: pa.Array) -> pa.Array:
        return _compute_expected_passengers(dates, passengers, level_gain, season_gain)

    expected = forecast_passengers("history.date", "history.passengers")
    smoothed = collect_route_histories(routes).withColumn(
        "expected_passengers", expected
    )
    exploded = smoothed.select(
        *ROUTE, F.inline(F.arrays_zip("history", "expected_passengers"))
    )
    return exploded.select(
        "history.date", *ROUTE, "history.passengers", "expected_passengers"
    )
