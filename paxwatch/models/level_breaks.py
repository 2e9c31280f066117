"""Change point detection for route traffic levels, using optimal partitioning (Jackson et al., 2005)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paxwatch.models.histories import (
    group_by_length,
    flatten_list_array,
    log_volumes,
    collect_route_histories,
)
from paxwatch.schemas import ROUTE

_COST_TOLERANCE = 1e-9


def _find_change_points(
    volumes: np.ndarray, min_rows: int, penalty: float
) -> np.ndarray:
    """Return a mask of segment starts for the minimum-cost segmentation of each series (one per matrix row)."""
    num_series, length = volumes.shape
    is_start = np.zeros((num_series, length), dtype=bool)
    is_start[:, 0] = True
    if length < 2 * min_rows:
        return is_start

    centred = np.pad(volumes - volumes.mean(axis=1, keepdims=True), ((0, 0), (1, 0)))
    prefix_sums = centred.cumsum(axis=1)
    prefix_squares = (centred**2).cumsum(axis=1)
    min_costs = np.full((num_series, length + 1), np.inf)
    min_costs[:, 0] = 0

    def compute_candidate_costs(rows: np.ndarray | slice, end: int) -> np.ndarray:
        """Return the cost of the first ``end`` values for each candidate start of the last segment."""
        num_starts = end - min_rows + 1
        segment_sums = prefix_sums[rows, end, None] - prefix_sums[rows, :num_starts]
        sse = (
            prefix_squares[rows, end, None]
            - prefix_squares[rows, :num_starts]
            - segment_sums**2 / (end - np.arange(num_starts))
        )
        return min_costs[rows, :num_starts] + sse + penalty

    for end in range(min_rows, length + 1):
        min_costs[:, end] = compute_candidate_costs(slice(None), end).min(axis=1)

    # Backtrack, choosing the earliest start that keeps the total cost within tolerance of the minimum.
    ends = np.full(num_series, length)
    slack = np.full(num_series, _COST_TOLERANCE)
    while end := ends.max():
        rows = np.flatnonzero(ends == end)
        excess_costs = compute_candidate_costs(rows, end) - min_costs[rows, end, None]
        ends[rows] = (excess_costs <= slack[rows, None]).argmax(axis=1)
        slack[rows] -= excess_costs[np.arange(len(rows)), ends[rows]]
        is_start[rows, ends[rows]] = True
    return is_start


def detect_level_breaks(
    routes: DataFrame, min_rows: int = 12, penalty: float = 2.0
) -> DataFrame:
    """Split each route's history into constant-level segments and return one row per segment.

    Minimises the sum of squared deviations of log traffic from its segment mean, plus ``penalty`` per segment.
    """

    @F.arrow_udf("array<int>")
    def find_segment_bounds(passengers: pa.Array) -> pa.Array:
        values, offsets = flatten_list_array(passengers)
        bounds = [None] * len(passengers)
        for route_indices, positions in group_by_length(offsets):
            for route_index, is_start in zip(
                route_indices,
                _find_change_points(log_volumes(values[positions]), min_rows, penalty),
            ):
                bounds[route_index] = [*np.flatnonzero(is_start), len(is_start)]
        return pa.array(bounds, pa.list_(pa.int32()))

    def summarise_segment(segment_no: Column) -> Column:
        start = F.col("bounds")[segment_no - 1]
        end = F.col("bounds")[segment_no]
        total_passengers = F.aggregate(
            F.slice("history.passengers", start + 1, end - start),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )
        return F.struct(
            segment_no.alias("piece_no"),
            F.col("history")[start]["date"].alias("start_date"),
            F.col("history")[end - 1]["date"].alias("end_date"),
            (end - start).alias("months"),
            (total_passengers / (end - start)).alias("mean_passengers"),
        )

    segmented = collect_route_histories(routes).withColumn(
        "bounds", find_segment_bounds("history.passengers")
    )
    return segmented.select(
        *ROUTE,
        F.inline(
            F.transform(F.sequence(F.lit(1), F.size("bounds") - 1), summarise_segment)
        ),
    )
