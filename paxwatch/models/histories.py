"""Route histories as arrays, for sequential time series algorithms.

A route has at most one row per calendar month, so arrays stay small regardless of traffic volume. Thousands of
routes are processed together in one Arrow batch, avoiding a Python call per route.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxwatch.schemas import ROUTE_SORT_KEY


def collect_route_histories(routes: DataFrame) -> DataFrame:
    """Return one row per route with a ``history`` array of ``date`` and ``passengers`` structs, sorted by date."""
    history = F.sort_array(F.collect_list(F.struct("date", "passengers")))
    return routes.groupBy(*ROUTE_SORT_KEY).agg(history.alias("history"))


def flatten_list_array(list_array: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list array and the zero-based offsets of its list boundaries."""
    offsets = list_array.offsets.to_numpy()
    return list_array.flatten().to_numpy(zero_copy_only=False), offsets - offsets[0]


def log_volumes(passengers: np.ndarray) -> np.ndarray:
    """Return ``ln(1 + passengers)``, treating negative counts as 0."""
    return np.log1p(np.maximum(passengers, 0))


def group_by_length(offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group lists by length, yielding each group's list indices and a matrix of indices into the flattened values."""
    lengths = np.diff(offsets)
    for length in np.unique(lengths):
        list_indices = np.flatnonzero(lengths == length)
        yield list_indices, offsets[list_indices, None] + np.arange(length)
