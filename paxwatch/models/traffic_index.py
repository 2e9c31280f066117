"""A like-for-like traffic index: the month effects of a two-way fixed-effects fit of log traffic.

The route effects, of which there may be billions, are eliminated algebraically, leaving one linear equation per
month for each segment. Tasks compute partial normal equations for their routes. These are summed into a small
system that is solved exactly, so the fit needs a single pass over the data and no iteration.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxwatch.functions.numbers import sums
from paxwatch.models.histories import flatten_list_array, collect_route_histories

_EQUATIONS_SCHEMA = "segment_label string, date date, other date, weight double, target double, routes bigint"
_INDEX_SCHEMA = "segment_label string, date date, routes bigint, traffic_index double"


def _build_equation_terms(segment: str, routes: pa.RecordBatch) -> pa.RecordBatch:
    """Build a batch's normal equation terms. Diagonal entries also store the right-hand sides and route counts."""
    passengers, offsets = flatten_list_array(routes["passengers"])
    dates, month_idx = np.unique(
        flatten_list_array(routes["date"])[0], return_inverse=True
    )
    lengths = np.diff(offsets)
    route_idx = np.repeat(np.arange(len(lengths)), lengths)

    log_passengers = np.log(passengers)
    targets = np.bincount(
        month_idx,
        log_passengers - (np.bincount(route_idx, log_passengers) / lengths)[route_idx],
    )
    counts = np.bincount(month_idx)
    incidence = np.zeros((len(lengths), len(dates)))
    incidence[route_idx, month_idx] = 1
    overlap = (incidence.T / lengths) @ incidence

    row, column = np.nonzero(np.triu(overlap))
    on_diagonal = row == column
    return pa.record_batch(
        {
            "segment_label": pa.repeat(segment, len(row)),
            "date": dates[row],
            "other": dates[column],
            "weight": counts[row] * on_diagonal - overlap[row, column],
            "target": targets[row] * on_diagonal,
            "routes": counts[row] * on_diagonal,
        }
    )


def _build_partial_equations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for segment in batch["segment_label"].unique():
            yield _build_equation_terms(
                segment, batch.filter(pc.equal(batch["segment_label"], segment))
            )


def _solve_segment_index(terms: pd.DataFrame) -> pd.DataFrame:
    """Solve one segment's index for the months connected to its first month through shared routes."""
    months = terms[terms["date"] == terms["other"]].sort_values("date")
    get_positions = pd.Index(months["date"]).get_indexer
    row = get_positions(terms["date"])
    column = get_positions(terms["other"])
    weights = np.zeros((len(months), len(months)))
    weights[row, column] = weights[column, row] = terms["weight"]

    connected = np.arange(len(months)) == 0
    while (frontier := ~connected & weights[connected].any(axis=0)).any():
        connected |= frontier
    free_idx = np.flatnonzero(connected)[1:]
    effects = np.where(connected, 0.0, np.nan)
    effects[free_idx] = np.linalg.solve(
        weights[np.ix_(free_idx, free_idx)], months["target"].to_numpy()[free_idx]
    )
    return months[["segment_label", "date", "routes"]].assign(
        traffic_index=100 * np.exp(effects)
    )


def like_for_like_index(routes: DataFrame) -> DataFrame:
    """Compute each segment's monthly index: 100 in its first month, null in months not connected to it by routes."""
    histories = collect_route_histories(routes.where(F.col("passengers") > 0))
    arrays = histories.select("segment_label", "history.date", "history.passengers")
    terms = arrays.mapInArrow(_build_partial_equations, _EQUATIONS_SCHEMA)
    equations = terms.groupBy("segment_label", "date", "other").agg(
        *sums("weight", "target", "routes")
    )
    return equations.groupBy("segment_label").applyInPandas(
        _solve_segment_index, _INDEX_SCHEMA
    )
