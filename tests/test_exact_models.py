"""Tests comparing models that have exact solutions with brute-force reference implementations."""

import math
import random
import statistics
from collections import defaultdict

import numpy as np
import pytest

from paxwatch.models import queries
from paxwatch.models.change_bands import clipped_change_bands
from paxwatch.models.level_breaks import detect_level_breaks
from paxwatch.models.traffic_index import like_for_like_index
from paxwatch.operators.queries import destination_monitor, route_series
from tests.builders import column, routes_table, table
from tests.comparing import assert_same_rows


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def group_by_route(routes_df):
    by_route = defaultdict(list)
    for row in sorted(routes_df.collect(), key=lambda row: row.date):
        by_route[row.segment_label, row.origin_zone, row.destination].append(row)
    return by_route


def log_volume(row):
    return math.log(1 + max(row.passengers, 0))


def test_smoothing_matches_python_reference(spark, data_dir):
    expected = []
    for route, (first_row, *remaining_rows) in group_by_route(
        route_series(spark, data_dir)
    ).items():
        level = log_volume(first_row)
        seasonal_offsets = defaultdict(float)
        expected.append((first_row.date, *route, first_row.passengers, None))
        for row in remaining_rows:
            fitted = level + seasonal_offsets[row.date.month]
            expected.append(
                (row.date, *route, row.passengers, max(math.exp(fitted) - 1, 0.0))
            )
            level += 0.3 * (log_volume(row) - fitted)
            seasonal_offsets[row.date.month] += 0.2 * (log_volume(row) - fitted)
    assert_same_rows(queries.smoothed_route_baseline(spark, data_dir), expected)


def all_segmentations(end, min_rows):
    """Yield all segmentations of ``end`` rows in tie-break order: longest last segment first, applied recursively."""
    yield [(0, end)]
    for start in range(min_rows, end - min_rows + 1):
        for prefix in all_segmentations(start, min_rows):
            yield [*prefix, (start, end)]


def segmentation_cost(rows, segments):
    log_volumes = np.array([log_volume(row) for row in rows])
    return sum(
        log_volumes[start:end].var() * (end - start) + 2 for start, end in segments
    )


@pytest.mark.parametrize(("min_rows", "longest"), [(12, 50), (3, 16)])
def test_level_breaks_match_exhaustive_search(spark, min_rows, longest):
    rng = random.Random(1)
    series = {
        "tie": [0] * min_rows + [math.expm1(3)] + [math.expm1(6)] * min_rows,
        "flat": [7] * longest,
    }
    for length in range(1, longest):
        levels = [
            level
            for _ in range(length)
            for level in [rng.choice([0, 50, 9000])] * rng.randint(1, 2 * min_rows)
        ]
        series[f"route {length}"] = [
            rng.choice([level] * 9 + [2 * level, None, -1]) for level in levels[:length]
        ]
    routes_df = routes_table(spark, series)

    expected = []
    for route, rows in group_by_route(routes_df).items():
        candidates = [
            (segmentation_cost(rows, segments), segments)
            for segments in all_segmentations(len(rows), min_rows)
        ]
        best_segments = next(
            segments
            for cost, segments in candidates
            if cost <= min(candidates)[0] + 1e-9
        )
        for segment_no, (start, end) in enumerate(best_segments, 1):
            mean = statistics.fmean(row.passengers for row in rows[start:end])
            expected.append(
                (
                    *route,
                    segment_no,
                    rows[start].date,
                    rows[end - 1].date,
                    end - start,
                    mean,
                )
            )
    assert_same_rows(detect_level_breaks(routes_df, min_rows), expected)


def test_level_break_segments_cover_each_month_exactly_once(spark, data_dir):
    segments = queries.route_level_breaks(spark, data_dir).orderBy("piece_no").collect()
    for route, rows in group_by_route(route_series(spark, data_dir)).items():
        route_segments = [seg for seg in segments if seg[:3] == route]
        assert [
            row
            for seg in route_segments
            for row in rows
            if seg.start_date <= row.date <= seg.end_date
        ] == rows
        assert (
            len(route_segments) == 1 or min(seg.months for seg in route_segments) >= 12
        )


def test_traffic_index_matches_full_least_squares_fit(spark, data_dir, many_partitions):
    expected = []
    for segment, segment_pdf in (
        route_series(spark, data_dir)
        .where("passengers > 0")
        .toPandas()
        .groupby("segment_label")
    ):
        dates, month_ids = np.unique(segment_pdf["date"], return_inverse=True)
        route_ids = (
            segment_pdf.groupby(["origin_zone", "destination"]).ngroup().to_numpy()
        )
        design_matrix = np.hstack(
            [np.eye(len(dates))[month_ids], np.eye(route_ids.max() + 1)[route_ids]]
        )
        effects = np.linalg.lstsq(
            design_matrix, np.log(segment_pdf["passengers"]), rcond=None
        )[0]
        connected_months = [0]
        for _ in dates:
            connected_months = month_ids[
                np.isin(route_ids, route_ids[np.isin(month_ids, connected_months)])
            ]
        for month_id, date in enumerate(dates):
            traffic_index = (
                100 * math.exp(effects[month_id] - effects[0])
                if month_id in connected_months
                else None
            )
            expected.append(
                (segment, date, int((month_ids == month_id).sum()), traffic_index)
            )
    assert_same_rows(queries.like_for_like_index(spark, data_dir), expected)


def test_traffic_index_is_chained_only_through_shared_routes(spark):
    routes_df = routes_table(
        spark,
        {"a": [10, 20], "b": [None, 5000, 7500, 0], "apart": [None, None, None, 1, 2]},
    )
    traffic_index = column(
        like_for_like_index(routes_df).orderBy("date"), "traffic_index"
    )
    assert traffic_index == [100, pytest.approx(200), pytest.approx(300), None, None]


def sigma_clip(monitor_df):
    groups = defaultdict(list)
    for row in (
        monitor_df.where("passengers >= 20000")
        .dropna(subset="passengers_yoy_pct")
        .collect()
    ):
        if math.isfinite(row.passengers_yoy_pct):
            groups[row.year, row.segment_label].append(row.passengers_yoy_pct)
    for key, values in groups.items():
        iterations = [values]
        while len(iterations) < 2 or iterations[-1] != iterations[-2]:
            mean, stddev = statistics.fmean(iterations[-1]), statistics.pstdev(
                iterations[-1]
            )
            iterations.append(
                [
                    value
                    for value in iterations[-1]
                    if abs(value - mean) <= 3 * stddev + 1e-9
                ]
            )
        yield (
            *key,
            len(values),
            len(iterations[-1]),
            len(iterations) - 2,
            mean,
            stddev,
        )


def test_change_bands_match_python_reference(spark, data_dir):
    assert_same_rows(
        queries.clipped_change_bands(spark, data_dir),
        sigma_clip(destination_monitor(spark, data_dir)),
    )


def test_change_bands_handle_groups_converging_at_different_iterations(spark):
    rng = random.Random(1)
    groups = {
        "tailed": [rng.gauss(5, 10) for _ in range(300)]
        + [-90, 300, 4000, 1e9, math.inf, None],
        "on the limit": [0] * 9 + [10],
        "equal": [0.1] * 60,
        "single": [4],
        "large and calm": [rng.random() for _ in range(500)],
    }
    rows = [
        (2024, segment, 20_000, value)
        for segment, values in groups.items()
        for value in values
    ]
    monitor_df = table(
        spark,
        rows,
        "year int, segment_label string, passengers double, passengers_yoy_pct double",
    )
    assert_same_rows(clipped_change_bands(monitor_df), sigma_clip(monitor_df))
