"""Monthly time series operators: year-over-year change, rolling means and latest-month filters.

All windows here run over aggregates, never individual records. A partition therefore holds about one row per
calendar month, regardless of the route's or segment's traffic volume.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from paxwatch.config import DEFAULT_RULES
from paxwatch.functions.numbers import percent_change, rounded_growth
from paxwatch.functions.periods import month_number
from paxwatch.schemas import ROUTE_SORT_KEY

Alignment = Literal["rows", "calendar"]

MONTH_NO = "month_no"

_YOY_MEASURES = ("passengers", "direct_flights")


def with_month_no(df: DataFrame) -> DataFrame:
    """Add the month index used to order calendar windows."""
    return df.withColumn(MONTH_NO, month_number("date"))


def route_window(*extra_keys: Column | str) -> WindowSpec:
    """Return a window partitioned by route and any ``extra_keys``."""
    return Window.partitionBy(*ROUTE_SORT_KEY, *extra_keys)


def route_calendar_window() -> WindowSpec:
    """Return a route window ordered by month index, so ``rangeBetween`` offsets are calendar months."""
    return route_window().orderBy(MONTH_NO)


@dataclass(frozen=True)
class _SeriesLookback:
    """Builds lookback windows by row or calendar month offset. With row offsets, a gap shifts the comparison."""

    keys: tuple[str, ...]
    row_order: tuple[str, ...]
    alignment: Alignment

    def __post_init__(self) -> None:
        if self.alignment not in ("rows", "calendar"):
            raise ValueError(
                f"alignment must be 'rows' or 'calendar', not {self.alignment!r}"
            )

    def frame(self, start: int, end: int) -> WindowSpec:
        if self.alignment == "rows":
            return (
                Window.partitionBy(*self.keys)
                .orderBy(*self.row_order)
                .rowsBetween(start, end)
            )
        return Window.partitionBy(*self.keys).orderBy(MONTH_NO).rangeBetween(start, end)

    def earlier(self, name: str, offset: int) -> Column:
        lag_expr = F.lag(name, offset) if self.alignment == "rows" else F.sum(name)
        return lag_expr.over(self.frame(-offset, -offset))

    def add(self, df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
        if self.alignment == "rows" or MONTH_NO in df.columns:
            return df.withColumns(columns)
        return with_month_no(df).withColumns(columns).drop(MONTH_NO)


def route_row_order(df: DataFrame) -> tuple[str, ...]:
    """Return a route series' sort columns. A destination reported under two continents in one month has two rows."""
    return (
        ("date", "destination_continent")
        if "destination_continent" in df.columns
        else ("date",)
    )


def filter_recent_years(
    df: DataFrame, min_year: int = DEFAULT_RULES.first_year
) -> DataFrame:
    """Filter to rows from ``min_year`` onward."""
    year = F.col("year") if "year" in df.columns else F.year("date")
    return df.filter(year >= min_year)


def with_segment_yoy(
    df: DataFrame, periods: int = DEFAULT_RULES.periods, alignment: Alignment = "rows"
) -> DataFrame:
    """Add each segment's year-over-year growth in passengers and flights, rounded to two decimals."""
    lookback = _SeriesLookback(("segment_label",), ("date",), alignment)
    last_year_cols = {
        f"{name}_last_year": lookback.earlier(name, periods) for name in _YOY_MEASURES
    }
    yoy_cols = {
        f"{name}_yoy_pct": rounded_growth(F.col(name), F.col(f"{name}_last_year"))
        for name in _YOY_MEASURES
    }
    return lookback.add(df, last_year_cols).withColumns(yoy_cols).drop(*last_year_cols)


def with_route_last_year(
    df: DataFrame, periods: int = DEFAULT_RULES.periods, alignment: Alignment = "rows"
) -> DataFrame:
    """Add each route's prior-year passengers and flights; null where the series is too short."""
    lookback = _SeriesLookback(ROUTE_SORT_KEY, route_row_order(df), alignment)
    return lookback.add(
        df,
        {
            f"{name}_last_year": lookback.earlier(name, periods)
            for name in _YOY_MEASURES
        },
    )


def route_yoy(df: DataFrame) -> DataFrame:
    """Add the unrounded year-over-year percent change, using the columns from :func:`with_route_last_year`."""
    return df.withColumns(
        {
            f"{name}_yoy_pct": percent_change(F.col(name), F.col(f"{name}_last_year"))
            for name in _YOY_MEASURES
        }
    )


def rolling_mean(
    df: DataFrame, size: int = DEFAULT_RULES.rolling_size, alignment: Alignment = "rows"
) -> DataFrame:
    """Add each route's mean passengers over the last ``size`` months, including the current one; null with fewer."""
    lookback = _SeriesLookback(ROUTE_SORT_KEY, route_row_order(df), alignment)
    window = lookback.frame(1 - size, 0)
    mean = F.when(
        F.count("passengers").over(window) >= size, F.avg("passengers").over(window)
    )
    return lookback.add(df, {"rolling_3m_passengers": mean})


def rolling_gap(df: DataFrame) -> DataFrame:
    """Add the percent deviation of monthly passengers from their :func:`rolling_mean`."""
    return df.withColumn(
        "rolling_gap_pct",
        percent_change(F.col("passengers"), F.col("rolling_3m_passengers")),
    )


def latest_date(df: DataFrame) -> Column:
    """Return the maximum date as a scalar subquery."""
    return df.agg(F.max("date")).scalar()


def align_to_latest(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Filter ``df`` to the latest month in ``reference_df``. The broadcast side is a single row."""
    max_date_df = reference_df.agg(F.max("date").alias("_latest"))
    return df.join(
        F.broadcast(max_date_df), F.col("date") == F.col("_latest"), "left_semi"
    )


def filter_latest_period(df: DataFrame) -> DataFrame:
    """Filter to the latest month in the whole table; series that ended earlier are excluded."""
    return align_to_latest(df, df)


def with_medians(df: DataFrame, window: WindowSpec, **columns: Column) -> DataFrame:
    """Add the median of each named expression over a small window; null where the window has no values.

    Sorting the few values directly is several times faster than ``percentile``, which builds a hash map per row.
    """
    sorted_arrays = {
        name: F.sort_array(F.collect_list(column).over(window))
        for name, column in columns.items()
    }

    def array_median(name: str) -> Column:
        size = F.array_size(name)
        return (
            F.get(name, F.shiftright(size - 1, 1)) + F.get(name, F.shiftright(size, 1))
        ) / 2

    return df.withColumns(sorted_arrays).withColumns(
        {name: array_median(name) for name in columns}
    )
