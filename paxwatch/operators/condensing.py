"""Pre-aggregated versions of the master table, which are cheaper for jobs that only need totals.

Labelling is the most expensive part of cleaning, so records are first aggregated by their raw dimensions and only
the aggregates are labelled. Map-side partial aggregation reduces high-volume routes before the shuffle.
A year's twelve monthly sums are pivoted into one row, so that their labels are computed and shuffled only once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paxwatch.functions.numbers import sums
from paxwatch.functions.periods import period_start
from paxwatch.functions.text import fold_case
from paxwatch.operators import cleaning
from paxwatch.operators.partitioning import repartition_by_keys, repartition_by_range
from paxwatch.schemas import RAW_DIMENSIONS, RAW_MEASURES, REQUIRED_COLUMNS, ROUTE
from paxwatch.storage.scratch import broadcast_if_small

_RECORDS = "_records"
_FIRST_DATE = "_first_date"
_LAST_DATE = "_last_date"


def _parse_valid_records(raw: DataFrame) -> DataFrame:
    return cleaning.clean_numbers(
        cleaning.filter_valid_records(cleaning.require_columns(raw, REQUIRED_COLUMNS))
    )


def _total_aggregates() -> list[Column]:
    return [F.count("*").alias(_RECORDS), *sums(*RAW_MEASURES)]


def _pivot_months(records: DataFrame, *dimensions: str) -> DataFrame:
    """Aggregate by year and raw dimensions into arrays of monthly totals, with null for months without records."""

    def sum_by_month(value_expr: str) -> Column:
        return F.expr(
            f"array({', '.join(f'sum(if(_month = {month}, {value_expr}, null))' for month in range(1, 13))})"
        )

    with_month = records.withColumn(
        "_month", F.substring("anmois", 5, 2).try_cast("int")
    )
    pivoted = with_month.groupBy(
        F.substring("anmois", 1, 4).alias("_year"), *dimensions
    ).agg(
        sum_by_month("1").alias("_counts"),
        *(sum_by_month(name).alias(name) for name in RAW_MEASURES),
    )
    return cleaning.fill_dimensions(pivoted, dimensions)


def _unpivot_months(pivoted: DataFrame) -> DataFrame:
    """Explode the output of :func:`_pivot_months` into one dated row per reported month, preserving partitioning."""
    index, year = F.col("_index"), F.col("_year")
    months = pivoted.select(
        "*", F.posexplode("_counts").alias("_index", _RECORDS)
    ).filter(F.col(_RECORDS).isNotNull())
    values = {
        "anmois": F.concat(year, F.lpad((index + 1).cast("string"), 2, "0")),
        "date": F.make_date(year.try_cast("int"), index + 1, F.lit(1)),
        **{name: F.get(name, index) for name in RAW_MEASURES},
    }
    return cleaning.fill_measures(cleaning.date_parts(months.withColumns(values))).drop(
        "_year", "_index", "_counts"
    )


def master_by_month(
    raw: DataFrame, min_year: int | None = None, range_partition: bool = False
) -> DataFrame:
    """Aggregate the master table by month, partitioned so that per-route operations need no further shuffle.

    ``min_year`` is applied to the raw period string to allow predicate pushdown. If ``range_partition`` is set, the
    result is range-partitioned by destination, so that a sort by destination needs no shuffle either.
    """
    records = _parse_valid_records(raw)
    if min_year is not None:
        records = records.filter(F.col("anmois") >= f"{min_year:04d}01")
    pivoted = (
        _pivot_months(records, *RAW_DIMENSIONS)
        .transform(cleaning.route_label)
        .transform(cleaning.segment_label)
        .transform(cleaning.origin_zone)
        .transform(cleaning.title_case)
    )
    return _unpivot_months(
        repartition_by_range(pivoted, "destination")
        if range_partition
        else repartition_by_keys(pivoted, *ROUTE)
    )


def master_by_year(raw: DataFrame) -> DataFrame:
    """Aggregate the master table by year. The result has no ``date`` or ``month`` column."""
    totals = (
        _parse_valid_records(raw)
        .groupBy(F.substring("anmois", 1, 4).alias("year"), *RAW_DIMENSIONS)
        .agg(
            *_total_aggregates(),
            F.min(F.col("anmois").cast("int")).alias("first"),
            F.max(F.col("anmois").cast("int")).alias("last"),
        )
    )
    first, last = (
        F.lpad(F.col(name).cast("string"), 6, "0") for name in ("first", "last")
    )
    labelled = cleaning.with_derived_columns(
        totals.withColumns({"anmois": first, _LAST_DATE: period_start(last)})
    )
    return labelled.withColumnRenamed("date", _FIRST_DATE).drop(
        "anmois", "month", "first", "last"
    )


def master_by_destination(raw: DataFrame) -> DataFrame:
    """Aggregate the master table by month, segment and destination. The result has no origin or continent."""
    pivoted = cleaning.segment_label(
        _pivot_months(_parse_valid_records(raw), "lsn_seg", "lsn_2")
    )
    return _unpivot_months(
        repartition_by_keys(
            cleaning.title_case(pivoted, {"destination": "lsn_2"}), "destination"
        )
    )


def master_by_segment(raw: DataFrame) -> DataFrame:
    """Aggregate the master table by month and segment. Unused measure columns are pruned from the scan."""
    totals = cleaning.fill_measures(
        _parse_valid_records(raw).groupBy("anmois", "lsn_seg").agg(*_total_aggregates())
    )
    return cleaning.segment_label(
        cleaning.date_parts(cleaning.period_to_date(totals, strict=False))
    )


def filter_by_destinations(raw: DataFrame, destinations: DataFrame) -> DataFrame:
    """Return the raw records that match the given cleaned destinations, ignoring case."""
    join_keys = broadcast_if_small(
        destinations.select(fold_case(F.col("destination")).alias("_folded"))
    )
    raw_destination = F.coalesce("lsn_2", F.lit(cleaning.UNSPECIFIED))
    return raw.join(
        join_keys, fold_case(raw_destination) == F.col("_folded"), "left_semi"
    )


def record_count(master: DataFrame) -> Column:
    """Return an aggregate that counts the underlying raw records of a detailed or pre-aggregated master table."""
    return F.sum(_RECORDS) if _RECORDS in master.columns else F.count("*")


def date_span(master: DataFrame) -> list[Column]:
    """Return ``first_date`` and ``last_date`` aggregates for a detailed or pre-aggregated master table."""
    first_col, last_col = (
        ("date", "date") if "date" in master.columns else (_FIRST_DATE, _LAST_DATE)
    )
    return [F.min(first_col).alias("first_date"), F.max(last_col).alias("last_date")]
