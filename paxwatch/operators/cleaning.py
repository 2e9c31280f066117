"""Build the master table from raw string records: parse types, add labels and drop rollup rows."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paxwatch.errors import MissingColumnsError
from paxwatch.functions import text
from paxwatch.functions.numbers import french_number, or_zero
from paxwatch.functions.periods import is_valid_period, period_start
from paxwatch.schemas import RAW_DIMENSIONS, RAW_MEASURES, REQUIRED_COLUMNS

# Feed conventions: the sentinel for null dimensions, the rollup row prefix, and display names for codes.
UNSPECIFIED = "NON_RENSEIGNE"
TOTAL_PREFIX = "_"
SEGMENT_LABELS = {"INTL": "International", "NAT": "National"}
ORIGIN_LABELS = {"MÉTROPOLE": "Metropole", "OUTRE-MER": "Outre-mer"}
ROUTE_ARROW = " -> "

# Master columns mapped to their raw source columns.
PLACE_COLUMNS = {"destination": "lsn_2", "destination_continent": "lsn_2_cont"}
MEASURE_COLUMNS = {
    "passengers": "lsn_pax",
    "commercial_units": "lsn_peq",
    "direct_flights": "lsn_drt",
}

BAD_PERIOD = "bad_period"


def require_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Return the DataFrame unchanged, or fail fast if a required column is missing."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in names if name not in present]
    if missing:
        raise MissingColumnsError(
            f"The input lacks required columns: {', '.join(missing)}"
        )
    return df


def fill_dimensions(
    df: DataFrame, cols: Iterable[str] = RAW_DIMENSIONS, sentinel: str = UNSPECIFIED
) -> DataFrame:
    """Fill null dimensions with a sentinel, so that their traffic stays visible in every grouping."""
    return df.withColumns({name: F.coalesce(name, F.lit(sentinel)) for name in cols})


def _rollup_conditions(prefix: str = TOTAL_PREFIX) -> dict[str, Column]:
    """Return the predicates that identify rollup rows, keyed by drop reason. They never evaluate to null."""
    segment = F.col("lsn_seg")
    origin = F.col("lsn_1")
    destination = F.col("lsn_2")
    return {
        "no_segment": segment.isNull() | (segment == UNSPECIFIED),
        "origin_total": origin.isNotNull() & origin.startswith(prefix),
        "destination_total": destination.isNotNull() & destination.startswith(prefix),
    }


def drop_rollup_rows(df: DataFrame, prefix: str = TOTAL_PREFIX) -> DataFrame:
    """Drop rollup rows, which would double-count the traffic in the detail rows."""
    no_segment, origin_total, destination_total = _rollup_conditions(prefix).values()
    return df.filter(~(no_segment | origin_total | destination_total))


def has_valid_period() -> Column:
    """Return whether a raw record has a valid ``YYYYMM`` period."""
    return is_valid_period(F.col("anmois"))


def drop_reason() -> Column:
    """Return the reason that cleaning drops a raw record, or null if the record is valid."""
    reason = F.when(~has_valid_period(), BAD_PERIOD)
    for name, condition in _rollup_conditions().items():
        reason = reason.when(condition, name)
    return reason


def filter_valid_records(raw: DataFrame) -> DataFrame:
    """Return the raw records that qualify for the master table, without parsing them."""
    return drop_rollup_rows(raw).filter(has_valid_period())


def filter_bad_period_records(raw: DataFrame) -> DataFrame:
    """Return the raw records with a missing or invalid period."""
    return raw.filter(~has_valid_period())


def clean_numbers(df: DataFrame, cols: Iterable[str] = RAW_MEASURES) -> DataFrame:
    """Parse French-formatted string columns as doubles; unparseable values become null."""
    return df.withColumns(
        {name: french_number(F.col(name).cast("string")) for name in cols}
    )


def fill_measures(
    df: DataFrame, mapping: Mapping[str, str] = MEASURE_COLUMNS
) -> DataFrame:
    """Add measure columns with nulls replaced by 0; the source columns keep their nulls."""
    return df.withColumns({name: or_zero(source) for name, source in mapping.items()})


def period_to_date(
    df: DataFrame, col: str = "anmois", strict: bool = True
) -> DataFrame:
    """Add ``date``, the first day of the period. An invalid period fails the job, or yields null if not ``strict``."""
    date = period_start(F.col(col))
    if strict:
        period_str = F.coalesce(F.col(col).cast("string"), F.lit("null"))
        date = F.coalesce(
            date, F.raise_error(F.concat(F.lit("Not a YYYYMM period: "), period_str))
        )
    return df.withColumn("date", date)


def date_parts(df: DataFrame) -> DataFrame:
    """Add the ``year`` and ``month`` of ``date``."""
    return df.withColumns({"year": F.year("date"), "month": F.month("date")})


def route_label(
    df: DataFrame,
    origin: str = "lsn_1",
    destination: str = "lsn_2",
    name: str = "route_label",
) -> DataFrame:
    """Add a label of the form ``origin -> destination``."""
    return df.withColumn(name, F.concat(origin, F.lit(ROUTE_ARROW), destination))


def segment_label(
    df: DataFrame, mapping: Mapping[str, str] = SEGMENT_LABELS
) -> DataFrame:
    """Add the segment's display name; unknown codes pass through."""
    return df.withColumn("segment_label", text.relabel(F.col("lsn_seg"), mapping))


def origin_zone(df: DataFrame, mapping: Mapping[str, str] = ORIGIN_LABELS) -> DataFrame:
    """Add the origin's display name; unknown zones keep their case and accents."""
    return df.withColumn("origin_zone", text.relabel(F.col("lsn_1"), mapping))


def title_case(df: DataFrame, mapping: Mapping[str, str] = PLACE_COLUMNS) -> DataFrame:
    """Add title-cased copies of place names."""
    return df.withColumns(
        {name: text.title_case(F.col(source)) for name, source in mapping.items()}
    )


def with_derived_columns(parsed: DataFrame) -> DataFrame:
    """Add the master table's date, label and measure columns to records whose numbers are already parsed."""
    return (
        fill_dimensions(parsed)
        .transform(period_to_date, strict=False)
        .transform(date_parts)
        .transform(route_label)
        .transform(segment_label)
        .transform(origin_zone)
        .transform(title_case)
        .transform(fill_measures)
    )


def clean_columns(raw: DataFrame) -> DataFrame:
    """Add the master table's columns to raw records without filtering; an invalid period yields a null date."""
    return with_derived_columns(clean_numbers(raw))


def traffic_master(raw: DataFrame) -> DataFrame:
    """Build the central fact table, with one row per raw route record that has a valid period.

    Duplicates are kept and extra columns pass through. This is one narrow stage without a shuffle.
    """
    return clean_columns(filter_valid_records(require_columns(raw, REQUIRED_COLUMNS)))


def with_route_month(df: DataFrame) -> DataFrame:
    """Clean only the period and route keys of rows that reference traffic, applying the master table's filters."""
    dimensions = ("lsn_seg", "lsn_1", "lsn_2")
    return (
        filter_valid_records(require_columns(df, ("anmois", *dimensions)))
        .transform(fill_dimensions, dimensions)
        .transform(period_to_date, strict=False)
        .transform(segment_label)
        .transform(origin_zone)
        .transform(title_case, {"destination": "lsn_2"})
    )
