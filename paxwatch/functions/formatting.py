"""Number formatting for reports and CSV exports."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

POSITIVE_INFINITY = "inf"
NEGATIVE_INFINITY = "-inf"

_LARGEST_EXACT_INTEGER = float(2**53)


def spaced_thousands(value: Column) -> Column:
    """Format the integer part with spaces as thousands separators, e.g. ``13 478 650``."""
    return F.replace(F.format_number(value.cast("bigint"), 0), F.lit(","), F.lit(" "))


def signed_tenths(value: Column) -> Column:
    """Format the value with a sign and one decimal place, like Python's ``+.1f``. Null becomes ``+nan``."""
    # format_number keeps only about 17 digits, so use BigDecimal to expand large values (always integers) exactly.
    exact_digits = F.concat(
        F.java_method(F.lit("scala.math.BigDecimal"), F.lit("exact"), value),
        F.lit(".0"),
    )
    rounded = F.replace(F.format_number(value, 1), F.lit(","))
    formatted = F.when(F.abs(value) > _LARGEST_EXACT_INTEGER, exact_digits).otherwise(
        rounded
    )
    return (
        F.when(value.isNull() | F.isnan(value), "+nan")
        .when(value == math.inf, "+inf")
        .when(value == -math.inf, "-inf")
        .when(formatted.startswith("-"), formatted)
        .otherwise(F.concat(F.lit("+"), formatted))
    )


def plain_number(value: Column) -> Column:
    """Format a double as a string that round-trips, writing integers as ``11259376``, not ``1.1259376E7``."""
    is_exact_integer = (value == F.rint(value)) & (
        F.abs(value) <= _LARGEST_EXACT_INTEGER
    )
    return (
        F.when(is_exact_integer, value.cast("bigint").cast("string"))
        .when(value == math.inf, POSITIVE_INFINITY)
        .when(value == -math.inf, NEGATIVE_INFINITY)
        .otherwise(value.cast("string"))
    )
