"""Parsing of French-formatted numbers, and arithmetic that never yields NaN."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's cast also accepts "1d", "0x1p3", "inf" and "nan", which these patterns exclude.
# Short strings without an exponent cannot overflow either, so nearly every value is cast only once.
_FINITE_NUMBER_PATTERN = r"^[0-9+\-., \u202f]{1,300}+\z"
_DECIMAL_CHARACTERS = r"^[0-9eE+\-.,\s\u202f]++\z"
_THOUSANDS_SEPARATORS = (" ", "\u202f")

# Cap volumes so that a single extreme outlier cannot make market-wide averages infinite.
LARGEST_VOLUME = 1e100


def french_number(text: Column) -> Column:
    """Parse a string such as ``12 345,6`` as a double, returning null unless it is a finite decimal number."""
    normalized = F.replace(text, F.lit(","), F.lit("."))
    for separator in _THOUSANDS_SEPARATORS:
        normalized = F.replace(normalized, F.lit(separator))
    number = normalized.try_cast("double")
    return F.when(
        text.rlike(_FINITE_NUMBER_PATTERN)
        | (text.rlike(_DECIMAL_CHARACTERS) & is_finite(number)),
        number,
    )


def is_finite(value: Column) -> Column:
    """Check that the value is neither infinite nor NaN. Null input returns null."""
    return F.abs(value) < math.inf


def _handle_zero_base(result: Column, value: Column, base: Column) -> Column:
    """Treat a change from a zero base as infinite so that it exceeds any threshold. Zero to zero returns null."""
    return F.when(base != 0, result).when(
        (base == 0) & (value != 0), F.signum(value) * math.inf
    )


def percent_change(value: Column, base: Column) -> Column:
    """Return ``(value - base) / base * 100`` without rounding."""
    return _handle_zero_base((value - base) / base * 100, value, base)


def rounded_growth(value: Column, base: Column) -> Column:
    """Return ``(value / base - 1) * 100`` rounded to two decimals, as published at segment level."""
    return _handle_zero_base(round_half_even((value / base - 1) * 100, 2), value, base)


def round_half_even(value: Column, decimals: int) -> Column:
    """Round in double arithmetic to match NumPy; ``round`` and ``bround`` convert via decimal strings and differ."""
    scale = 10.0**decimals
    return F.rint(value * scale) / scale


def log_volume(passengers: Column) -> Column:
    """Return ``ln(1 + passengers)`` with negative inputs clipped to 0, making routes of any size comparable."""
    return F.log1p(F.least(F.greatest(passengers, F.lit(0.0)), F.lit(LARGEST_VOLUME)))


def or_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def sums(*col_names: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in col_names]


def sum_where(condition: Column, value: Column) -> Column:
    """Sum the value over rows that match the condition, returning 0 if none match."""
    return or_zero(F.sum(F.when(condition, value)))
