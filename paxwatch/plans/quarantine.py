"""Quarantine invalid input, or fail on it in strict mode."""

from pyspark.sql import DataFrame

from paxwatch.errors import BadPeriodError
from paxwatch.operators.cleaning import filter_bad_period_records, traffic_master
from paxwatch.storage import paths
from paxwatch.storage.scratch import write_table

BAD_PERIODS_TABLE = "bad_periods"


def quarantine_path(out_dir: str, *subpaths: str) -> str:
    """Return the quarantine directory under ``out_dir``, or a named path within it."""
    return paths.join(out_dir, "quarantine", *subpaths)


def write_quarantine(df: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Overwrite a quarantine table and return the written table."""
    return write_table(df, quarantine_path(out_dir, name))


def quarantine_bad_periods(raw: DataFrame, out_dir: str) -> DataFrame:
    """Quarantine the raw records with an invalid period."""
    return write_quarantine(filter_bad_period_records(raw), out_dir, BAD_PERIODS_TABLE)


def require_valid_periods(raw: DataFrame) -> None:
    """Raise ``BadPeriodError`` with an example value if any raw record has an invalid period."""
    if (record := filter_bad_period_records(raw).first()) is not None:
        fields = {name.lower(): value for name, value in record.asDict().items()}
        raise BadPeriodError(
            f"{fields['anmois']!r} in {fields.get('source_file', 'the input')} is not a YYYYMM period"
        )


def clean_records(raw: DataFrame, out_dir: str, strict: bool = False) -> DataFrame:
    """Build the master table and quarantine records with an invalid period, or fail on them if ``strict``."""
    master = traffic_master(raw)
    if strict:
        require_valid_periods(raw)
    quarantine_bad_periods(raw, out_dir)
    return master
