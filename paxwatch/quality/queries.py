"""Run the data quality checks on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from paxwatch.operators.folder_tables import yearly_master
from paxwatch.operators.queries import destination_monitor, route_series
from paxwatch.plans.quarantine import write_quarantine
from paxwatch.quality import continuity, labels, records, reissues, repairs
from paxwatch.sources.tables import DELIVERIES, read_raw, read_table
from paxwatch.storage.scratch import new_scratch_path


def dropped_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every record dropped during cleaning, with its drop reason, and return the written table."""
    dropped = records.dropped_records(read_raw(spark, data_dir))
    return write_quarantine(
        dropped, new_scratch_path(spark, "cleaning"), "dropped_records"
    )


def measure_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, unparseable and negative values by file and measure."""
    return records.measure_quality(read_raw(spark, data_dir))


def duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find route months inflated by duplicate records."""
    return records.duplicate_records(read_raw(spark, data_dir))


def rollup_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each office's published monthly total against its detail records."""
    return records.rollup_reconciliation(read_raw(spark, data_dir))


def continent_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find destinations mapped to multiple continents."""
    return labels.continent_conflicts(yearly_master(spark, data_dir))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants that split one destination into several."""
    return labels.spelling_variants(yearly_master(spark, data_dir))


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in route time series."""
    return continuity.series_gaps(route_series(spark, data_dir))


def lag_alignment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often the monitor's year-over-year baseline falls in the wrong month."""
    return continuity.lag_alignment_audit(destination_monitor(spark, data_dir))


def redelivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the route months that each redelivered file added, removed or revised."""
    return reissues.redelivery_diff(read_table(spark, data_dir, DELIVERIES))


def repaired_route_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly totals per route after deduplicating records and merging spelling variants."""
    return repairs.repaired_route_series(read_raw(spark, data_dir))


def repair_alert_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts caused or masked by duplicate records and spelling variants."""
    return repairs.repair_alert_impact(read_raw(spark, data_dir))
