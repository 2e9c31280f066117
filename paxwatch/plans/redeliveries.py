"""Keep the master table up to date when offices redeliver full yearly files.

A merge appends only the records of newly current deliveries, so its cost scales with the batch size rather than the
table size. A registry with one row per delivery tracks which are current, and readers filter on it. Superseded
records remain until compaction.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxwatch.errors import InputError
from paxwatch.functions.numbers import sums
from paxwatch.operators.cleaning import filter_bad_period_records, traffic_master
from paxwatch.plans.quarantine import BAD_PERIODS_TABLE
from paxwatch.session import run_concurrently
from paxwatch.sources.deliveries import (
    parse_delivery_records,
    missing_required_headers,
    latest_deliveries,
    rejected_deliveries,
    unclosed_quotes,
)
from paxwatch.sources.intake import PROBLEMS, log_problems, refuse_problems
from paxwatch.storage.exports import MASTER
from paxwatch.storage.scratch import checkpoint, stage
from paxwatch.storage.table_set import (
    BUCKETS,
    TableSet,
    hash_bucket,
    affected_partitions,
)

DELIVERIES_TABLE = "deliveries"
REJECTED_DELIVERIES_TABLE = "rejected_deliveries"


def merge_deliveries(
    deliveries: DataFrame,
    table_dir: str,
    num_buckets: int = BUCKETS,
    strict: bool = False,
) -> None:
    """Merge a batch of deliveries so that each path resolves to the records of its latest accepted delivery.

    Rejections, invalid periods and unclosed quotes are recorded for every delivery, current or not, so batches can
    arrive out of order or be replayed. In ``strict`` mode, an unclosed quote fails the merge before anything changes.

    Args:
        num_buckets: Number of hash buckets in the registry, fixed at creation. A merge rewrites only the buckets
            that contain its file paths.
    """
    if (
        duplicate := deliveries.groupBy("file_id").count().filter("count > 1").first()
    ) is not None:
        raise InputError(f"The batch holds delivery {duplicate.file_id} more than once")
    if strict:
        refuse_problems(unclosed_quotes(deliveries))
    tables = TableSet(deliveries.sparkSession, table_dir)
    bucket = hash_bucket(["file_path"], tables.notes.setdefault("buckets", num_buckets))

    is_accepted = (missing_required_headers() == "").alias("accepted")
    incoming_entries = stage(
        deliveries.select("file_path", "delivered_at", "file_id", is_accepted),
        "offered-deliveries",
    )
    partitions = affected_partitions(incoming_entries, bucket)
    existing_entries = tables.read(
        DELIVERIES_TABLE, partitions, like=incoming_entries
    ).drop("is_current")
    new_entries = stage(
        incoming_entries.join(existing_entries, "file_id", "left_anti"),
        "new-deliveries",
    )
    merged_entries = existing_entries.unionByName(new_entries)
    current_ids = stage(
        latest_deliveries(merged_entries.filter("accepted")).select("file_id"),
        "current-deliveries",
    )
    registry = merged_entries.join(
        current_ids.withColumn("is_current", F.lit(True)), "file_id", "left"
    ).fillna(False)

    new_deliveries = deliveries.join(
        new_entries.select("file_id", "accepted"), "file_id"
    )
    records = checkpoint(parse_delivery_records(new_deliveries.filter("accepted")))
    run_concurrently(
        deliveries.sparkSession,
        lambda: tables.replace(DELIVERIES_TABLE, registry, bucket, partitions),
        lambda: tables.append(
            MASTER, traffic_master(records.join(current_ids, "file_id", "left_semi"))
        ),
        lambda: tables.append(BAD_PERIODS_TABLE, filter_bad_period_records(records)),
        lambda: tables.append(
            REJECTED_DELIVERIES_TABLE,
            rejected_deliveries(new_deliveries.drop("accepted")),
        ),
        lambda: log_problems(
            tables.append(PROBLEMS, unclosed_quotes(new_deliveries)).count(),
            f"{PROBLEMS} of {table_dir}",
        ),
    )
    tables.commit()


def _read_current_rows(tables: TableSet) -> DataFrame:
    return tables.read(MASTER).join(
        tables.read(DELIVERIES_TABLE).filter("is_current"), "file_id", "left_semi"
    )


def read_current_master(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the cleaned records of each path's current delivery."""
    return _read_current_rows(TableSet(spark, table_dir))


def compact_master(spark: SparkSession, table_dir: str) -> None:
    """Rewrite the master table without the records of superseded deliveries. Read results are unchanged."""
    tables = TableSet(spark, table_dir)
    tables.replace(MASTER, _read_current_rows(tables))
    tables.commit()


def delivery_totals(master: DataFrame) -> DataFrame:
    """Compute control totals by file path and month, with the ID of the source delivery."""
    by_month = master.groupBy(
        F.col("source_file").alias("file_path"), "date", "file_id"
    )
    return by_month.agg(
        F.count("*").alias("records"), *sums("passengers", "direct_flights")
    )
