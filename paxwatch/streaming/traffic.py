"""Indicators and alerts maintained incrementally from a stream of raw records.

Records may arrive arbitrarily late, so state could never expire and would grow with the full history. It is
therefore stored in append-only tables rather than on the executors. Each batch is pre-aggregated before the shuffle.
"""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paxwatch.config import DEFAULT_RULES, AlertRules
from paxwatch.errors import InputError
from paxwatch.functions.numbers import sums
from paxwatch.operators.cleaning import filter_bad_period_records, traffic_master
from paxwatch.operators.combining import union_by_name
from paxwatch.operators.condensing import master_by_month
from paxwatch.operators.indicators import SEGMENT_MONTH, route_month_totals
from paxwatch.operators.monitor import destination_monitor, is_watched
from paxwatch.operators.partitioning import repartition_by_keys
from paxwatch.operators.series import with_segment_yoy
from paxwatch.plans.quarantine import BAD_PERIODS_TABLE
from paxwatch.schemas import MEASURES, ROUTE
from paxwatch.session import run_concurrently
from paxwatch.storage.exports import MONTHLY
from paxwatch.storage.scratch import (
    broadcast_if_small,
    checkpoint,
    checkpoint_with_metrics,
)
from paxwatch.storage.table_set import (
    BUCKETS,
    TableSet,
    hash_bucket,
    affected_partitions,
)
from paxwatch.streaming.runtime import (
    Update,
    idempotent_batch_handler,
    checkpointed_writer,
)

_SEEN = "seen_destinations"
_HISTORY = "route_history"
_ALERTS = "alerts"


def _start_update_stream(
    raw: DataFrame, table_dir: str, name: str, update: Update, interval: str | None
) -> list[StreamingQuery]:
    def update_and_quarantine(tables: TableSet, batch: DataFrame) -> None:
        run_concurrently(
            batch.sparkSession,
            lambda: update(tables, batch),
            lambda: tables.append(BAD_PERIODS_TABLE, filter_bad_period_records(batch)),
        )

    return [
        checkpointed_writer(raw, table_dir, name, interval)
        .foreachBatch(idempotent_batch_handler(table_dir, update_and_quarantine))
        .start()
    ]


def _update_indicators(tables: TableSet, batch: DataFrame) -> None:
    key_columns = [*SEGMENT_MONTH, "destination"]
    year = F.col("year")
    totals = checkpoint(
        traffic_master(batch).groupBy(*key_columns).agg(*sums(*MEASURES))
    )
    batch_keys = totals.select(*key_columns)
    # Semi-join on the batch's keys first to avoid shuffling the much larger table of all destinations.
    seen_keys = tables.read(_SEEN, affected_partitions(totals, year), like=batch_keys)
    matched_keys = seen_keys.join(
        broadcast_if_small(batch_keys), key_columns, "left_semi"
    )
    new_keys = tables.append(
        _SEEN, batch_keys.join(matched_keys, key_columns, "left_anti"), year
    )

    deltas = [totals, new_keys.withColumn("destinations", F.lit(1))]
    combined = union_by_name([tables.read(MONTHLY, like=totals), *deltas])
    tables.replace(
        MONTHLY,
        with_segment_yoy(
            combined.groupBy(*SEGMENT_MONTH).agg(*sums(*MEASURES, "destinations"))
        ),
    )


def follow_monthly_indicators(
    raw: DataFrame, table_dir: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Maintain the monthly indicators over all records received so far, with exact distinct destination counts."""
    return _start_update_stream(raw, table_dir, MONTHLY, _update_indicators, interval)


def read_indicators(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the monthly indicators as of the last committed batch."""
    return TableSet(spark, table_dir).read(MONTHLY)


def follow_route_alerts(
    raw: DataFrame,
    table_dir: str,
    interval: str | None = None,
    rules: AlertRules = DEFAULT_RULES,
    buckets: int = BUCKETS,
) -> list[StreamingQuery]:
    """Maintain a table of all watched route-months, raising, updating and retracting alerts as records arrive.

    The history and alert tables are hash-partitioned by route, with ``buckets`` fixed at creation. Each batch reads
    and rewrites only the buckets that contain its routes, and re-evaluates only those routes.
    """
    if TableSet(raw.sparkSession, table_dir).notes.get(
        "rules", asdict(rules)
    ) != asdict(rules):
        raise InputError(
            f"The alerts in {table_dir} were raised under other rules; new rules need a new folder"
        )

    def update_alerts(tables: TableSet, batch: DataFrame) -> None:
        tables.notes["rules"] = asdict(rules)
        bucket = hash_bucket(ROUTE, tables.notes.setdefault("buckets", buckets))
        totals = route_month_totals(master_by_month(batch, rules.first_year))
        new_totals, metrics = checkpoint_with_metrics(
            totals, parts=F.collect_set(bucket)
        )
        routes = broadcast_if_small(new_totals.select(*ROUTE).distinct())
        affected_buckets = metrics["parts"]

        history = tables.read(_HISTORY, affected_buckets, like=new_totals).join(
            routes, list(ROUTE), "left_semi"
        )
        updated_alerts = destination_monitor(
            repartition_by_keys(history.unionByName(new_totals), *ROUTE), rules
        ).filter(is_watched())
        unchanged_alerts = tables.read(
            _ALERTS, affected_buckets, like=updated_alerts
        ).join(routes, list(ROUTE), "left_anti")
        run_concurrently(
            batch.sparkSession,
            lambda: tables.append(_HISTORY, new_totals, bucket),
            lambda: tables.replace(
                _ALERTS,
                updated_alerts.unionByName(unchanged_alerts),
                bucket,
                affected_buckets,
            ),
        )

    return _start_update_stream(raw, table_dir, _ALERTS, update_alerts, interval)


def read_alerts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the watched route-months as of the last committed batch."""
    return TableSet(spark, table_dir).read(_ALERTS)
