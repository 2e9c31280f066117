"""Stateful streaming jobs for the correction feed.

Neither job uses a watermark: a message or its duplicate may arrive months late and must still be counted exactly
once. The state holds one ID per message, so it is stored on disk in RocksDB.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paxwatch.operators.corrections import (
    DELETE,
    get_latest_corrections,
    unusable_corrections,
    clean_corrections,
)
from paxwatch.plans.corrections import (
    CORRECTIONS_TABLE,
    INVALID_CORRECTIONS_TABLE,
    read_latest_corrections,
)
from paxwatch.schemas import CORRECTION_SCHEMA
from paxwatch.storage import paths
from paxwatch.storage.table_set import TableSet
from paxwatch.streaming.runtime import (
    parquet_append_writer,
    configure_state_store,
    idempotent_batch_handler,
    checkpointed_writer,
)

_ACTIVITY = "daily_activity"


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages by ``correction_id``.

    Streaming deduplication has no partial aggregation, so each Arrow batch is deduplicated first to limit skew
    from heavily duplicated messages.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch["correction_id"], return_index=True)[1])

    return messages.mapInArrow(deduplicate_batches, messages.schema).dropDuplicates(
        ["correction_id"]
    )


def follow_statements(
    corrections: DataFrame, table_dir: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Maintain the latest correction and the correction count per route-month, and quarantine invalid messages.

    Each batch appends its changed route-months without rewriting stored rows. Readers take the latest version of each.
    """
    configure_state_store(corrections.sparkSession)
    latest_corrections = get_latest_corrections(
        _deduplicate_messages(clean_corrections(corrections)), corrections=F.count("*")
    )
    updates_writer = checkpointed_writer(
        latest_corrections, table_dir, CORRECTIONS_TABLE, interval
    ).outputMode("update")
    upsert = idempotent_batch_handler(
        table_dir, lambda tables, batch: tables.append(CORRECTIONS_TABLE, batch)
    )
    quarantine_writer = parquet_append_writer(
        _deduplicate_messages(unusable_corrections(corrections)),
        table_dir,
        INVALID_CORRECTIONS_TABLE,
        interval,
    )
    return [updates_writer.foreachBatch(upsert).start(), quarantine_writer.start()]


def read_latest_statements(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the latest correction per route-month as of the last committed batch."""
    return read_latest_corrections(TableSet(spark, table_dir))


def read_quarantined_corrections(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the deduplicated invalid messages with their rejection reasons."""
    return spark.read.schema(f"{CORRECTION_SCHEMA}, reason string").parquet(
        paths.join(table_dir, INVALID_CORRECTIONS_TABLE)
    )


def daily_activity(
    corrections: DataFrame, late_after_seconds: int = 86_400
) -> DataFrame:
    """Aggregate message volume and lateness by issue date. Accepts a streaming or batch DataFrame."""
    delay = F.floor(
        (F.col("received_at") - F.col("issued_at")).cast("decimal(20, 6)")
    ).cast("bigint")
    messages = _deduplicate_messages(
        corrections.select("correction_id", "issued_at", "received_at", "change_kind")
    )
    return messages.groupBy(F.to_date("issued_at").alias("issue_day")).agg(
        F.count("*").alias("messages"),
        F.count_if(F.col("change_kind") == DELETE).alias("deletions"),
        F.count_if(delay > late_after_seconds).alias("late_messages"),
        F.max(delay).alias("longest_delay_seconds"),
    )


def follow_activity(
    corrections: DataFrame, table_dir: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Maintain the :func:`daily_activity` table. It has one row per day and is fully overwritten by each batch."""
    configure_state_store(corrections.sparkSession)
    writer = checkpointed_writer(
        daily_activity(corrections), table_dir, _ACTIVITY, interval
    ).outputMode("complete")
    overwrite = idempotent_batch_handler(
        table_dir, lambda tables, batch: tables.replace(_ACTIVITY, batch)
    )
    return [writer.foreachBatch(overwrite).start()]


def read_daily_activity(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the daily activity as of the last committed batch."""
    return TableSet(spark, table_dir).read(_ACTIVITY)
