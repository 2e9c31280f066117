"""Shared streaming utilities: the file source, triggers and idempotent batch commits."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from paxwatch.errors import InputError
from paxwatch.session import ROCKSDB_STATE_STORE_SETTINGS
from paxwatch.storage import paths
from paxwatch.storage.table_set import TableSet

# Limit the micro-batch size so that little work is lost if a job stops while processing a backlog.
FILES_PER_BATCH = 1000

# Callback that applies one micro-batch to a job's tables.
Update = Callable[[TableSet, DataFrame], None]

_CHECKPOINT_MISMATCH_MESSAGE = (
    "{} was filled by another job, or its progress folder has been replaced"
)


def read_inbox(
    spark: SparkSession,
    folder: str,
    schema: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders. Columns missing from a file are read as null."""
    paths.require(spark, folder)
    options = {"maxFilesPerTrigger": files_per_batch, "recursiveFileLookup": True}
    return spark.readStream.schema(schema).options(**options).parquet(str(folder))


def configure_state_store(spark: SparkSession) -> None:
    """Apply any ``ROCKSDB_STATE_STORE_SETTINGS`` that an externally created session has not already set."""
    for name, value in ROCKSDB_STATE_STORE_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def _checkpoint_path(table_dir: str, name: str) -> str:
    return paths.join(table_dir, "progress", name)


def checkpointed_writer(
    stream: DataFrame, table_dir: str, name: str, interval: str | None
) -> DataStreamWriter:
    """Return a stream writer whose checkpoint is stored alongside its tables.

    With an ``interval`` such as ``"1 minute"`` it runs until stopped; otherwise it processes available data and ends.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return stream.writeStream.option(
        "checkpointLocation", _checkpoint_path(table_dir, name)
    ).trigger(**trigger)


def parquet_append_writer(
    stream: DataFrame, table_dir: str, name: str, interval: str | None
) -> DataStreamWriter:
    """Return a :func:`checkpointed_writer` for Spark's exactly-once Parquet sink in the subfolder ``name``."""
    sink_path = paths.join(table_dir, name)
    # The sink skips batch IDs it has already committed, so restarting from a new checkpoint would silently lose data.
    if paths.exists(stream.sparkSession, sink_path) and not paths.exists(
        stream.sparkSession, _checkpoint_path(table_dir, name)
    ):
        raise InputError(_CHECKPOINT_MISMATCH_MESSAGE.format(sink_path))
    return (
        checkpointed_writer(stream, table_dir, name, interval)
        .format("parquet")
        .option("path", sink_path)
    )


def idempotent_batch_handler(
    table_dir: str, update: Update
) -> Callable[[DataFrame, int], None]:
    """Return a ``foreachBatch`` handler that commits the batch ID with its changes and skips replayed batches."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        tables = TableSet(batch.sparkSession, table_dir)
        # Batch IDs are only comparable within one checkpoint, which the query ID identifies.
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if tables.notes.get("query_id", query_id) != query_id:
            raise InputError(_CHECKPOINT_MISMATCH_MESSAGE.format(table_dir))
        if batch_id <= tables.notes.get("batch_id", -1):
            # Upstream stateful operators must still run to commit their state for this batch.
            batch.write.format("noop").mode("overwrite").save()
            return
        update(tables, batch)
        tables.commit(query_id=query_id, batch_id=batch_id)

    return process_batch


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()
