"""Materialize intermediate results in the cluster's shared storage, so they survive executor loss."""

import atexit
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from paxwatch.errors import SetupError
from paxwatch.storage import paths

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_BROADCAST_BYTES = 32 * 1024 * 1024

_BYTES_PER_ROW = 64


def _create_temp_folder() -> str:
    """Create a local temporary folder that is deleted when the process exits."""
    folder = tempfile.TemporaryDirectory(prefix="paxwatch-", ignore_cleanup_errors=True)
    atexit.register(folder.cleanup)
    return folder.name


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir() or ""
    if configured_dir and not current_dir.startswith(
        paths.join(paths.qualify(spark, configured_dir), "")
    ):
        sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not sc.master.startswith("local"):
            raise SetupError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(_create_temp_folder())
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint folder."""
    return paths.join(get_checkpoint_folder(spark), f"{label}-{uuid.uuid4().hex}")


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage, preserving its partitions and their row order."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`checkpoint`, but also return named aggregate metrics computed in the same job."""
    observation = Observation()
    checkpointed_df = checkpoint(
        df.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return checkpointed_df, observation.get


def release_unused(spark: SparkSession) -> None:
    """Trigger a JVM GC, since Spark only cleans up unreferenced shuffles and checkpoints after garbage collection."""
    spark._jvm.System.gc()


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet table and return a DataFrame that reads it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_table_with_count(df: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Like :func:`write_table`, but also return the number of rows written."""
    observation = Observation()
    return (
        write_table(df.observe(observation, F.count(F.lit(1)).alias("rows")), path),
        observation.get["rows"],
    )


def stage(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame as Parquet in scratch storage.

    Unlike a checkpoint, this supports column pruning and gives Spark accurate size statistics for join planning.
    """
    return write_table(df, new_scratch_path(df.sparkSession, label))


def broadcast_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`broadcast_if_small`, but also return named aggregate metrics computed in the same job."""
    row_bytes = F.octet_length(F.struct("*").cast("string")) + _BYTES_PER_ROW
    checkpointed_df, metrics = checkpoint_with_metrics(
        df, _bytes=F.sum(row_bytes), **aggregates
    )
    return (
        F.broadcast(checkpointed_df)
        if (metrics.pop("_bytes") or 0) <= MAX_BROADCAST_BYTES
        else checkpointed_df.hint("merge")
    ), metrics


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint and measure a summary table, then hint a broadcast join if it is small or a sort-merge join if not.

    Spark estimates an aggregate to be as large as its input, so it may otherwise shuffle or broadcast the wrong side.
    """
    return broadcast_with_metrics(df)[0]
