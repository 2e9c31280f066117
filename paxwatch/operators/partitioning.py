"""Repartitioning helpers that scale the number of shuffle partitions with the input size.

By default, Spark sizes a task by its compressed shuffle bytes. Traffic data compresses so well that such a task
gets millions of rows, all of which every aggregation and sort in the task must then buffer.
"""

import math

from pyspark.sql import DataFrame

# About 300,000 raw records stored as Parquet.
STORED_BYTES_PER_TASK = 4 * 1024 * 1024

# Part files are numbered with five digits, so above this limit file name order would not match row order.
_MAX_TASKS = 100_000
_UNKNOWN_SIZE = 2**63 - 1
_MAX_PARTITION_BYTES = 256 * 1024 * 1024


def _estimate_source_tasks(source) -> float:
    size = int(str(source.stats().sizeInBytes()))
    if source.nodeName() != "LogicalRDD":
        return size / STORED_BYTES_PER_TASK if size < _UNKNOWN_SIZE else 0
    # The size of a checkpoint or streaming micro-batch is an estimate, which an upstream join can greatly inflate.
    num_partitions = source.rdd().getNumPartitions()
    return max(
        num_partitions,
        (
            size / STORED_BYTES_PER_TASK
            if size <= num_partitions * _MAX_PARTITION_BYTES
            else 0
        ),
    )


def estimate_task_count(df: DataFrame) -> int:
    """Estimate a DataFrame's task count from its source files and checkpoints, without triggering a job.

    Return 0 when Spark's default partitioning is sufficient.
    """
    spark = df.sparkSession
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    num_tasks = math.ceil(
        sum(
            _estimate_source_tasks(sources.apply(index))
            for index in range(sources.size())
        )
    )
    default_tasks = min(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return min(num_tasks, _MAX_TASKS) if num_tasks > default_tasks else 0


def repartition_by_keys(
    df: DataFrame, *keys: str, like: DataFrame | None = None
) -> DataFrame:
    """Hash-partition by ``keys``, estimating the partition count from ``like`` if given, otherwise from ``df``."""
    num_tasks = estimate_task_count(df if like is None else like)
    return df.repartition(num_tasks, *keys) if num_tasks else df.repartition(*keys)


def repartition_by_range(
    df: DataFrame, *keys: str, like: DataFrame | None = None
) -> DataFrame:
    """Range-partition by ``keys``, so that a sort that starts with these keys needs no further shuffle.

    The partition count is estimated as in :func:`repartition_by_keys`.
    """
    num_tasks = estimate_task_count(df if like is None else like)
    return (
        df.repartitionByRange(num_tasks, *keys)
        if num_tasks
        else df.repartitionByRange(*keys)
    )
