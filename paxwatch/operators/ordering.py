"""Row numbers, running totals and lead values for groups that may be too large for one task.

A window function sends a whole group to one task. These functions range-partition and sort the table instead, so
a large group spans many partitions, and each partition gets its offset from a small summary of the preceding ones.

The sorted table is checkpointed when one of these functions is called. It is read twice, and since range bounds
come from a sample, sorting it again would move rows between partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paxwatch.functions.numbers import or_zero
from paxwatch.storage.scratch import broadcast_if_small, checkpoint

Order = Sequence[Column | str]

MAX_ROWS_PER_TASK = 100_000

_SLICE = "_slice"
_ROW = "_row"
_GROUP = "_group"
_CARRY = "_carry"
_TOTAL = "_total"


def _sort_into_partitions(
    df: DataFrame, group_by: Sequence[str], order_by: Order
) -> DataFrame:
    id_cols = {_SLICE: F.spark_partition_id(), _ROW: F.monotonically_increasing_id()}
    return checkpoint(df.orderBy(*group_by, *order_by).withColumns(id_cols))


def _with_partition_offsets(
    sorted_df: DataFrame, group_by: Sequence[str], amount: Column, base: Column
) -> DataFrame:
    """Add the group's total ``amount`` and an offset: its sum over preceding partitions minus this one's ``base``."""
    aggregates = [amount.alias("amount"), base.alias("origin")]
    if not group_by:
        by_partition = sorted_df.groupBy(_SLICE).agg(*aggregates)
        # Safe to collect: there is one row per partition, regardless of table size.
        partition_stats = {row[_SLICE]: row for row in by_partition.collect()}
        offsets = [0] * (max(partition_stats, default=0) + 1)
        total = 0
        for partition_id, stats in sorted(partition_stats.items()):
            offsets[partition_id] = total - stats.origin
            total += stats.amount
        typed_total = F.lit(total).cast(by_partition.schema["amount"].dataType)
        return sorted_df.withColumns(
            {_CARRY: F.lit(offsets)[F.col(_SLICE)], _TOTAL: typed_total}
        )

    keyed = sorted_df.withColumn(_GROUP, F.struct(*group_by))
    group_window = Window.partitionBy(_GROUP)
    preceding_window = group_window.orderBy(_SLICE).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset = or_zero(F.sum("amount").over(preceding_window)) - F.col("origin")
    partition_stats = keyed.groupBy(_GROUP, _SLICE).agg(*aggregates)
    offsets = partition_stats.select(
        _GROUP,
        _SLICE,
        offset.alias(_CARRY),
        F.sum("amount").over(group_window).alias(_TOTAL),
    )
    return keyed.join(broadcast_if_small(offsets), [_GROUP, _SLICE])


def with_row_number(
    df: DataFrame, name: str, order_by: Order, group_by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number within each group. ``order_by`` should leave no ties."""
    with_offsets = _with_partition_offsets(
        _sort_into_partitions(df, group_by, order_by),
        group_by,
        F.count("*"),
        F.min(_ROW),
    )
    return with_offsets.select(
        *df.columns, (F.col(_ROW) + F.col(_CARRY) + 1).alias(name)
    )


def with_running_total(
    df: DataFrame, value_col: str, order_by: Order, group_by: Sequence[str] = ()
) -> DataFrame:
    """Add the inclusive cumulative sum of ``value_col`` as ``running_total`` and its group sum as ``group_total``.

    ``order_by`` should leave no ties.
    """
    with_offsets = _with_partition_offsets(
        _sort_into_partitions(df, group_by, order_by),
        group_by,
        or_zero(F.sum(value_col)),
        F.lit(0),
    )
    running_window = (
        Window.partitionBy(_SLICE, *group_by)
        .orderBy(_ROW)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = F.col(_CARRY) + or_zero(F.sum(value_col).over(running_window))
    return with_offsets.select(
        *df.columns,
        running_total.alias("running_total"),
        F.col(_TOTAL).alias("group_total"),
    )


def with_row_number_and_lead(
    df: DataFrame,
    name: str,
    order_by: Order,
    group_by: Sequence[str],
    lead_cols: Mapping[str, str],
    max_rows_per_task: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Add a 1-based row number and lead values within each group. ``lead_cols`` maps output to source columns.

    Intended for many small groups and possibly a few hot keys. Groups are counted first: small groups use a plain
    window, while large ones are numbered across partitions and self-joined on the row number.
    """
    keyed = checkpoint(df).withColumn(_GROUP, F.struct(*group_by))
    hot_keys = broadcast_if_small(
        keyed.groupBy(_GROUP).count().filter(F.col("count") > max_rows_per_task)
    )

    window = Window.partitionBy(*group_by).orderBy(*order_by)
    window_cols = {name: F.row_number().over(window).cast("bigint")}
    window_cols |= {
        column: F.lead(source).over(window) for column, source in lead_cols.items()
    }
    if hot_keys.isEmpty():
        return keyed.withColumns(window_cols).drop(_GROUP)

    numbered = with_row_number(
        keyed.join(hot_keys, _GROUP, "left_semi"), name, order_by, group_by
    )
    next_rows = numbered.select(
        _GROUP,
        (F.col(name) - 1).alias(name),
        *(F.col(source).alias(column) for column, source in lead_cols.items()),
    )
    large_groups = numbered.join(next_rows, [_GROUP, name], "left")
    small_groups = keyed.join(hot_keys, _GROUP, "left_anti").withColumns(window_cols)
    return small_groups.unionByName(large_groups).select(*df.columns, *window_cols)


def top_k_per_group(
    df: DataFrame, name: str, order_by: Order, group_by: Sequence[str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based row number.

    For a small ``k`` Spark applies a window group limit in each task before the shuffle, so a window is safe.
    """
    if k <= int(
        df.sparkSession.conf.get(
            "spark.sql.optimizer.windowGroupLimitThreshold", "1000"
        )
    ):
        numbered = df.withColumn(
            name, F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
        )
    else:
        numbered = with_row_number(df, name, order_by, group_by)
    return numbered.filter(F.col(name) <= k).withColumn(name, F.col(name).cast("int"))
