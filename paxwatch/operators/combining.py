"""Union DataFrames with different schemas."""

from collections.abc import Iterable

from pyspark.sql import DataFrame


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null and keeping duplicates.

    The unions form a balanced tree, which keeps the query plan shallow when there are many inputs.
    """
    dfs = list(dfs)
    if not dfs:
        raise ValueError("There are no tables to combine")
    if len(dfs) == 1:
        return dfs[0]
    middle = len(dfs) // 2
    return union_by_name(dfs[:middle]).unionByName(
        union_by_name(dfs[middle:]), allowMissingColumns=True
    )
