"""Helpers for keying, sampling and adding columns to document DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paxwatch.storage.scratch import broadcast_if_small

HASH_RANGE = 1 << 60

_OVERSAMPLING_FACTOR = 1.2


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once and add its fields as columns, replacing existing columns of the same name."""
    temp_col = unique_column_name(df, "record")
    struct_df = df.withColumn(temp_col, struct_col)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def with_lookup(
    df: DataFrame, key: Column, lookup_df: DataFrame, output_col: str
) -> DataFrame:
    """Left join a two-column (key, value) lookup table on ``key`` and add the value as ``output_col``.

    Lookup keys must be unique. The join is null-safe, and unmatched rows get null. The lookup table is broadcast
    only if its measured size is small. Otherwise adaptive query execution can split the join's skewed partitions.
    """
    lookup_key = unique_column_name(df.withColumn(output_col, F.lit(None)), "key")
    right_df = broadcast_if_small(lookup_df.toDF(lookup_key, output_col))
    return (
        df.drop(output_col)
        .join(right_df, key.eqNullSafe(F.col(lookup_key)), "left")
        .drop(lookup_key)
    )


def document_key() -> Column:
    """Build a composite key that distinguishes documents with null or reused ids. Duplicate rows share a key."""
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("text_hash")
    )


def semi_join_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows whose ``document_key`` is in the single-column DataFrame ``keys``."""
    return _join_on_document_key(docs, keys, "left_semi")


def anti_join_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows whose ``document_key`` is not in the single-column DataFrame ``keys``."""
    return _join_on_document_key(docs, keys, "left_anti")


def _join_on_document_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    key_col = unique_column_name(docs, "key")
    return docs.join(
        broadcast_if_small(keys.toDF(key_col)), document_key() == F.col(key_col), how
    )


def uniform_hash(*columns: Column | str) -> Column:
    """Return a deterministic hash, uniformly distributed over ``[0, HASH_RANGE)``."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 4)


def bounded_sample(
    df: DataFrame, key_cols: Sequence[Column | str], max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` rows by lowest key hash, so the result is reproducible under any partitioning."""
    row_count = df.count()
    if row_count <= max_rows:
        return df
    fraction = min(1.0, (_OVERSAMPLING_FACTOR * max_rows + 100) / row_count)
    return (
        df.filter(uniform_hash(*key_cols) < int(fraction * HASH_RANGE))
        .orderBy(uniform_hash(*key_cols))
        .limit(max_rows)
    )


def in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``of``, equals ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )
