"""Versioned Parquet tables that a job updates atomically on each load."""

import json
import uuid
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paxwatch.storage import paths

_PARTITION_COLUMN = "part"
_DEFAULT_PARTITION = "all"
_MERGED_SUFFIX = "-merged"

# Compact a partition's appended folders into one once they exceed this count. No row is compacted twice.
MAX_FOLDERS_PER_PART = 32

# Default bucket count for hash-partitioned tables. Large tables should be created with thousands.
BUCKETS = 64


class TableSet:
    """A snapshot of the tables in a job's folder as of the latest commit.

    Plain Parquet cannot be overwritten while it is being read, and an interrupted overwrite would lose data. Every
    write therefore goes to a new folder, and :meth:`commit` publishes a small JSON manifest of the active folders.
    Uncommitted changes are visible only to this instance. Concurrent writers to one folder are not supported.

    Attributes:
        notes: Job metadata that persists between loads and is committed with the tables.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, str(folder)
        commits = paths.list_json_files(spark, self._path("commits"))
        manifest = json.loads(paths.read_text(spark, commits[-1])) if commits else {}
        self._version: int = manifest.get("version", 0)
        self._tables: dict[str, dict] = manifest.get("tables", {})
        self.notes: dict[str, Any] = manifest.get("notes", {})

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def require(self, name: str) -> None:
        """Raise ``FileNotFoundError`` if the table does not exist."""
        if name not in self:
            raise FileNotFoundError(f"{self._folder} holds no finished table {name!r}")

    def parts(self, name: str) -> list[str]:
        """Return the table's partition names in sorted order."""
        return sorted(self._parts(name))

    def read(
        self, name: str, parts: Iterable | None = None, like: DataFrame | None = None
    ) -> DataFrame:
        """A table, or only some of its parts. If it does not exist yet, an empty table ``like`` the given one."""
        if name not in self and like is not None:
            return self._spark.range(0).select(
                *(F.lit(None).cast(f.dataType).alias(f.name) for f in like.schema)
            )
        self.require(name)
        stored = self._parts(name)
        requested = stored if parts is None else map(str, parts)
        return self._read(name, [stored[part] for part in requested if part in stored])

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: Column | None = None,
        parts: Iterable | None = None,
    ) -> None:
        """Overwrite the table, or only the listed partitions, with ``df`` partitioned by ``partition_by``."""
        replaced = self._parts(name) if parts is None else set(map(str, parts))
        unchanged = {
            part: folders
            for part, folders in self._parts(name).items()
            if part not in replaced
        }
        self._tables[name] = {
            "schema": df.schema.jsonValue(),
            "parts": unchanged | self._write(name, df, partition_by),
        }

    def append(
        self, name: str, df: DataFrame, partition_by: Column | None = None
    ) -> DataFrame:
        """Append rows to a table and return only the new rows, read back from storage."""
        parts = dict(self._parts(name))
        written = self._write(name, df, partition_by)
        for part, folders in written.items():
            parts[part] = parts.get(part, []) + folders
        self._tables[name] = {"schema": df.schema.jsonValue(), "parts": parts}
        uncompacted = {
            part: [folder for folder in parts[part] if _MERGED_SUFFIX not in folder]
            for part in written
        }
        if to_compact := [
            folders
            for folders in uncompacted.values()
            if len(folders) > MAX_FOLDERS_PER_PART
        ]:
            for part, compacted in self._write(
                name, self._read(name, to_compact), partition_by, _MERGED_SUFFIX
            ).items():
                parts[part] = [
                    folder for folder in parts[part] if _MERGED_SUFFIX in folder
                ] + compacted
        return self._read(name, written.values())

    def commit(self, **notes: Any) -> None:
        """Commit all changes atomically. Fails if another writer has committed since this instance was created."""
        self.notes |= notes
        manifest = json.dumps(
            {"version": self._version + 1, "notes": self.notes, "tables": self._tables}
        )
        paths.publish_text(
            self._spark,
            self._path("commits", f"{self._version + 1:010d}.json"),
            manifest,
        )
        self._version += 1

    def superseded_folders(self) -> list[str]:
        """List folders from earlier loads that no table references. Deleting them is left to a retention job."""
        referenced_folders = (
            folder
            for name in self._tables
            for part in self._parts(name).values()
            for folder in part
        )
        active_load_dirs = {folder.split("/")[1] for folder in referenced_folders}
        return [
            self._path(name, load_dir)
            for name in self._tables
            for load_dir in paths.list_child_names(self._spark, self._path(name))
            if load_dir not in active_load_dirs
            and load_dir < f"{self._version + 1:010d}"
        ]

    def _path(self, *names: str) -> str:
        return paths.join(self._folder, *names)

    def _parts(self, name: str) -> dict[str, list[str]]:
        return self._tables.get(name, {}).get("parts", {})

    def _read(self, name: str, parts: Iterable[list[str]]) -> DataFrame:
        schema = StructType.fromJson(self._tables[name]["schema"])
        return self._spark.read.schema(schema).parquet(
            *(self._path(folder) for part in parts for folder in part)
        )

    def _write(
        self, name: str, df: DataFrame, partition_by: Column | None, suffix: str = ""
    ) -> dict[str, list[str]]:
        folder = f"{name}/{self._version + 1:010d}-{uuid.uuid4().hex[:8]}{suffix}"
        if partition_by is None:
            df.write.parquet(self._path(folder))
            return {_DEFAULT_PARTITION: [folder]}
        # The rebalance hint coalesces a small partition into one file and splits a large one across tasks.
        df.withColumn(_PARTITION_COLUMN, partition_by).hint(
            "rebalance", _PARTITION_COLUMN
        ).write.partitionBy(_PARTITION_COLUMN).parquet(self._path(folder))
        partition_dirs = [
            child
            for child in paths.list_child_names(self._spark, self._path(folder))
            if child.startswith(_PARTITION_COLUMN)
        ]
        return {
            child.removeprefix(f"{_PARTITION_COLUMN}="): [f"{folder}/{child}"]
            for child in partition_dirs
        }


def hash_bucket(key: Sequence[str], buckets: int) -> Column:
    """Return each row's bucket number, computed from a hash of the key columns."""
    return F.pmod(F.xxhash64(*key), F.lit(buckets))


def affected_partitions(df: DataFrame, partition_by: Column) -> list:
    """Collect the distinct values of ``partition_by``, which must be low-cardinality (e.g. a year or hash bucket)."""
    return sorted(row[0] for row in df.select(partition_by).distinct().collect())
