"""File utilities built on the Hadoop FileSystem API, so they work on any file system that Spark can read."""

import uuid
from collections.abc import Iterator, Sequence
from os.path import commonprefix
from urllib.parse import urlsplit

from pyspark.sql import SparkSession

from paxwatch.errors import InputError


def join(folder: str, *names: str) -> str:
    """Append path segments to a folder's path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def require(spark: SparkSession, path: str) -> None:
    """Raise ``FileNotFoundError`` if a source path does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"The source {path} does not exist")


def qualify(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def common_parent(spark: SparkSession, locations: Sequence[str]) -> str:
    """Return the longest common path of the given locations, which may be one of the locations itself."""
    qualified_paths = [join(qualify(spark, location), "") for location in locations]
    if len({urlsplit(location)[:2] for location in qualified_paths}) != 1:
        raise InputError("Give at least one path, and all of them on one file system")
    return commonprefix(qualified_paths).rpartition("/")[0] + "/"


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def walk(spark: SparkSession, path: str) -> Iterator[tuple[str, int]]:
    """Recursively yield the path and size in bytes of each file at or under ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    file_statuses = fs.listFiles(hadoop_path, True)
    while file_statuses.hasNext():
        status = file_statuses.next()
        yield status.getPath().toString(), status.getLen()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file within or across file systems."""
    source_fs, source_path = _get_filesystem_and_path(spark, source)
    file_util = spark._jvm.org.apache.hadoop.fs.FileUtil
    file_util.copy(
        source_fs,
        source_path,
        *_get_filesystem_and_path(spark, target),
        False,
        source_fs.getConf(),
    )


def list_json_files(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted paths of the JSON files in a folder."""
    return [
        join(folder, name)
        for name in list_child_names(spark, folder)
        if name.endswith(".json")
    ]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically by renaming a temporary file. Raises ``FileExistsError`` if it already exists."""
    fs, target_path = _get_filesystem_and_path(spark, path)
    _, temp_path = _get_filesystem_and_path(
        spark, join(target_path.getParent().toString(), f".draft-{uuid.uuid4().hex}")
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(f"{path} was written by another run in the meantime")
