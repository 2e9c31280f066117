"""Helpers for measuring how many stored rows a load reads and writes."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from paxwatch.storage.table_set import TableSet


def _count_parquet_rows(files: Iterable[Path]) -> int:
    return sum(pq.read_metadata(file).num_rows for file in files)


@contextmanager
def touching_at_most(table_dir: Path, read: int, written: int) -> Iterator[None]:
    """Assert upper bounds on the row counts of the existing files a load reads and the new files it writes."""
    existing_files = set(table_dir.rglob("*.parquet"))
    input_files = set()
    original_read = TableSet.read

    def read_spy(*args, **kwargs):
        df = original_read(*args, **kwargs)
        input_files.update(Path(uri.removeprefix("file://")) for uri in df.inputFiles())
        return df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(TableSet, "read", read_spy)
        yield
    assert _count_parquet_rows(input_files & existing_files) <= read
    assert (
        0
        < _count_parquet_rows(set(table_dir.rglob("*.parquet")) - existing_files)
        <= written
    )
