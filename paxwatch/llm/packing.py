"""Serialize integer arrays as single binary values, so Spark can move them without per-element overhead."""

import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

_HEADER_FORMAT = "<BQ"
_CODEC = "zstd"


def pack(values: np.ndarray) -> bytes:
    """Losslessly compress non-negative integers, splitting them into byte planes for a better compression ratio."""
    n_planes = (int(values.max(initial=1)).bit_length() + 7) // 8
    planes = ((values >> 8 * plane).astype(np.uint8) for plane in range(n_planes))
    payload = b"".join(pa.compress(plane, _CODEC, asbytes=True) for plane in planes)
    return struct.pack(_HEADER_FORMAT, n_planes, len(values)) + payload


def unpack(packed: bytes) -> np.ndarray:
    """Decode an integer array encoded by :func:`pack`."""
    n_planes, length = struct.unpack_from(_HEADER_FORMAT, packed)
    payload = pa.decompress(
        packed[struct.calcsize(_HEADER_FORMAT) :], n_planes * length, _CODEC
    )
    values = np.zeros(length, np.int64)
    for plane in np.frombuffer(payload, np.uint8).reshape(n_planes, length)[::-1]:
        values <<= 8
        values |= plane
    return values


def pack_counts(keys: np.ndarray, counts: np.ndarray) -> dict[str, bytes]:
    """Pack ascending keys and their counts into one row, as ``steps`` (delta-encoded keys) and ``counts``."""
    return {"steps": pack(np.diff(keys, prepend=0)), "counts": pack(counts)}


def unpack_counts(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """Decode the keys and counts encoded by :func:`pack_counts`."""
    return np.cumsum(unpack(row["steps"])), unpack(row["counts"])


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield each row of the Arrow record batches as a dict."""
    for batch in batches:
        yield from batch.to_pylist()
